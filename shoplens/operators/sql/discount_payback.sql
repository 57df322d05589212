-- Margin that customers bring within 180 days of their first order, by its discount.
WITH {clean_star},
done AS (SELECT * FROM order_financials WHERE status = 'completed'),
firsts AS (
  SELECT * FROM done
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
),
customers AS (
  SELECT f.customer_id, f.discount_pct, f.gross_margin AS first_margin,
         count(l.order_id) AS later_orders, coalesce(sum(l.gross_margin), 0) AS later_margin
  FROM firsts f LEFT JOIN done l
    ON l.customer_id = f.customer_id AND l.order_id <> f.order_id AND l.order_date <= f.order_date + 180
  WHERE f.order_date + 180 <= (SELECT max(order_date) FROM done)
  GROUP BY ALL
)
SELECT discount_pct, count(*) AS customers, CAST(sum(first_margin) AS DOUBLE) / count(*) AS first_margin,
       count(*) FILTER (later_orders > 0) / count(*) AS repeat_rate, CAST(sum(later_orders) AS BIGINT) AS later_orders,
       CAST(sum(later_margin) AS DOUBLE) / count(*) AS later_margin,
       median(CAST(first_margin + later_margin AS DOUBLE)) AS median_margin
FROM customers GROUP BY discount_pct
