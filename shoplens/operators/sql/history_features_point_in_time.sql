-- History features counting only returns known by the 2025-02-28 cutoff.
WITH {clean_star},
h AS (
  SELECT f.*, COALESCE(r.return_date <= DATE '2025-02-28', FALSE) AS known
  FROM order_financials f LEFT JOIN raw_returns r USING (order_id)
  WHERE f.status = 'completed' AND f.order_date <= DATE '2025-02-28'
),
v AS (
  SELECT customer_id, order_date, discount_pct,
         CASE WHEN known THEN returned ELSE 0 END AS ret,
         gross_revenue + shipping_fee - CASE WHEN known THEN refund_amount ELSE 0 END AS net
  FROM h
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS hist_orders,
       CAST(SUM(net) AS DOUBLE) AS hist_revenue,
       CAST(SUM(net) AS DOUBLE) / COUNT(*) AS hist_aov,
       CAST(SUM(discount_pct) AS DOUBLE) / COUNT(*) AS avg_discount,
       CAST(SUM(ret) AS BIGINT) AS hist_returns,
       CAST(date_diff('day', MAX(order_date), DATE '2025-02-28') AS INTEGER) AS recency_days
FROM v GROUP BY customer_id
