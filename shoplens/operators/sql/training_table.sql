-- History features, cleaned customer attributes and the repeat target.
WITH {clean_star},
hist AS (
  SELECT customer_id, COUNT(*) AS hist_orders,
         CAST(SUM(net_revenue) AS DOUBLE) AS hist_revenue,
         CAST(SUM(net_revenue) AS DOUBLE) / COUNT(*) AS hist_aov,
         CAST(SUM(discount_pct) AS DOUBLE) / COUNT(*) AS avg_discount,
         SUM(returned) AS hist_returns,
         date_diff('day', MAX(order_date), DATE '2025-02-28') AS recency_days
  FROM order_financials WHERE status = 'completed' AND order_date <= DATE '2025-02-28'
  GROUP BY customer_id
),
label AS (
  SELECT DISTINCT customer_id FROM dedupe_orders
  WHERE status = 'completed' AND order_date > DATE '2025-02-28' AND order_date <= DATE '2025-05-31'
)
SELECT h.customer_id, CAST(h.hist_orders AS BIGINT) AS hist_orders, h.hist_revenue, h.hist_aov, h.avg_discount,
       CAST(h.hist_returns AS BIGINT) AS hist_returns, CAST(h.recency_days AS INTEGER) AS recency_days,
       c.country, c.acquisition_channel, c.customer_segment,
       CAST(CASE WHEN l.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS target
FROM hist h
LEFT JOIN clean_customers c USING (customer_id)
LEFT JOIN label l ON l.customer_id = h.customer_id
