-- Per-customer features from completed orders on or before 2025-02-28.
WITH {clean_star}
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS hist_orders,
       CAST(SUM(net_revenue) AS DOUBLE) AS hist_revenue,
       CAST(SUM(net_revenue) AS DOUBLE) / COUNT(*) AS hist_aov,
       CAST(SUM(discount_pct) AS DOUBLE) / COUNT(*) AS avg_discount,
       CAST(SUM(returned) AS BIGINT) AS hist_returns,
       CAST(date_diff('day', MAX(order_date), DATE '2025-02-28') AS INTEGER) AS recency_days
FROM order_financials
WHERE status = 'completed' AND order_date <= DATE '2025-02-28'
GROUP BY customer_id
