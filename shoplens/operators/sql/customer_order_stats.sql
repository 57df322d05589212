-- Lifetime completed-order summary per buying customer.
WITH {clean_star}
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       CAST(SUM(net_revenue) AS DOUBLE) / COUNT(*) AS avg_order_value,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM order_financials WHERE status = 'completed' GROUP BY 1
