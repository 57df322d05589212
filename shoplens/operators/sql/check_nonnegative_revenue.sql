-- Completed orders and those with negative net revenue.
WITH {clean_star}
SELECT CAST(SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS BIGINT) AS completed_orders,
       CAST(SUM(CASE WHEN status = 'completed' AND net_revenue < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_orders,
       SUM(CASE WHEN status = 'completed' AND net_revenue < 0 THEN 1 ELSE 0 END) = 0 AS passed
FROM order_financials
