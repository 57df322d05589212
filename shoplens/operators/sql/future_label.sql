-- Customers with a completed order in (2025-02-28, 2025-05-31].
WITH {clean_star}
SELECT DISTINCT customer_id, 1 AS target
FROM dedupe_orders
WHERE status = 'completed' AND order_date > DATE '2025-02-28' AND order_date <= DATE '2025-05-31'
