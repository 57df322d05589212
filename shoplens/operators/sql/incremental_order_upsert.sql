-- The order table after all deliveries: first arrival per order.
WITH {clean_star}
SELECT * FROM dedupe_orders
