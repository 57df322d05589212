-- Violating rows on the four edges of the cleaned star schema.
WITH {clean_star},
v AS (
  SELECT 'order_to_customer' AS edge, COUNT(*) AS n FROM dedupe_orders
   WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)
  UNION ALL
  SELECT 'line_to_order', COUNT(*) FROM clean_order_lines WHERE order_id NOT IN (SELECT order_id FROM dedupe_orders)
  UNION ALL
  SELECT 'line_to_product', COUNT(*) FROM clean_order_lines WHERE product_id NOT IN (SELECT product_id FROM raw_products)
  UNION ALL
  SELECT 'return_to_order', COUNT(*) FROM clean_returns WHERE order_id NOT IN (SELECT order_id FROM dedupe_orders)
)
SELECT edge, CAST(n AS BIGINT) AS violations, n = 0 AS passed FROM v
