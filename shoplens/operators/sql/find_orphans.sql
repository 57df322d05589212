-- Raw child rows whose parent is missing, per foreign-key edge.
WITH o AS (
  SELECT 'order_to_customer' AS edge, customer_id AS k FROM raw_orders
   WHERE customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'line_to_order', order_id FROM raw_order_items
   WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'line_to_product', product_id FROM raw_order_items
   WHERE product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'return_to_order', order_id FROM raw_returns
   WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
),
edges AS (
  SELECT * FROM (VALUES ('order_to_customer'), ('line_to_order'), ('line_to_product'), ('return_to_order')) t(edge)
)
SELECT e.edge, CAST(COUNT(o.edge) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT o.k) AS BIGINT) AS missing_keys
FROM edges e LEFT JOIN o USING (edge) GROUP BY 1
