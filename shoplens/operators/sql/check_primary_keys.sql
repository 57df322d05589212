-- Rows, distinct keys and repeated keys of each keyed raw table.
WITH k AS (
  SELECT 'raw_customers' AS table_name, customer_id AS key FROM raw_customers
  UNION ALL SELECT 'raw_products', product_id FROM raw_products
  UNION ALL SELECT 'raw_orders', order_id FROM raw_orders
  UNION ALL SELECT 'raw_returns', order_id FROM raw_returns
),
per AS (SELECT table_name, key, COUNT(*) AS n FROM k GROUP BY ALL)
SELECT table_name, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_keys
FROM per GROUP BY 1
