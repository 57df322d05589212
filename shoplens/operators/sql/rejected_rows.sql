-- Rejected raw rows per source table, order and reason.
WITH dup AS (
  SELECT 'raw_orders' AS source_table, order_id, 'duplicate_order' AS reason, COUNT(*) - 1 AS n
  FROM raw_orders GROUP BY order_id HAVING COUNT(*) > 1
),
lines AS (
  SELECT 'raw_order_items', order_id, 'orphan_line', COUNT(*) FROM raw_order_items
  WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) GROUP BY order_id
),
rets AS (
  SELECT 'raw_returns', order_id, 'orphan_return', COUNT(*) FROM raw_returns
  WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) GROUP BY order_id
)
SELECT source_table, order_id, reason, CAST(n AS BIGINT) AS rejected_rows
FROM (SELECT * FROM dup UNION ALL SELECT * FROM lines UNION ALL SELECT * FROM rets)
