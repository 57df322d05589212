-- The data-quality report a warehouse build returns.
WITH {clean_star},
v AS (
  SELECT (SELECT COUNT(*) FROM raw_orders) AS raw_order_rows,
         (SELECT COUNT(DISTINCT order_id) FROM raw_orders) AS clean_orders,
         (SELECT COUNT(*) FROM clean_customers
           WHERE acquisition_channel IS NULL
              OR regexp_full_match(acquisition_channel, (SELECT cls FROM ws) || '*')) AS blanks,
         (SELECT COUNT(*) FROM clean_order_lines WHERE order_id NOT IN (SELECT order_id FROM dedupe_orders)) AS orphan_items,
         (SELECT COUNT(DISTINCT customer_id) FROM raw_customers) AS unique_customers
)
SELECT 'raw_order_rows' AS "check", CAST(raw_order_rows AS BIGINT) AS value FROM v
UNION ALL SELECT 'duplicate_orders_removed', CAST(raw_order_rows - clean_orders AS BIGINT) FROM v
UNION ALL SELECT 'clean_orders', CAST(clean_orders AS BIGINT) FROM v
UNION ALL SELECT 'blank_channels_after_clean', CAST(blanks AS BIGINT) FROM v
UNION ALL SELECT 'orphan_items', CAST(orphan_items AS BIGINT) FROM v
UNION ALL SELECT 'unique_customers', CAST(unique_customers AS BIGINT) FROM v
