-- Pass/fail rules over the quality report.
WITH {clean_star},
v AS (
  SELECT (SELECT COUNT(*) FROM raw_orders) - (SELECT COUNT(DISTINCT order_id) FROM raw_orders) AS dups,
         (SELECT COUNT(*) FROM clean_order_lines WHERE order_id NOT IN (SELECT order_id FROM dedupe_orders)) AS orphans,
         (SELECT COUNT(*) FROM clean_customers
           WHERE acquisition_channel IS NULL
              OR regexp_full_match(acquisition_channel, (SELECT cls FROM ws) || '*')) AS blanks
)
SELECT 'duplicates_removed' AS rule, CAST(dups AS BIGINT) AS value, dups > 0 AS passed FROM v
UNION ALL SELECT 'no_orphan_items', CAST(orphans AS BIGINT), orphans = 0 FROM v
UNION ALL SELECT 'no_blank_channels', CAST(blanks AS BIGINT), blanks = 0 FROM v
