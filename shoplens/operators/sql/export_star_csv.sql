-- Rows of each exported star-schema table.
WITH {clean_star}
SELECT 'dim_customer' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM clean_customers
UNION ALL SELECT 'dim_product', COUNT(*) FROM raw_products
UNION ALL SELECT 'fact_order', COUNT(*) FROM dedupe_orders
UNION ALL SELECT 'fact_order_item', COUNT(*) FROM clean_order_lines
UNION ALL SELECT 'fact_return', COUNT(*) FROM clean_returns
