-- Revenue, cost of goods and units per order with kept lines.
WITH {clean_star}
SELECT order_id, CAST(gross_revenue AS DECIMAL(38,2)) AS gross_revenue,
       CAST(cogs AS DECIMAL(38,2)) AS cogs, CAST(units AS BIGINT) AS units
FROM item_rollup
