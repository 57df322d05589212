-- Revenue, cost of goods and units per (category, order) of kept lines.
WITH {clean_star}
SELECT p.category, l.order_id,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(l.quantity * p.unit_cost) AS DECIMAL(38,2)) AS cogs,
       CAST(SUM(l.quantity) AS BIGINT) AS units
FROM clean_order_lines l JOIN raw_products p USING (product_id)
GROUP BY 1, 2
