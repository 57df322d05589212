-- What discounts, refunds and costs take from each product's list-price value in completed orders.
WITH {clean_star},
sold AS (
  SELECT l.order_id, l.quantity, l.unit_price, l.quantity * l.unit_price AS paid, p.*
  FROM clean_order_lines l JOIN raw_products p USING (product_id) JOIN dedupe_orders o USING (order_id)
  WHERE o.status = 'completed'
),
totals AS (SELECT order_id, sum(paid) AS total FROM sold GROUP BY order_id)
SELECT product_id, category, subcategory, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (r.returned = 1) AS returned_orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * list_price) AS list_value,
       sum(quantity * (list_price - unit_price)) AS discounts,
       ifnull(sum(CASE WHEN total <> 0 THEN CAST(r.refund_amount AS DOUBLE) * CAST(paid AS DOUBLE) / CAST(total AS DOUBLE) END), 0) AS refunds,
       sum(quantity * unit_cost) AS cost,
       CAST(list_value - discounts - cost AS DOUBLE) - refunds AS margin
FROM sold JOIN totals USING (order_id) LEFT JOIN clean_returns r USING (order_id)
GROUP BY product_id, category, subcategory
