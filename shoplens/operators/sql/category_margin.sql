-- Item revenue, pre-refund margin, orders and order return rate per category.
WITH {clean_star},
sold AS (
  FROM clean_order_lines NATURAL JOIN raw_products
  SELECT category, sum(quantity * unit_price) AS revenue, sum(quantity * (unit_price - unit_cost)) AS margin
  GROUP BY category
),
touched AS (
  -- An order counts once in every category that it has lines of.
  FROM (SELECT DISTINCT category, order_id FROM clean_order_lines NATURAL JOIN raw_products)
  SELECT category, count(*) AS orders,
         count(*) FILTER (order_id IN (SELECT order_id FROM clean_returns WHERE returned = 1)) AS returned
  GROUP BY category
)
FROM sold JOIN touched USING (category)
SELECT category, CAST(revenue AS DOUBLE) AS item_revenue, CAST(margin AS DOUBLE) AS pre_refund_margin, orders,
       (20000 * returned + orders) // (2 * orders) / 10000.0 AS order_return_rate
ORDER BY pre_refund_margin DESC, category
