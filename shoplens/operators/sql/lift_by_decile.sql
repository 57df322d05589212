-- Decile lift of the stand-in score; spare rows go to the last deciles.
WITH {clean_star},
hist AS (
  SELECT customer_id, COUNT(*) AS hist_orders
  FROM order_financials WHERE status = 'completed' AND order_date <= DATE '2025-02-28'
  GROUP BY customer_id
),
label AS (
  SELECT DISTINCT customer_id FROM dedupe_orders
  WHERE status = 'completed' AND order_date > DATE '2025-02-28' AND order_date <= DATE '2025-05-31'
),
scores AS (
  SELECT h.customer_id, CASE WHEN l.customer_id IS NULL THEN 0 ELSE 1 END AS actual,
         CAST(h.hist_orders AS DOUBLE) / (CAST(h.hist_orders AS DOUBLE) + 3.0) AS p
  FROM hist h LEFT JOIN label l ON l.customer_id = h.customer_id
),
r AS (
  SELECT actual, ROW_NUMBER() OVER (ORDER BY p DESC, customer_id ASC) AS pos1, COUNT(*) OVER () AS n FROM scores
),
d AS (SELECT actual, CAST((10 * pos1 + n - 1) // n AS INTEGER) AS decile FROM r),
o AS (SELECT AVG(actual) AS overall FROM scores)
SELECT decile, CAST(COUNT(*) AS BIGINT) AS customers, AVG(actual) AS actual_repeat_rate,
       AVG(actual) / NULLIF((SELECT overall FROM o), 0) AS lift_vs_average
FROM d GROUP BY decile
