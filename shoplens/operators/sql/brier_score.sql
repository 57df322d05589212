-- Brier score of the stand-in score.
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
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows, AVG(power(p - actual, 2)) AS brier FROM scores
