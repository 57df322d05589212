-- Average precision of the stand-in score: step sum over distinct thresholds.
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
g AS (SELECT p, SUM(actual) AS pos, COUNT(*) AS cnt FROM scores GROUP BY p),
c AS (
  SELECT p, pos,
         SUM(pos) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         SUM(cnt) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS flagged
  FROM g
),
t AS (SELECT SUM(pos) AS P, SUM(pos * CAST(tp AS DOUBLE) / flagged) AS num FROM c)
SELECT CAST((SELECT COUNT(*) FROM scores) AS BIGINT) AS rows, CAST(P AS BIGINT) AS positives,
       CASE WHEN P > 0 THEN num / P END AS avg_precision
FROM t
