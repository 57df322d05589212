-- Precision, recall and F1 of flagging stand-in scores of at least 0.5.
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
c AS (
  SELECT SUM(CASE WHEN p >= 0.5 AND actual = 1 THEN 1 ELSE 0 END) AS tp,
         SUM(CASE WHEN p >= 0.5 AND actual = 0 THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN p < 0.5 AND actual = 1 THEN 1 ELSE 0 END) AS fn
  FROM scores
),
m AS (
  SELECT tp, fp, fn,
         COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0) AS precision,
         COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0.0) AS recall
  FROM c
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, precision, recall,
       COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1
FROM m
