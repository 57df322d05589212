-- The seven headline values as (name, value) rows.
WITH {clean_star},
k AS (
  SELECT COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS active_customers,
         SUM(net_revenue) AS net, SUM(gross_margin) AS margin,
         CAST(COALESCE(SUM(CASE WHEN status = 'completed' THEN net_revenue END), 0) * 100 AS HUGEINT) AS done_cents,
         SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done,
         SUM(returned) AS ret
  FROM order_financials
),
per AS (SELECT customer_id, COUNT(*) AS n FROM dedupe_orders WHERE status = 'completed' GROUP BY 1),
r AS (SELECT COUNT(*) AS buyers, SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS rep FROM per)
SELECT * FROM (
  SELECT 'orders' AS name, CAST(orders AS DOUBLE) AS value FROM k
  UNION ALL SELECT 'active_customers', CAST(active_customers AS DOUBLE) FROM k
  UNION ALL SELECT 'net_revenue', CAST(ROUND(net, 2) AS DOUBLE) FROM k
  UNION ALL SELECT 'aov', CASE WHEN done > 0 THEN sign(done_cents) * ((2 * abs(done_cents) + done) // (2 * done)) / 100.0 END FROM k
  UNION ALL SELECT 'gross_margin', CAST(ROUND(margin, 2) AS DOUBLE) FROM k
  UNION ALL SELECT 'return_rate', CASE WHEN done > 0 THEN ((2 * CAST(ret AS HUGEINT) * 10000 + done) // (2 * done)) / 10000.0 END FROM k
  UNION ALL SELECT 'repeat_purchase_rate', CASE WHEN buyers > 0 THEN ((2 * CAST(rep AS HUGEINT) * 10000 + buyers) // (2 * buyers)) / 10000.0 END FROM r
)
