-- Five dashboard tiles formatted from the KPI row.
WITH {clean_star},
t AS (
  SELECT COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS active_customers,
         SUM(net_revenue) AS net,
         CAST(COALESCE(SUM(CASE WHEN status = 'completed' THEN net_revenue END), 0) * 100 AS HUGEINT) AS done_cents,
         SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done,
         SUM(returned) AS ret
  FROM order_financials
),
k AS (
  SELECT orders, active_customers, CAST(ROUND(net, 2) AS DOUBLE) AS net_revenue,
         CASE WHEN done > 0 THEN sign(done_cents) * ((2 * abs(done_cents) + done) // (2 * done)) / 100.0 END AS aov,
         CASE WHEN done > 0 THEN ((2 * CAST(ret AS HUGEINT) * 10000 + done) // (2 * done)) / 10000.0 END AS return_rate
  FROM t
)
SELECT 'Orders' AS label, format('{:,}', CAST(orders AS BIGINT)) AS display FROM k
UNION ALL SELECT 'Active customers', format('{:,}', CAST(active_customers AS BIGINT)) FROM k
UNION ALL SELECT 'Net revenue', COALESCE(format('{:,.0f}', net_revenue), '') FROM k
UNION ALL SELECT 'AOV', COALESCE(format('{:,.2f}', CAST(aov AS DOUBLE)), '') FROM k
UNION ALL SELECT 'Return rate', COALESCE(format('{:.1f}', CAST(return_rate AS DOUBLE) * 100) || '%', '') FROM k
