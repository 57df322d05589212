-- Orders, net revenue, AOV, gross margin and return rate per order month.
WITH {clean_star},
m AS (
  SELECT strftime(order_date, '%Y-%m') AS month,
         COUNT(*) AS orders,
         SUM(net_revenue) AS net, SUM(gross_margin) AS margin,
         CAST(COALESCE(SUM(CASE WHEN status = 'completed' THEN net_revenue END), 0) * 100 AS HUGEINT) AS done_cents,
         SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done,
         SUM(returned) AS ret
  FROM order_financials GROUP BY 1
)
SELECT month, CAST(orders AS BIGINT) AS orders,
       CAST(ROUND(net, 2) AS DOUBLE) AS net_revenue,
       CASE WHEN done > 0 THEN sign(done_cents) * ((2 * abs(done_cents) + done) // (2 * done)) / 100.0 END AS aov,
       CAST(ROUND(margin, 2) AS DOUBLE) AS gross_margin,
       CASE WHEN done > 0 THEN ((2 * CAST(ret AS HUGEINT) * 10000 + done) // (2 * done)) / 10000.0 END AS return_rate
FROM m ORDER BY month
