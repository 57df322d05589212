-- Orders, completed orders, net revenue and AOV per month, device and payment method.
WITH {clean_star},
t AS (
  SELECT strftime(order_date, '%Y-%m') AS month, device, payment_method,
         COUNT(*) AS orders, SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done,
         SUM(net_revenue) AS net,
         CAST(COALESCE(SUM(CASE WHEN status = 'completed' THEN net_revenue END), 0) * 100 AS HUGEINT) AS done_cents
  FROM order_financials GROUP BY ALL
)
SELECT month, device, payment_method, CAST(orders AS BIGINT) AS orders, CAST(done AS BIGINT) AS completed_orders,
       CAST(ROUND(net, 2) AS DOUBLE) AS net_revenue,
       CASE WHEN done > 0 THEN sign(done_cents) * ((2 * abs(done_cents) + done) // (2 * done)) / 100.0 END AS aov
FROM t
