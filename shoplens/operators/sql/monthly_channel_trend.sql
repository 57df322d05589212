-- Monthly trend split by the customer's cleaned acquisition channel.
WITH {clean_star},
t AS (
  SELECT strftime(f.order_date, '%Y-%m') AS month, c.acquisition_channel,
         COUNT(*) AS orders, SUM(f.net_revenue) AS net,
         CAST(COALESCE(SUM(CASE WHEN f.status = 'completed' THEN f.net_revenue END), 0) * 100 AS HUGEINT) AS done_cents,
         SUM(CASE WHEN f.status = 'completed' THEN 1 ELSE 0 END) AS done,
         SUM(f.returned) AS ret
  FROM order_financials f LEFT JOIN clean_customers c USING (customer_id)
  GROUP BY 1, 2
)
SELECT month, acquisition_channel, CAST(orders AS BIGINT) AS orders,
       CAST(ROUND(net, 2) AS DOUBLE) AS net_revenue,
       CASE WHEN done > 0 THEN sign(done_cents) * ((2 * abs(done_cents) + done) // (2 * done)) / 100.0 END AS aov,
       CASE WHEN done > 0 THEN ((2 * CAST(ret AS HUGEINT) * 10000 + done) // (2 * done)) / 10000.0 END AS return_rate
FROM t ORDER BY month, acquisition_channel
