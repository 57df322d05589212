-- The seven BI measures per cleaned acquisition channel; lines and returns follow their order.
WITH {clean_star},
base AS (
  SELECT c.acquisition_channel, f.customer_id, f.order_id, f.status, f.gross_revenue - f.refund_amount AS net, f.returned
  FROM order_financials f
  LEFT JOIN clean_customers c USING (customer_id)
  LEFT JOIN clean_returns r USING (order_id)
),
per AS (SELECT acquisition_channel, customer_id, COUNT(*) AS n FROM base GROUP BY ALL),
agg AS (
  SELECT acquisition_channel, CAST(SUM(net) AS DECIMAL(38,2)) AS net_revenue, COUNT(DISTINCT order_id) AS orders,
         COUNT(DISTINCT customer_id) AS customers, SUM(returned) AS ret,
         SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done
  FROM base GROUP BY ALL
),
rep AS (SELECT acquisition_channel, SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS repeat_customers FROM per GROUP BY ALL)
SELECT a.acquisition_channel, a.net_revenue, CAST(a.orders AS BIGINT) AS orders, CAST(a.customers AS BIGINT) AS customers,
       CAST(a.net_revenue AS DOUBLE) / NULLIF(a.orders, 0) AS aov,
       CAST(a.ret AS DOUBLE) / NULLIF(a.done, 0) AS return_rate,
       CAST(p.repeat_customers AS BIGINT) AS repeat_customers,
       CAST(p.repeat_customers AS DOUBLE) / NULLIF(a.customers, 0) AS repeat_rate
FROM agg a JOIN rep p ON a.acquisition_channel IS NOT DISTINCT FROM p.acquisition_channel
