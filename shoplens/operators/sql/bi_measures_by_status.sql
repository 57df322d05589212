-- The seven BI measures by order status; the return-rate denominator counts
-- completed orders over all statuses.
WITH {clean_star},
base AS (
  SELECT f.status, f.customer_id, f.order_id, f.gross_revenue - f.refund_amount AS net, f.returned
  FROM order_financials f
),
per AS (SELECT status, customer_id, COUNT(*) AS n FROM base GROUP BY ALL),
agg AS (
  SELECT status, CAST(SUM(net) AS DECIMAL(38,2)) AS net_revenue, COUNT(DISTINCT order_id) AS orders,
         COUNT(DISTINCT customer_id) AS customers, SUM(returned) AS ret
  FROM base GROUP BY ALL
),
rep AS (SELECT status, SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS repeat_customers FROM per GROUP BY ALL),
done AS (SELECT SUM(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS done FROM base)
SELECT a.status, a.net_revenue, CAST(a.orders AS BIGINT) AS orders, CAST(a.customers AS BIGINT) AS customers,
       CAST(a.net_revenue AS DOUBLE) / NULLIF(a.orders, 0) AS aov,
       CAST(a.ret AS DOUBLE) / NULLIF(d.done, 0) AS return_rate,
       CAST(p.repeat_customers AS BIGINT) AS repeat_customers,
       CAST(p.repeat_customers AS DOUBLE) / NULLIF(a.customers, 0) AS repeat_rate
FROM agg a JOIN rep p USING (status), done d
