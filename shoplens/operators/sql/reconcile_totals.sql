-- KPI totals against the sums over months and over channels.
WITH {clean_star},
k AS (SELECT COUNT(*) AS o, SUM(net_revenue) AS n FROM order_financials),
m AS (SELECT SUM(o) AS o, SUM(n) AS n FROM (SELECT strftime(order_date, '%Y-%m'), COUNT(*) AS o, SUM(net_revenue) AS n FROM order_financials GROUP BY 1)),
c AS (
  SELECT SUM(o) AS o, SUM(COALESCE(n, 0)) AS n FROM (
    SELECT cc.acquisition_channel, COUNT(f.order_id) AS o, SUM(f.net_revenue) AS n
    FROM clean_customers cc LEFT JOIN order_financials f USING (customer_id) GROUP BY 1)
),
rows AS (
  SELECT 'orders' AS measure, CAST(k.o AS DOUBLE) AS kpi_total, CAST(m.o AS DOUBLE) AS by_month, CAST(c.o AS DOUBLE) AS by_channel FROM k, m, c
  UNION ALL
  SELECT 'net_revenue', CAST(ROUND(COALESCE(k.n, 0), 2) AS DOUBLE), CAST(ROUND(COALESCE(m.n, 0), 2) AS DOUBLE), CAST(ROUND(c.n, 2) AS DOUBLE) FROM k, m, c
)
SELECT *, kpi_total = by_month AND kpi_total = by_channel AS matches FROM rows
