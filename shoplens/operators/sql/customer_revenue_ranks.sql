-- Dense revenue rank of every customer, with the customers and revenue up to that rank.
WITH {clean_star},
spend AS (
  SELECT customer_id, count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
  FROM order_financials WHERE status = 'completed' GROUP BY customer_id
)
SELECT customer_id, orders, net_revenue, dense_rank() OVER best AS revenue_rank,
       count(*) OVER best / count(*) OVER () AS customer_share,
       CAST(sum(net_revenue) OVER best AS DOUBLE) / nullif(CAST(sum(net_revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM spend
WINDOW best AS (ORDER BY net_revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
