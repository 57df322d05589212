-- Customers and revenue of every first-purchase month in each month since, empty months included.
WITH {clean_star},
bought AS (
  SELECT customer_id, date_trunc('month', order_date) AS month, net_revenue
  FROM order_financials WHERE status = 'completed' AND order_date IS NOT NULL
),
joined AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n FROM joined GROUP BY cohort),
grid AS (
  SELECT cohort, n, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM bought)) + 1)) AS since FROM sizes
),
cells AS (
  SELECT cohort, date_diff('month', cohort, month) AS since, count(DISTINCT customer_id) AS active, sum(net_revenue) AS revenue
  FROM bought JOIN joined USING (customer_id) GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(since AS INTEGER) AS months_since, n AS cohort_customers,
       ifnull(active, 0) AS active_customers, ifnull(active, 0) / n AS retention_rate, ifnull(revenue, 0) AS net_revenue
FROM grid LEFT JOIN cells USING (cohort, since)
