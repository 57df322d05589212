-- Each channel's change in revenue from the first half of 2024 to that of 2025, split into its causes.
WITH {clean_star},
halves AS (
  SELECT customer_id, year(order_date) AS y, count(*) AS n, sum(net_revenue) AS r
  FROM order_financials
  WHERE status = 'completed' AND year(order_date) IN (2024, 2025) AND month(order_date) <= 6
  GROUP BY ALL
),
pairs AS (
  SELECT acquisition_channel, a.n AS n0, b.n AS n1, a.r AS r0, b.r AS r1
  FROM (SELECT * FROM halves WHERE y = 2024) a
  FULL JOIN (SELECT * FROM halves WHERE y = 2025) b USING (customer_id)
  JOIN clean_customers USING (customer_id)
)
SELECT acquisition_channel,
       count(*) FILTER (n0 IS NULL) AS gained_customers,
       count(*) FILTER (n1 IS NULL) AS lost_customers,
       count(n0 + n1) AS kept_customers,
       coalesce(sum(r0), 0) AS before_revenue,
       coalesce(sum(r1) FILTER (n0 IS NULL), 0) AS gained_revenue,
       coalesce(-sum(r0) FILTER (n1 IS NULL), 0) AS lost_revenue,
       coalesce(sum((n1 - n0) * CAST(r0 AS DOUBLE) / n0), 0) AS frequency_effect,
       coalesce(sum(CAST(r1 AS DOUBLE) - n1 * CAST(r0 AS DOUBLE) / n0), 0) AS order_value_effect,
       coalesce(sum(r1), 0) AS after_revenue
FROM pairs GROUP BY acquisition_channel
