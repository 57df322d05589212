-- Cohort repeat rate split by the customer's cleaned acquisition channel.
WITH {clean_star},
per AS (
  SELECT customer_id, MIN(order_date) AS first_order_date, COUNT(*) AS n
  FROM dedupe_orders WHERE status = 'completed' GROUP BY 1
),
t AS (
  SELECT strftime(p.first_order_date, '%Y-%m') AS cohort_month, c.acquisition_channel,
         COUNT(*) AS customers, SUM(CASE WHEN p.n >= 2 THEN 1 ELSE 0 END) AS rep
  FROM per p LEFT JOIN clean_customers c USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, acquisition_channel, CAST(customers AS BIGINT) AS customers,
       CAST(rep AS BIGINT) AS repeat_customers,
       ((2 * CAST(rep AS HUGEINT) * 10000 + customers) // (2 * customers)) / 10000.0 AS repeat_rate
FROM t ORDER BY cohort_month, acquisition_channel
