-- Repeat-purchase rate by the month of each customer's first completed order.
WITH {clean_star},
per AS (
  SELECT customer_id, MIN(order_date) AS first_order_date, COUNT(*) AS n
  FROM dedupe_orders WHERE status = 'completed' GROUP BY 1
),
t AS (
  SELECT strftime(first_order_date, '%Y-%m') AS cohort_month, COUNT(*) AS customers,
         SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS rep
  FROM per GROUP BY 1
)
SELECT cohort_month, CAST(customers AS BIGINT) AS customers, CAST(rep AS BIGINT) AS repeat_customers,
       ((2 * CAST(rep AS HUGEINT) * 10000 + customers) // (2 * customers)) / 10000.0 AS repeat_rate
FROM t ORDER BY cohort_month
