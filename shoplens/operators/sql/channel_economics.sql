-- Customers, orders, net revenue and per-customer ratios per cleaned channel.
WITH {clean_star},
bought AS (
  FROM order_financials SELECT customer_id, count(*) AS n, sum(net_revenue) AS revenue GROUP BY customer_id
),
channels AS (
  FROM clean_customers LEFT JOIN bought USING (customer_id)
  SELECT acquisition_channel, count(*) AS customers, CAST(ifnull(sum(n), 0) AS BIGINT) AS orders, sum(revenue) AS revenue
  GROUP BY acquisition_channel
)
FROM channels
SELECT acquisition_channel, customers, orders, CAST(revenue AS DOUBLE) AS net_revenue,
       (200 * orders + customers) // (2 * customers) / 100.0 AS orders_per_customer,
       sign(revenue) * ((2 * CAST(abs(revenue) * 100 AS HUGEINT) + customers) // (2 * customers)) / 100.0 AS revenue_per_customer
ORDER BY net_revenue DESC NULLS LAST, acquisition_channel
