-- Share of each channel's customers who ordered again within so many days.
WITH {clean_star},
numbered AS (
  SELECT customer_id, order_date, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS nth
  FROM dedupe_orders WHERE status = 'completed'
),
followed AS (
  SELECT a.customer_id, b.order_date - a.order_date AS wait,
         coalesce(b.order_date, (SELECT max(order_date) FROM numbered)) - a.order_date AS seen
  FROM numbered a LEFT JOIN numbered b ON a.customer_id = b.customer_id AND b.nth = 2
  WHERE a.nth = 1
),
channel_waits AS (SELECT acquisition_channel, wait, seen FROM followed JOIN clean_customers USING (customer_id)),
returned AS (SELECT acquisition_channel, wait AS days, count(*) AS second_orders FROM channel_waits WHERE wait IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT r.acquisition_channel, r.days, r.second_orders, count(*) AS at_risk
  FROM returned r JOIN channel_waits w ON w.acquisition_channel = r.acquisition_channel AND w.seen >= r.days
  GROUP BY ALL
)
SELECT acquisition_channel, CAST(days AS INTEGER) AS days, at_risk, second_orders,
       1 - product(1 - second_orders / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY days) AS repeat_share
FROM risk
