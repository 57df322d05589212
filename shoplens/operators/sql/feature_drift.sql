-- How far each customer feature moved between the model's cutoff and the end of June 2025.
WITH {clean_star},
points AS (SELECT unnest([DATE '2025-02-28', DATE '2025-06-30']) AS cutoff),
known AS (
  SELECT cutoff, f.*, coalesce(r.return_date <= cutoff, false) AS back
  FROM points, order_financials f LEFT JOIN (SELECT order_id, return_date FROM clean_returns) r USING (order_id)
  WHERE status = 'completed' AND order_date <= cutoff
),
hist AS (
  SELECT cutoff, customer_id, count(*) AS hist_orders,
         sum(gross_revenue + shipping_fee - CASE WHEN back THEN refund_amount ELSE 0 END) AS revenue,
         sum(discount_pct) AS discount, sum(CASE WHEN back THEN returned ELSE 0 END) AS hist_returns,
         date_diff('day', max(order_date), cutoff) AS recency_days
  FROM known GROUP BY cutoff, customer_id
),
features AS (
  SELECT cutoff, unnest([
    {'feature': 'hist_orders', 'v': CAST(hist_orders AS DOUBLE), 't': NULL},
    {'feature': 'hist_revenue', 'v': CAST(revenue AS DOUBLE), 't': NULL},
    {'feature': 'hist_aov', 'v': round(CAST(revenue AS DOUBLE) / hist_orders, 6), 't': NULL},
    {'feature': 'avg_discount', 'v': round(CAST(discount AS DOUBLE) / hist_orders, 6), 't': NULL},
    {'feature': 'hist_returns', 'v': CAST(hist_returns AS DOUBLE), 't': NULL},
    {'feature': 'recency_days', 'v': CAST(recency_days AS DOUBLE), 't': NULL},
    {'feature': 'country', 'v': NULL, 't': country},
    {'feature': 'acquisition_channel', 'v': NULL, 't': acquisition_channel},
    {'feature': 'customer_segment', 'v': NULL, 't': customer_segment}
  ], recursive := true)
  FROM hist LEFT JOIN clean_customers USING (customer_id)
),
shares AS (
  SELECT feature, v, t, count(*) FILTER (cutoff = DATE '2025-02-28') AS ref, count(*) FILTER (cutoff = DATE '2025-06-30') AS cur
  FROM features GROUP BY feature, v, t
),
sized AS (
  SELECT *, sum(ref) OVER (PARTITION BY feature) AS n_ref, sum(cur) OVER (PARTITION BY feature) AS n_cur,
         sum(ref) OVER upto AS ref_upto, sum(cur) OVER upto AS cur_upto
  FROM shares WINDOW upto AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, CAST(n_ref AS BIGINT) AS reference_customers, CAST(n_cur AS BIGINT) AS current_customers,
       CASE WHEN feature IN ('country', 'acquisition_channel', 'customer_segment')
            THEN sum(abs(ref / n_ref - cur / n_cur)) / 2 ELSE max(abs(ref_upto / n_ref - cur_upto / n_cur)) END AS drift
FROM sized GROUP BY feature, n_ref, n_cur
