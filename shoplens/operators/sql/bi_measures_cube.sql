-- The seven BI measures for each subset of month, country, channel and segment.
WITH {clean_star},
base AS (
  SELECT strftime(f.order_date, '%Y-%m') AS month, c.country, c.acquisition_channel, c.customer_segment,
         f.customer_id, f.gross_revenue - f.refund_amount AS net, f.returned, f.status
  FROM order_financials f LEFT JOIN clean_customers c USING (customer_id)
),
slices AS (
  -- One row per subset, combination and customer with an order in it.
  SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                   CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END,
                   CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END) AS sliced_by,
         month, country, acquisition_channel, customer_segment, customer_id,
         count(*) AS n, sum(net) AS net, sum(returned) AS ret, count(*) FILTER (status = 'completed') AS done
  FROM base
  GROUP BY customer_id, CUBE (month, country, acquisition_channel, customer_segment)
)
SELECT sliced_by, month, country, acquisition_channel, customer_segment,
       CAST(sum(net) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(n) AS BIGINT) AS orders, count(*) AS customers,
       CAST(sum(net) AS DOUBLE) / sum(n) AS aov, CAST(sum(ret) AS DOUBLE) / nullif(sum(done), 0) AS return_rate,
       count(*) FILTER (n >= 2) AS repeat_customers, count(*) FILTER (n >= 2) / count(*) AS repeat_rate
FROM slices
GROUP BY sliced_by, month, country, acquisition_channel, customer_segment
