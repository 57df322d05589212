-- Net revenue per order month as known at month end, and what changed it later.
WITH {clean_star},
arrivals AS (
  SELECT order_id, CAST(min_by(ingested_at, ingest_seq) AT TIME ZONE 'UTC' AS DATE) AS arrived
  FROM raw_orders GROUP BY order_id
),
done AS (
  SELECT strftime(f.order_date, '%Y-%m') AS month, f.gross_revenue + f.shipping_fee AS sales, f.refund_amount AS refund, f.net_revenue,
         coalesce(a.arrived <= last_day(f.order_date), false) AS known,
         coalesce(r.return_date <= last_day(f.order_date), false) AS back
  FROM order_financials f JOIN arrivals a USING (order_id) LEFT JOIN clean_returns r USING (order_id)
  WHERE f.status = 'completed'
)
SELECT month,
       sum(CASE WHEN known THEN sales ELSE 0 END) - sum(CASE WHEN known AND back THEN refund ELSE 0 END) AS closed_revenue,
       count(*) FILTER (NOT known) AS late_orders,
       sum(CASE WHEN known THEN 0 ELSE sales END) AS late_revenue,
       sum(CASE WHEN known AND back THEN 0 ELSE refund END) AS later_refunds,
       sum(net_revenue) AS final_revenue
FROM done GROUP BY month
