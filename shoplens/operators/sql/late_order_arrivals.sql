-- Delivery lag after the order day, per order month, over all raw rows.
WITH t AS (
  SELECT strftime(order_date, '%Y-%m') AS month, order_id,
         date_diff('day', order_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS lag_days
  FROM raw_orders
)
SELECT month, CAST(COUNT(*) AS BIGINT) AS raw_rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       CAST(SUM(CASE WHEN lag_days > 2 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(MAX(lag_days) AS INTEGER) AS max_lag_days
FROM t GROUP BY 1 ORDER BY 1
