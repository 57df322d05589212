-- Completed orders and their rounded averages per exact discount level.
WITH {clean_star},
t AS (
  SELECT discount_pct, COUNT(*) AS orders,
         CAST(SUM(net_revenue) * 100 AS HUGEINT) AS net_cents,
         CAST(SUM(gross_margin) * 100 AS HUGEINT) AS margin_cents,
         SUM(returned) AS ret
  FROM order_financials WHERE status = 'completed' GROUP BY 1
)
SELECT CAST(CAST(ROUND(discount_pct * 100, 0) AS INTEGER) AS VARCHAR) || '%' AS discount_band,
       CAST(orders AS BIGINT) AS orders,
       sign(net_cents) * ((2 * abs(net_cents) + orders) // (2 * orders)) / 100.0 AS avg_net_revenue,
       sign(margin_cents) * ((2 * abs(margin_cents) + orders) // (2 * orders)) / 100.0 AS avg_margin,
       ((2 * CAST(ret AS HUGEINT) * 10000 + orders) // (2 * orders)) / 10000.0 AS return_rate
FROM t ORDER BY discount_pct
