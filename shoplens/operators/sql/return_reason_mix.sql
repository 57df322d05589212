-- Returned orders, refunds and shares per return reason.
WITH {clean_star},
r AS (
  SELECT f.order_id, f.refund_amount, f.gross_revenue, c.return_reason
  FROM order_financials f LEFT JOIN clean_returns c USING (order_id)
  WHERE f.returned = 1
),
per AS (
  SELECT return_reason, COUNT(*) AS n, SUM(refund_amount) AS refund, SUM(gross_revenue) AS gross
  FROM r GROUP BY return_reason
),
tot AS (SELECT COUNT(*) AS all_returns FROM r)
SELECT return_reason, CAST(n AS BIGINT) AS returned_orders, CAST(ROUND(refund, 2) AS DOUBLE) AS refund_amount,
       ((2 * CAST(n AS HUGEINT) * 10000 + all_returns) // (2 * all_returns)) / 10000.0 AS share_of_returns,
       CASE WHEN gc > 0 THEN sign(rc) * ((2 * abs(rc) * 10000 + gc) // (2 * gc)) / 10000.0 END AS refund_rate
FROM (SELECT *, CAST(refund * 100 AS HUGEINT) AS rc, CAST(gross * 100 AS HUGEINT) AS gc FROM per), tot
