-- For every product, the five products most closely tied to it in completed orders.
WITH {clean_star},
held AS (
  SELECT DISTINCT order_id, product_id FROM clean_order_lines JOIN dedupe_orders USING (order_id) WHERE status = 'completed'
),
sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
scored AS (
  SELECT p.product_id, p.partner_id, p.orders_together, p.orders_together / (s.n + t.n - p.orders_together) AS affinity
  FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes t ON t.product_id = p.partner_id
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY affinity DESC, partner_id) AS INTEGER) AS partner_rank,
       partner_id, orders_together, affinity
FROM scored QUALIFY partner_rank <= 5
