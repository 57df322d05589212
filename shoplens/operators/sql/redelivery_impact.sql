-- Orders whose last delivery differs from their first, per field, with their revenue under either.
WITH {clean_star},
last_delivery AS (
  SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1
),
compared AS (
  SELECT f.net_revenue AS first_net,
         CASE WHEN l.status = 'completed' THEN f.gross_revenue + l.shipping_fee - f.refund_amount ELSE 0 END AS last_net,
         unnest([
           {'field': 'customer_id', 'changed': f.customer_id IS DISTINCT FROM l.customer_id},
           {'field': 'order_date', 'changed': f.order_date IS DISTINCT FROM l.order_date},
           {'field': 'device', 'changed': f.device IS DISTINCT FROM l.device},
           {'field': 'payment_method', 'changed': f.payment_method IS DISTINCT FROM l.payment_method},
           {'field': 'discount_pct', 'changed': f.discount_pct IS DISTINCT FROM l.discount_pct},
           {'field': 'shipping_fee', 'changed': f.shipping_fee IS DISTINCT FROM l.shipping_fee},
           {'field': 'status', 'changed': f.status IS DISTINCT FROM l.status}
         ]) AS test
  FROM order_financials f JOIN last_delivery l USING (order_id)
)
SELECT test.field AS field, count(*) FILTER (test.changed) AS changed_orders,
       sum(CASE WHEN test.changed THEN first_net ELSE 0 END) AS first_revenue,
       sum(CASE WHEN test.changed THEN last_net ELSE 0 END) AS last_revenue
FROM compared GROUP BY ALL
