-- One row per order: the first arrival (smallest ingest_seq).
WITH {clean_star}
SELECT * FROM dedupe_orders
