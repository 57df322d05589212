"""Streams over made-up order deliveries: repeats within and across micro-batches, and restarts."""

from __future__ import annotations

import datetime as dt
import decimal

from shoplens.sources.raw import RAW_ORDER_SCHEMA
from shoplens.streaming.orders import order_ingest_stream


def _deliveries(spark, rows):
    when = dt.datetime(2025, 1, 5, 12)
    money = decimal.Decimal("0.00")
    full = [
        dict(order_id=o, customer_id="C1", order_date=dt.date(2025, 1, 1), device=device, payment_method="card", discount_pct=money,
             shipping_fee=money, status="completed", ingest_seq=seq, ingested_at=when)
        for o, seq, device in rows
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_ORDER_SCHEMA) for r in full], RAW_ORDER_SCHEMA)


def test_first_delivery_wins_across_batches_and_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def arrive(*rows):
        _deliveries(spark, rows).repartition(1).write.mode("append").parquet(landing)

    def stored():
        table = order_ingest_stream(spark, landing, state)
        return sorted((r["order_id"], r["device"]) for r in table.collect())

    arrive(("a", 3, "later"), ("a", 1, "first"), ("b", 2, "first"))
    arrive(("a", 4, "replay"), ("c", 5, "first"), ("c", 5, "first"))
    assert stored() == [("a", "first"), ("b", "first"), ("c", "first")]
    # After a restart the stream still knows what it has seen; a file without news adds nothing.
    arrive(("b", 6, "replay"), ("c", 7, "replay"))
    assert stored() == [("a", "first"), ("b", "first"), ("c", "first")]
    arrive(("d", 0, "late"), ("a", 0, "late replay"))
    assert stored() == [("a", "first"), ("b", "first"), ("c", "first"), ("d", "late")]
