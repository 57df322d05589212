"""Jobs that are run again and again, and files that come back as they were written."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from shoplens import queries
from shoplens.operators import measures, sampling
from shoplens.session import current_run, new_run_dir, publish_run
from shoplens.sources.raw import RAW_ORDER_SCHEMA

from .conftest import data_dir


def _orders(spark, *rows):
    made = [
        (o, "C1", dt.date(2024, 5, 1), f"device {seq}", "card", Decimal("0"), Decimal("0"), "completed", seq, dt.datetime(2024, 5, day, hour))
        for o, seq, day, hour in rows
    ]
    return spark.createDataFrame(made, RAW_ORDER_SCHEMA)


def test_only_published_runs_are_current(spark, tmp_path):
    raw = str(tmp_path / "raw")
    assert current_run(spark, raw, "job") is None
    first, failed, second = (new_run_dir(spark, raw, "job") for _ in range(3))
    publish_run(spark, raw, "job", first)
    assert failed != current_run(spark, raw, "job") == first
    publish_run(spark, raw, "job", second)
    assert current_run(spark, raw, "job") == second


def test_copies_come_from_distinct_rows(spark):
    df = spark.range(50).select((F.col("id") % 25).alias("seq"), F.lit("x").alias("v"))
    counts = sampling.inject_duplicates(df, 10, 3, ["seq"]).groupBy("seq").count().collect()
    assert sorted(r["count"] for r in counts) == [2] * 15 + [3] * 10


def test_status_filter_keeps_the_return_rate_denominator(spark):
    fin = spark.createDataFrame(
        [("C1", "cancelled", 10, 0, 0), ("C1", "completed", 20, 5, 1), ("C2", "cancelled", 30, 0, 0), ("C2", "cancelled", 5, 0, 0), ("C3", "completed", 9, 0, 0)],
        "customer_id string, status string, gross_revenue int, refund_amount int, returned int",
    )
    customers = spark.createDataFrame([("C1", "pro"), ("C2", "pro"), ("C3", "consumer")], "customer_id string, customer_segment string")
    row, = measures.bi_measures(fin, customers=customers, by_customer=["customer_segment"], status="cancelled").collect()
    assert (row["customer_segment"], row["net_revenue"], row["orders"], row["customers"], row["repeat_customers"]) == ("pro", 45, 3, 2, 1)
    assert row["return_rate"] == 0


def test_filtered_measures_run_over_the_tables(spark):
    rows = queries.bi_measures_filtered(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["orders"] >= r["customers"] > 0 for r in rows)
