"""Cleaning: raw exports to the star schema.

* customers: canonical country spelling, blank channels become ``unknown``;
* orders: one row per ``order_id``, the first arrival (smallest
  ``ingest_seq``) winning even when a later delivery differs;
* order lines and returns: rows whose order is unknown are dropped; lines are
  never deduplicated, identical lines all count.

The order deduplication is one hash shuffle on ``order_id`` followed by an
aggregate, and the two orphan filters are semi joins against its
output, so the lines, returns and orders all end up partitioned by
``order_id`` and later order-grain joins need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import canonical_country, fill_blank
from ..session import checkpoint_base
from ..sources.raw import ORDER_COLUMNS, read_raw_table
from .relational import dedupe_keep_first, drop_orphans, find_orphans, partitions_for


@dataclass(frozen=True)
class RawTables:
    """The five raw exports, typed."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    returns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str) -> RawTables:
        return cls(
            customers=read_raw_table(spark, raw_dir, "raw_customers"),
            products=read_raw_table(spark, raw_dir, "raw_products"),
            orders=read_raw_table(spark, raw_dir, "raw_orders"),
            order_items=read_raw_table(spark, raw_dir, "raw_order_items"),
            returns=read_raw_table(spark, raw_dir, "raw_returns"),
        )

    def order_partitions(self) -> int | None:
        """Partitions by order id that these tables need, or None if the session's number is enough.

        Counting the rows of Parquet files reads their footers only.
        """
        rows = max(self.orders.count(), self.order_items.count(), self.returns.count())
        return partitions_for(self.orders.sparkSession, rows)

    def dealt(self, partitions: int | None, *names: str) -> RawTables:
        """The same tables, the named ones dealt by order id into ``partitions``; joins by order id keep to them."""
        if partitions is None:
            return self
        return replace(self, **{name: getattr(self, name).repartition(partitions, "order_id") for name in names})


@dataclass(frozen=True)
class CleanStar:
    """The cleaned star schema: two dimensions and three facts."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    returns: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customers,
            "dim_product": self.products,
            "fact_order": self.orders,
            "fact_order_item": self.order_items,
            "fact_return": self.returns,
        }


def clean_customers(customers: DataFrame) -> DataFrame:
    """Canonicalise country and fill blank acquisition channels."""
    return customers.select(
        "customer_id",
        "signup_date",
        canonical_country(F.col("country")).alias("country"),
        fill_blank(F.col("acquisition_channel"), "unknown").alias("acquisition_channel"),
        "customer_segment",
    )


def dedupe_orders(raw_orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Keep the first arrival of each order: the row with the smallest ingest_seq.

    Rows sharing an ``ingest_seq`` are copies, so the minimum of the
    ``(ingest_seq, ...)`` struct picks one well-defined row. Repeats are a
    small share of deliveries, so a map-side partial aggregate would sort
    every row to remove almost none; the rows are hash-partitioned by
    ``order_id`` first and reduced after the shuffle, which also leaves the
    result partitioned for the order-grain joins that follow.
    """
    rows = raw_orders.select(*ORDER_COLUMNS, "ingest_seq")
    return dedupe_keep_first(rows, ["order_id"], ["ingest_seq"], partitions).select(*ORDER_COLUMNS)


def order_keys(orders: DataFrame) -> DataFrame:
    """Distinct order ids of an order table (already unique after dedupe)."""
    return orders.select("order_id")


def clean_order_lines(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order exists, all repeats kept. ``orders`` may be raw or clean."""
    return drop_orphans(raw_items, order_keys(orders), "order_id")


def clean_returns(raw_returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Return records whose order exists."""
    return drop_orphans(raw_returns, order_keys(orders), "order_id")


def clean_star(raw: RawTables, store_orders: bool = False) -> CleanStar:
    """Apply every cleaning step; one lazy plan per table.

    ``store_orders`` deduplicates the orders now and stores them, for jobs that
    go on to use several of the tables.
    """
    partitions = raw.order_partitions()
    raw = raw.dealt(partitions, "order_items")
    orders = dedupe_orders(raw.orders, partitions)
    if store_orders:
        checkpoint_base(orders.sparkSession)
        orders = orders.checkpoint(eager=True)
    return CleanStar(
        customers=clean_customers(raw.customers),
        products=raw.products,
        orders=orders,
        order_items=clean_order_lines(raw.order_items, orders),
        returns=clean_returns(raw.returns, orders),
    )


def rejected_rows(raw: RawTables) -> dict[str, DataFrame]:
    """Per source table the raw rows that cleaning discards, as they are, with the reason.

    ``duplicate_order``: raw order rows other than the single kept first
    arrival (exact repeats of the kept row included). ``orphan_line`` and
    ``orphan_return``: lines and returns whose order is absent.
    """
    arrival = Window.partitionBy("order_id").orderBy("ingest_seq")
    repeats = raw.orders.withColumn("_copy", F.row_number().over(arrival)).where(F.col("_copy") > 1).drop("_copy")
    keys = order_keys(raw.orders)
    return {
        "raw_orders": repeats.withColumn("reason", F.lit("duplicate_order")),
        "raw_order_items": find_orphans(raw.order_items, keys, "order_id").withColumn("reason", F.lit("orphan_line")),
        "raw_returns": find_orphans(raw.returns, keys, "order_id").withColumn("reason", F.lit("orphan_return")),
    }


def count_rejected(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected-row counts per (source table, order, reason)."""
    rows = [df.select(F.lit(source).alias("source_table"), "order_id", "reason") for source, df in rejected.items()]
    return reduce(DataFrame.union, rows).groupBy("source_table", "order_id", "reason").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
