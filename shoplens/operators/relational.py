"""Relational building blocks with their scale rules made explicit."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a table that one task sorts or groups. A task over a million order lines
#: and their orders takes about half a gigabyte.
PARTITION_ROWS = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """Shuffle partitions that so many rows need, or None if the session's number is enough.

    A session deals any number of rows into the same number of partitions, so
    the memory of a task would grow with the table.
    """
    needed = math.ceil(rows / PARTITION_ROWS)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """N:1 join of a fact to a dimension on ``key``.

    Spark broadcasts the dimension if its size allows, and otherwise splits
    the partitions of hot keys while the join runs.
    """
    return fact.join(dim, key, how)


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key has no parent row (anti join)."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias(child_key))
    return child.join(keys, child_key, "left_anti")


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` (ties between copies only).

    The rows are hash-partitioned by ``keys`` first and reduced after the
    shuffle with the minimum of a ``(order_by..., other columns)`` struct. A
    map-side partial aggregate is skipped on purpose: when repeats are rare it
    would sort every row to remove almost none. ``partitions`` is the number of
    partitions of the result, by default the session's.
    """
    keys = list(keys)
    order_by = list(order_by)
    others = [c for c in df.columns if c not in keys and c not in order_by]
    first = F.min(F.struct(*[F.col(c) for c in order_by + others])).alias("_first")
    return (
        df.repartition(*([partitions] if partitions else []), *keys)
        .groupBy(*keys)
        .agg(first)
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + others])
    )


def drop_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key exists in the parent (semi join); repeats kept."""
    return child.join(parent.select(key), key, "left_semi")


def left_join_default(left: DataFrame, right: DataFrame, key: str, defaults: Mapping[str, object]) -> DataFrame:
    """Left join, then replace NULLs the join introduced in ``defaults``' columns."""
    joined = left.join(right, key, "left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(right.schema[name].dataType)))
    return joined


def dense_rank_top_k(df: DataFrame, value: str, tiebreak: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``value`` and their global dense rank.

    Only the top k rows can hold the k smallest dense ranks, and a row's
    dense rank counts only larger values, all of which are among those rows.
    Spark keeps k rows per partition and merges them, so nothing is sorted
    in one task beyond k rows.
    """
    top = df.orderBy(F.col(value).desc(), F.col(tiebreak)).limit(k)
    return top.withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.col(value).desc())).cast("int"))


def score_buckets(pos_col: str, size_col: str, k: int = 10) -> Column:
    """Bucket 1..k of a 0-based position among ``size`` rows.

    Bucket d holds positions floor((d-1)n/k) up to floor(dn/k), so when n is
    not a multiple of k the larger buckets come last (unlike ``ntile``).
    Computed as ceil(k * r / n) for the 1-based position r, by integer division.
    """
    return F.expr(f"CAST(({k} * ({pos_col} + 1) + {size_col} - 1) div {size_col} AS INT)")
