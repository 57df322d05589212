"""Seeded sampling and stress-test corruption of tables.

Every random choice is a hash of the seed and the row's own content (see
:mod:`shoplens.functions.random`), so results repeat exactly for the same
seed however the data is partitioned, and a lost partition recomputes to the
same rows. Exact-size selections ("exactly k rows") keep the rows up to the
k-th smallest hash, which is found by counting rows by the leading bits of
their hashes; nothing is sorted or stored.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.random import seeded_below, seeded_hash, seeded_uniform
from .relational import partitions_for

# Draw tables up to this many rows are broadcast to the candidate side; larger
# ones are joined by a shuffle on the bucket instead of passing the driver.
BROADCAST_MAX_DRAWS = 250_000
# Rows that share the leading bits of the k-th hash are counted by further bits
# until this many are left.
LAST_ROWS = 10_000
# Weighted rows are laid out in groups of about this size, up to a number of
# groups whose sums fit the driver with ease.
GROUP_ROWS = 50_000
MAX_GROUPS = 1 << 16


def weighted_sample(
    df: DataFrame, weight: str, n: int, seed: int, order_cols: list[str], draws_per_bucket: int = 32, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Draw ``n`` rows with replacement, each with chance proportional to ``weight``.

    Rows are dealt into groups by a hash of their content. The groups are laid
    end to end on [0, W), W the total weight, and so are the rows within each,
    in ``order_cols`` order; draw i lands on point ``hash(seed, i) mod W`` and
    picks the row whose interval holds it. Running sums are taken within the
    groups only, so the table is never sorted as a whole. The interval lookup is an
    equi-join on fixed-width buckets of that line, each row listed in the one
    or two buckets its interval touches, plus a range filter. Returns
    ``draw`` (0 to n-1) and the row's columns. ``weight`` must be a
    non-negative whole number.
    """
    spark = df.sparkSession
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("total"),
        F.coalesce(F.max(weight), F.lit(0)).alias("largest"),
    ).first()
    total = int(stats["total"])
    columns = df.columns
    if n <= 0 or total <= 0:
        return spark.createDataFrame([], f"draw bigint, {', '.join(_ddl(df, c) for c in columns)}")
    width = max(int(stats["largest"]), math.ceil(draws_per_bucket * total / max(int(stats["rows"]), 1)), 1)

    groups = min(max(int(stats["rows"]) // group_rows, 1), MAX_GROUPS)
    dealt = df.where(F.col(weight) > 0).withColumn("_group", F.pmod(seeded_hash(seed, *order_cols), F.lit(groups)))
    parts = partitions_for(spark, int(stats["rows"]))
    sums = sorted(dealt.groupBy("_group").agg(F.sum(F.col(weight).cast("bigint"))).collect())
    before = zip((g for g, _ in sums), accumulate((w for _, w in sums), initial=0))
    offsets = spark.createDataFrame(list(before), "_group bigint, _before bigint")
    # One row per group, at most MAX_GROUPS.
    within = Window.partitionBy("_group").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if parts:
        dealt = dealt.repartition(parts, "_group")
    laid = dealt.join(F.broadcast(offsets), "_group").withColumn("_end", F.col("_before") + F.sum(F.col(weight).cast("bigint")).over(within))
    spans = laid.select(
        *columns, (F.col("_end") - F.col(weight)).alias("_start"), "_end"
    ).withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col("_start") / width), F.floor((F.col("_end") - 1) / width))),
    )
    if parts and n > BROADCAST_MAX_DRAWS:
        spans = spans.repartition(parts, "_bucket")
    draws = spark.range(n).select(
        F.col("id").alias("draw"), seeded_below(seed, F.lit(total), F.col("id")).alias("_point")
    ).withColumn("_bucket", F.floor(F.col("_point") / width))
    if n <= BROADCAST_MAX_DRAWS:
        draws = F.broadcast(draws)
    hit = spans.join(draws, "_bucket").where(
        (F.col("_point") >= F.col("_start")) & (F.col("_point") < F.col("_end"))
    )
    return hit.select("draw", *columns)


def _ddl(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"


def weighted_pick_per_group(
    df: DataFrame, group: str, key: str, weight: str, k: int, seed: int
) -> DataFrame:
    """Up to ``k`` distinct rows per group, drawn without replacement by weight.

    Each row gets the key ``-ln(u) / weight`` (Efraimidis and Spirakis,
    2006); taking the smallest keys in order is the same as successive
    weighted draws without replacement. Rows with weight 0 never qualify.
    Spark keeps only the top k per group on each partition before the
    shuffle, so a large group never lands whole in one task.
    """
    scored = df.where(F.col(weight) > 0).withColumn(
        "_key", -F.log(seeded_uniform(seed, F.col(key))) / F.col(weight).cast("double")
    )
    order = Window.partitionBy(group).orderBy(F.col("_key").asc(), F.col(key).asc())
    picked = scored.withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= k)
    return picked.select(group, F.col("pick").cast("int").alias("pick"), key)


def first_by_hash(df: DataFrame, k: int, seed: int, key_cols: list[str], eligible: Column | None = None) -> Column:
    """A condition that holds for exactly min(k, eligible rows) rows of ``df``.

    They are the eligible rows with the smallest seeded hashes of ``key_cols``,
    which must tell the rows apart. The table is read about twice, for the
    counts and to look at the few rows around the k-th.
    """
    eligible = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    draw = seeded_hash(seed, *[F.col(c) for c in key_cols])
    rows = df.where(eligible)
    for shift in (48, 32, 16, 0):
        # Rows agree in all bits above, so there are at most 65,536 counts.
        lead = F.shiftright(draw, shift)
        for place, n in sorted(rows.groupBy(lead).count().collect()):
            if n > k:
                break
            k -= n
        else:
            return eligible
        rows = rows.where(lead == place)
        if k == 0:
            return eligible & (lead < place)
        if n <= LAST_ROWS:
            break
    order = F.struct(draw, *[F.col(c) for c in key_cols])
    found = rows.select(order.alias("at")).orderBy("at").limit(k).agg(F.max("at").alias("at"))
    # A literal takes the type of its Python value; the comparison needs that of the key.
    last = F.struct(*[F.lit(v) for v in found.first()["at"]]).cast(found.schema["at"].dataType)
    return eligible & (order <= last)


CORRUPTION_MODES = ("upper", "lower", "blank")


def corrupt_values(df: DataFrame, column: str, key: str, k: int, mode: str, seed: int) -> DataFrame:
    """Change the case of, or blank, exactly k non-null values of ``column``."""
    if mode not in CORRUPTION_MODES:
        raise ValueError(f"mode must be one of {CORRUPTION_MODES}")
    chosen = first_by_hash(df, k, seed, [key], F.col(column).isNotNull())
    changed = {"upper": F.upper(F.col(column)), "lower": F.lower(F.col(column)), "blank": F.lit("")}[mode]
    return df.withColumn(column, F.when(chosen, changed).otherwise(F.col(column)))


def inject_duplicates(df: DataFrame, k: int, seed: int, key_cols: list[str]) -> DataFrame:
    """All rows plus exact copies of k distinct rows chosen at random by seed.

    Rows that agree in ``key_cols`` are copies of each other and count once.

    The result is spread over partitions by a seeded hash, so the copies are
    mixed in with the originals rather than appended at the end.
    """
    distinct = df.dropDuplicates(key_cols)
    copies = distinct.where(first_by_hash(distinct.select(key_cols), k, seed, key_cols))
    mixed = df.unionByName(copies)
    return mixed.repartition(seeded_hash(seed + 1, *[F.col(c) for c in df.columns]))
