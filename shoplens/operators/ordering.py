"""Global positions and running sums without a single-partition sort.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned on the sort key (Spark samples the key
to balance the ranges, so even a value shared by a third of the rows is
spread over several partitions as long as the key has a unique tiebreaker),
the partition assignment is frozen with a reliable checkpoint, each range is
numbered locally with a window, and each range is shifted by the counts and
sums of the ranges before it. Only one row per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_base


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
    pos_col: str = "pos",
    num_partitions: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 0-based position and inclusive running sums in a global order.

    Rows are ordered by ``partition_by`` then ``order_by``; positions and sums
    restart at each ``partition_by`` group. ``order_by`` should end with a
    unique tiebreaker, or tied rows get an arbitrary (but consistent) order.
    Each entry ``name -> expr`` of ``sums`` adds column ``name``;
    ``size_col`` adds the number of rows in the row's group.
    """
    spark = df.sparkSession
    checkpoint_base(spark)
    sums = dict(sums or {})
    keys = [F.col(c).asc() for c in partition_by] + [_as_col(c) for c in order_by]
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value_cols = {name: f"_v_{name}" for name in sums}
    base = df.select("*", *[expr.alias(value_cols[name]) for name, expr in sums.items()])
    ranged = (
        base.repartitionByRange(parts, *keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    totals = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in value_cols.values()],
    )
    rows = sorted(totals.collect(), key=lambda r: r["_part"])
    offsets = []
    run_n = 0
    value_types = {f.name: f.dataType for f in ranged.schema.fields}
    run_v = {v: _zero(value_types[v]) for v in value_cols.values()}
    for r in rows:
        offsets.append((r["_part"], run_n, *[run_v[v] for v in value_cols.values()]))
        run_n += r["_n"]
        for v in value_cols.values():
            run_v[v] += r[v]
    offset_schema = T.StructType(
        [T.StructField("_part", T.IntegerType()), T.StructField("_off_n", T.LongType())]
        + [T.StructField(f"_off{v}", _sum_type(value_types[v])) for v in value_cols.values()]
    )
    offset_df = spark.createDataFrame(offsets, offset_schema)

    w = Window.partitionBy("_part").orderBy(*keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_lpos", F.row_number().over(w) - 1)
    for v in value_cols.values():
        local = local.withColumn(f"_l{v}", F.sum(v).over(upto))
    # offset_df holds one row per partition, so it is small by construction.
    shifted = local.join(F.broadcast(offset_df), "_part")
    shifted = shifted.withColumn("_gpos", F.col("_off_n") + F.col("_lpos"))
    for v in value_cols.values():
        shifted = shifted.withColumn(f"_g{v}", F.col(f"_off{v}") + F.col(f"_l{v}"))

    if partition_by:
        starts = shifted.groupBy(*partition_by).agg(
            F.min("_gpos").alias("_s_pos"),
            F.count(F.lit(1)).alias("_size"),
            *[F.min(F.col(f"_g{v}") - F.col(v)).alias(f"_s{v}") for v in value_cols.values()],
        )
        shifted = shifted.join(starts, list(partition_by))
        shifted = shifted.withColumn(pos_col, F.col("_gpos") - F.col("_s_pos"))
        for name, v in value_cols.items():
            shifted = shifted.withColumn(name, F.col(f"_g{v}") - F.col(f"_s{v}"))
    else:
        shifted = shifted.withColumn("_size", F.lit(run_n).cast("bigint"))
        shifted = shifted.withColumn(pos_col, F.col("_gpos"))
        for name, v in value_cols.items():
            shifted = shifted.withColumn(name, F.col(f"_g{v}"))
    extra = [F.col("_size").alias(size_col)] if size_col else []
    return shifted.select(*df.columns, pos_col, *sums.keys(), *extra)


def _zero(t: T.DataType) -> Decimal | float | int:
    return {T.DecimalType: Decimal(0), T.FloatType: 0.0, T.DoubleType: 0.0}.get(type(t), 0)


def _sum_type(t: T.DataType) -> T.DataType:
    if isinstance(t, T.DecimalType):
        return T.DecimalType(38, t.scale)
    if isinstance(t, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    return T.LongType()
