"""Structured Streaming jobs over order deliveries landing as Parquet files.

Both jobs read the landing folder as an unbounded stream. Which orders were
seen before is keyed state of the stream: a micro-batch looks up the ids it
brings and no others, so its cost does not grow with the orders stored. A
re-delivery, however late, finds its order known and loses; no watermark
discards data, so no row is dropped for lateness.

``foreachBatch`` appends the new orders of each micro-batch to an
:class:`~shoplens.plans.ingest.OrderTable` under the micro-batch id. Spark's
checkpoint replays an unfinished micro-batch with the same id and state; the
replay commits a new attempt with the same rows, so the order table sees each
batch exactly once.

:func:`monthly_trend_stream` also keeps additive per-month sums of the orders
each micro-batch newly accepted, stored under the same (batch, attempt) as
those orders; the monthly trend is the sums of the current attempts, rounded,
so a month row is updated whenever a late order for it arrives. Nothing is
overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as R
from ..operators.financials import financials_from_rollup, item_rollup
from ..plans.ingest import ATTEMPT, BATCH, OrderTable, new_attempt_id, select_attempts
from ..sources.raw import ORDER_COLUMNS, RAW_ORDER_SCHEMA


def order_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw order deliveries landing in ``landing_dir``, oldest files first."""
    return (
        spark.readStream.schema(RAW_ORDER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


#: Keeps state on the executors' disks; the default one keeps all of it in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Orders that no earlier micro-batch brought, each as first delivered (smallest ``ingest_seq``).

    The state holds when an order was first seen. All rows of a micro-batch
    share one timestamp, also when it is replayed, so an order is new if that
    is both its first and its latest.
    """
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    seen = stream.select("order_id", F.current_timestamp().alias("seen"), "ingest_seq", *rest)
    known = seen.groupBy("order_id").agg(F.min(F.struct("seen", "ingest_seq", *rest)).alias("first"), F.max("seen").alias("latest"))
    return known.where(F.col("first.seen") == F.col("latest")).select("order_id", *[F.col(f"first.{c}").alias(c) for c in rest])


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Handle the new orders of every micro-batch until the stream has caught up."""
    spark = stream.sparkSession
    own_store = spark.conf.get(_STATE_STORE_KEY, "") == ""
    if own_store:
        spark.conf.set(_STATE_STORE_KEY, STATE_STORE)
    try:
        query = (
            first_deliveries(stream)
            .writeStream.outputMode("update")
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        if own_store:
            spark.conf.unset(_STATE_STORE_KEY)


def order_ingest_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int = 1
) -> DataFrame:
    """Maintain the deduplicated order table from the stream; return it when caught up."""
    table = OrderTable(spark, f"{state_dir}/table")

    def store(orders: DataFrame, epoch: int) -> None:
        table.store(orders.withColumn(BATCH, F.lit(int(epoch)).cast("bigint")), [int(epoch)])

    _run(order_stream(spark, landing_dir, files_per_trigger), store, f"{state_dir}/stream")
    return table.table()


def monthly_trend_stream(
    spark: SparkSession,
    landing_dir: str,
    lines: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    state_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Monthly trend kept current as orders stream in; static lines, products, returns.

    The lines and returns are reduced to one row per order once and stored in
    the order of their ids. A micro-batch reads only the range of ids that its
    new orders span, so with ids issued in sequence that is the time over which
    orders arrive late, not all of the history.
    """
    details_path = f"{state_dir}/order_details/{new_attempt_id()}"
    rollup = item_rollup(lines, products)
    details = rollup.join(returns, "order_id", "full").repartitionByRange("order_id").sortWithinPartitions("order_id")
    details.write.parquet(details_path)
    details = spark.read.schema(details.schema).parquet(details_path)
    table = OrderTable(spark, f"{state_dir}/table")
    sums_path = f"{state_dir}/month_sums"

    def update(orders: DataFrame, epoch: int) -> None:
        epoch = int(epoch)
        attempt = table.store(orders.withColumn(BATCH, F.lit(epoch).cast("bigint")), [epoch])
        accepted = table.written(epoch, attempt)
        low, high = accepted.agg(F.min("order_id"), F.max("order_id")).first()
        near = details.where(F.col("order_id").between(low, high))
        sums = R.monthly_sums(financials_from_rollup(accepted, near.select(*rollup.columns), near.select(*returns.columns)))
        (
            sums.withColumn(BATCH, F.lit(epoch).cast("bigint"))
            .withColumn(ATTEMPT, F.lit(attempt))
            .write.mode("append")
            .partitionBy(BATCH, ATTEMPT)
            .parquet(sums_path)
        )

    _run(order_stream(spark, landing_dir, files_per_trigger), update, f"{state_dir}/stream")
    sums_schema = (
        "month string, orders bigint, net decimal(38,2), margin decimal(38,2), "
        f"done_net decimal(38,2), done bigint, ret bigint, {BATCH} bigint, {ATTEMPT} string"
    )
    attempts = table.current_attempts()
    if not attempts:
        return R.monthly_trend_from_sums(spark.createDataFrame([], sums_schema))
    deltas = select_attempts(spark.read.schema(sums_schema).parquet(sums_path), attempts)
    totals = deltas.groupBy("month").agg(*[F.sum(c).alias(c) for c in R.MONTHLY_SUMS])
    return R.monthly_trend_from_sums(totals)
