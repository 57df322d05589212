"""Repeat-purchase features, labels and the training table.

History features use completed orders up to a cutoff; the label says whether
the customer buys again in (cutoff, end]. Everything is a grouped aggregate
at customer grain.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_divide
from ..session import checkpoint_base
from .financials import completed_orders, is_completed, orders_in_window
from .ordering import running_totals
from .relational import score_buckets
from .sampling import first_by_hash

DEFAULT_CUTOFF = dt.date(2025, 2, 28)
DEFAULT_END = dt.date(2025, 5, 31)

NUMERIC_FEATURES = [
    "hist_orders",
    "hist_revenue",
    "hist_aov",
    "avg_discount",
    "hist_returns",
    "recency_days",
]

# Encoded name prefix for each categorical column of the training table.
CATEGORY_PREFIXES = {"country": "country", "acquisition_channel": "channel", "customer_segment": "segment"}


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _date(d: dt.date | str) -> Column:
    return F.lit(_as_date(d))


def _behaviour(fin: DataFrame, cutoff: dt.date | str, until: dt.date | str, returns: DataFrame | None) -> DataFrame:
    """Features from completed orders up to the cutoff, and whether the customer bought again by ``until``.

    One pass over the orders; with ``returns``, only those dated on or before
    the cutoff count.
    """
    c = _date(cutoff)
    done = fin.where(is_completed() & (F.col("order_date") <= _date(until)))
    if returns is not None:
        done = done.join(returns.select("order_id", "return_date"), "order_id", "left")
        known = F.coalesce(F.col("return_date") <= c, F.lit(False))
        refund = F.when(known, F.col("refund_amount")).otherwise(F.lit(0))
        done = done.withColumn("returned", F.when(known, F.col("returned")).otherwise(F.lit(0))).withColumn(
            "net_revenue", F.col("gross_revenue") + F.col("shipping_fee") - refund
        )
    before = F.col("order_date") <= c
    agg = done.groupBy("customer_id").agg(
        F.count_if(before).alias("hist_orders"),
        F.sum(F.when(before, F.col("net_revenue"))).alias("net"),
        F.sum(F.when(before, F.col("discount_pct"))).alias("disc"),
        F.sum(F.when(before, F.col("returned"))).alias("hist_returns"),
        F.max(F.when(before, F.col("order_date"))).alias("last"),
        F.max(F.when(before, 0).otherwise(1)).alias("target"),
    )
    return agg.where(F.col("hist_orders") > 0).select(
        "customer_id",
        "hist_orders",
        F.col("net").cast("double").alias("hist_revenue"),
        safe_divide(F.col("net"), F.col("hist_orders")).alias("hist_aov"),
        safe_divide(F.col("disc"), F.col("hist_orders")).alias("avg_discount"),
        F.col("hist_returns").cast("bigint").alias("hist_returns"),
        F.datediff(c, F.col("last")).cast("int").alias("recency_days"),
        "target",
    )


def history_features(
    fin: DataFrame,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
    returns: DataFrame | None = None,
    point_in_time: bool = False,
) -> DataFrame:
    """Per-customer features from completed orders on or before the cutoff.

    By default an order's refund and return flag count even if the return
    happened after the cutoff. With ``point_in_time=True`` (``returns``
    required) only returns dated on or before the cutoff count; the others
    contribute no refund and no return.
    """
    if point_in_time and returns is None:
        raise ValueError("point-in-time features need the returns table")
    return _behaviour(fin, cutoff, cutoff, returns if point_in_time else None).drop("target")


def future_label(
    orders: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF, end: dt.date | str = DEFAULT_END
) -> DataFrame:
    """Customers with a completed order in (cutoff, end], with target 1."""
    buyers = orders_in_window(completed_orders(orders), _as_date(cutoff), _as_date(end))
    return buyers.groupBy("customer_id").agg(F.lit(1).alias("target"))


def training_table(
    fin: DataFrame,
    customers: DataFrame,
    cutoff: dt.date | str = DEFAULT_CUTOFF,
    end: dt.date | str = DEFAULT_END,
    returns: DataFrame | None = None,
) -> DataFrame:
    """History features, customer attributes and the target, per customer with history.

    The target is 1 for the customers of :func:`future_label`. With ``returns``
    the features count only returns known at the cutoff.
    """
    rows = _behaviour(fin, cutoff, end, returns).join(customers.select("customer_id", *CATEGORY_PREFIXES), "customer_id", "left")
    return rows.select("customer_id", *NUMERIC_FEATURES, *CATEGORY_PREFIXES, "target")


def customer_features(
    fin: DataFrame, customers: DataFrame, cutoff: dt.date | str, returns: DataFrame | None = None
) -> DataFrame:
    """History features and attributes per customer with history, point-in-time if ``returns`` is given."""
    hist = history_features(fin, cutoff, returns, point_in_time=returns is not None)
    return hist.join(customers.select("customer_id", *CATEGORY_PREFIXES), "customer_id", "left")


def holdout_split(df: DataFrame, key: str = "customer_id", fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Exactly floor(fraction * n) 'train' rows, the rest 'test', chosen at random.

    The training rows are those with the smallest seeded hashes of the key, so
    the split depends only on the seed and the keys, never on partitioning.
    ``df`` is read three times; store it first if it is costly to work out.
    """
    chosen = first_by_hash(df, math.floor(fraction * df.count()), seed, [key])
    return df.select(key, F.when(chosen, "train").otherwise("test").alias("split"))


def balanced_weights(train: DataFrame, label: str = "target") -> DataFrame:
    """Row weight n / (2 n_c), so each class carries total weight n / 2."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = None
    for c, n_c in counts.items():
        cond = F.col(label) == F.lit(c)
        w = F.lit(n / (2.0 * n_c))
        weight = F.when(cond, w) if weight is None else weight.when(cond, w)
    if weight is None:
        return train.withColumn("weight", F.lit(None).cast("double"))
    return train.withColumn("weight", weight.otherwise(F.lit(None).cast("double")))


def _quintile(df: DataFrame, value: str, best_last: bool, name: str) -> DataFrame:
    """The score of every value: customers with equal values share the place of the first of them."""
    order = F.col(value).asc() if best_last else F.col(value).desc()
    holders = df.groupBy(value).agg(F.count(F.lit(1)).alias("_holders"))
    ranked = running_totals(holders, [order], sums={"_upto": F.col("_holders")})
    placed = ranked.withColumn("_first", F.col("_upto") - F.col("_holders")).withColumn("_size", F.lit(df.count()))
    return placed.select(value, score_buckets("_first", "_size", 5).alias(name))


# Segment rules on the 1-5 recency, frequency and monetary scores, checked in
# this order; the first match names the segment, otherwise 'regular'.
RFM_SEGMENTS = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("hibernating", "r_score <= 2 AND f_score <= 2"),
]


def rfm_segments(fin: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Recency, frequency and monetary quintile scores and a segment per customer.

    Over customers with a completed order on or before the cutoff. Each
    score is the customer's quintile (1 to 5, 5 best: most recent, most
    orders, most net revenue) in a global order; customers with equal values
    share a score. Quintiles come from :func:`running_totals`, never a
    single-partition sort. The history is worked out once and stored.
    """
    checkpoint_base(fin.sparkSession)
    hist = history_features(fin, cutoff).select("customer_id", "recency_days", "hist_orders", "hist_revenue")
    hist = hist.checkpoint(eager=True)
    scored = hist.join(_quintile(hist, "recency_days", False, "r_score"), "recency_days")
    scored = scored.join(_quintile(hist, "hist_orders", True, "f_score"), "hist_orders")
    scored = scored.join(_quintile(hist, "hist_revenue", True, "m_score"), "hist_revenue")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = None
    for label, rule in RFM_SEGMENTS:
        cond = F.expr(rule)
        segment = F.when(cond, F.lit(label)) if segment is None else segment.when(cond, F.lit(label))
    return scored.select(
        "customer_id",
        "recency_days",
        "hist_orders",
        "hist_revenue",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_cell"),
        segment.otherwise(F.lit("regular")).alias("segment"),
    )
