"""The BI model's seven measures, evaluated under any slice.

The measures follow the table relationships of the star: a slice selects
orders, and lines and returns follow their order. They differ on purpose from
the SQL reports: net revenue is line revenue minus refunds over *all*
statuses, without shipping, and AOV divides by every order.

Evaluation is a two-level aggregate. Orders are first reduced per
(slice, customer), which bounds what a single heavy customer contributes to
one row per slice, and gives the per-customer order counts that the repeat
measure needs; the second level sums those rows per slice. Customer
attributes are attached after the first level, so the dimension join sees
customer grain, not order volume.

When ``status`` is one of the slice columns, the return-rate denominator
ignores the status filter (completed orders over all statuses within the
other slice columns), as the BI measure overrides any status filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_divide
from .financials import is_completed

MEASURE_COLUMNS = [
    "net_revenue",
    "orders",
    "customers",
    "aov",
    "return_rate",
    "repeat_customers",
    "repeat_rate",
]


def bi_measures(
    fin: DataFrame,
    by_order: Sequence[str] = (),
    customers: DataFrame | None = None,
    by_customer: Sequence[str] = (),
    status: str | None = None,
) -> DataFrame:
    """The seven measures per slice.

    Filter ``fin`` and ``customers`` beforehand by anything but the status.
    ``status`` counts only orders of that status, except in the denominator of
    the return rate, which stays the number of completed orders.

    ``fin`` is the order-financials table, optionally with extra order-level
    slice columns named in ``by_order`` (e.g. a month or a return reason).
    ``by_customer`` names columns of ``customers`` to slice by.
    """
    by_order = list(by_order)
    by_customer = list(by_customer)
    counted = F.lit(True) if status is None else F.col("status") == status
    level1 = fin.groupBy("customer_id", *by_order).agg(
        F.count_if(counted).alias("n_orders"),
        F.sum(F.when(counted, F.col("gross_revenue") - F.col("refund_amount"))).alias("net"),
        F.sum(F.when(counted, F.col("returned"))).alias("ret"),
        F.count_if(is_completed()).alias("done"),
    )
    if by_customer:
        if customers is None:
            raise ValueError("slicing by customer attributes needs the customer table")
        level1 = level1.join(customers.select("customer_id", *by_customer), "customer_id", "left" if status is None else "inner")
    keys = by_customer + by_order
    level2 = level1.groupBy(*keys).agg(
        F.sum("net").cast("decimal(38,2)").alias("net_revenue"),
        F.sum("n_orders").cast("bigint").alias("orders"),
        F.count_if(F.col("n_orders") > 0).alias("customers"),
        F.sum("ret").alias("ret"),
        F.sum("done").alias("done"),
        F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"),
    )
    if status is not None:
        level2 = level2.where(F.col("orders") > 0)
    if "status" in keys:
        others = [k for k in keys if k != "status"]
        totals = level1.groupBy(*others).agg(F.sum("done").alias("done_all")) if others else level1.agg(
            F.sum("done").alias("done_all")
        )
        level2 = level2.join(totals, others, "left") if others else level2.crossJoin(totals)
        denominator = F.col("done_all")
    else:
        denominator = F.col("done")
    return level2.select(
        *keys,
        "net_revenue",
        "orders",
        "customers",
        safe_divide(F.col("net_revenue"), F.col("orders")).alias("aov"),
        safe_divide(F.col("ret"), denominator).alias("return_rate"),
        "repeat_customers",
        safe_divide(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"),
    )


#: What the drill-downs of a report page slice by: the order's month and the customer's attributes.
CUBE_COLUMNS = ["month", "country", "acquisition_channel", "customer_segment"]


def bi_measures_cube(fin: DataFrame, customers: DataFrame) -> DataFrame:
    """The seven measures for every combination of :data:`CUBE_COLUMNS`, with all subtotals.

    ``sliced_by`` names the columns a row is sliced by; the others are null. The
    orders are read and joined once. As a customer counts as repeating within a
    slice, orders are first reduced to customer and month and to customer alone;
    slices with a month then sum up the former, the others the latter.
    """
    month, *attributes = CUBE_COLUMNS
    sums = {"n_orders": F.count(F.lit(1)), "net": F.sum(F.col("gross_revenue") - F.col("refund_amount")), "ret": F.sum("returned"), "done": F.count_if(is_completed())}
    monthly = fin.groupBy("customer_id", month).agg(*[value.alias(name) for name, value in sums.items()])
    grains = monthly.groupingSets([[F.col("customer_id"), F.col(month)], [F.col("customer_id")]], "customer_id", month).agg(
        F.grouping(month).alias("all_months"), *[F.sum(name).alias(name) for name in sums]
    )
    known = grains.join(customers.select("customer_id", *attributes), "customer_id", "left")
    keys = ["all_months", month, *attributes]
    sets = [[F.col(c) for c in ("all_months", month, *subset)] for n in range(len(attributes) + 1) for subset in combinations(attributes, n)]
    sliced = known.groupingSets(sets, *keys).agg(
        F.concat_ws(",", F.when(F.col("all_months") == 0, month), *[F.when(F.grouping(c) == 0, c) for c in attributes]).alias("sliced_by"),
        F.sum("net").cast("decimal(38,2)").alias("net_revenue"),
        F.sum("n_orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("ret").alias("ret"),
        F.sum("done").alias("done"),
        F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"),
    )
    return sliced.select(
        "sliced_by",
        *CUBE_COLUMNS,
        "net_revenue",
        "orders",
        "customers",
        safe_divide(F.col("net_revenue"), F.col("orders")).alias("aov"),
        safe_divide(F.col("ret"), F.col("done")).alias("return_rate"),
        "repeat_customers",
        safe_divide(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"),
    )


def with_return_reason(fin: DataFrame, returns: DataFrame) -> DataFrame:
    """Attach each order's return reason (NULL without a return row)."""
    return fin.join(returns.select("order_id", "return_reason"), "order_id", "left")
