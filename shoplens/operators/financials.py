"""Order-level financial layer.

Lines are reduced to order grain *before* they meet orders and returns, so
no join can fan out, and every join below is on ``order_id`` between inputs
that are already hash-partitioned on it: the plan shuffles lines, orders and
returns once each.

The product dimension is broadcast while Spark finds it small; otherwise the
join is a shuffle join and adaptive execution splits the hot products (one
product sits on a tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .relational import join_dimension

COMPLETED = "completed"


def is_completed(status: str = "status"):
    """Status is exactly ``completed``."""
    return F.col(status) == F.lit(COMPLETED)


def completed_orders(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``completed``."""
    return df.where(is_completed())


def orders_in_window(df: DataFrame, after, through, date_col: str = "order_date") -> DataFrame:
    """Rows dated after ``after`` and on or before ``through`` (open below, closed above)."""
    d = F.col(date_col)
    return df.where((d > F.lit(after)) & (d <= F.lit(through)))


def _costed_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    priced = join_dimension(lines, products.select("product_id", "category", "unit_cost"), "product_id")
    return priced.select(
        "order_id",
        "category",
        (F.col("quantity") * F.col("unit_price")).alias("line_revenue"),
        (F.col("quantity") * F.col("unit_cost")).alias("line_cogs"),
        F.col("quantity").cast("bigint").alias("quantity"),
    )


def item_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: revenue, cost of goods and units of its lines (exact)."""
    return (
        _costed_lines(lines, products)
        .groupBy("order_id")
        .agg(
            F.sum("line_revenue").cast("decimal(38,2)").alias("gross_revenue"),
            F.sum("line_cogs").cast("decimal(38,2)").alias("cogs"),
            F.sum("quantity").alias("units"),
        )
    )


def category_order_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, order): revenue, cost of goods and units of its lines."""
    return (
        _costed_lines(lines, products)
        .groupBy("category", "order_id")
        .agg(
            F.sum("line_revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("line_cogs").cast("decimal(38,2)").alias("cogs"),
            F.sum("quantity").alias("units"),
        )
    )


def order_financials(
    orders: DataFrame, lines: DataFrame, products: DataFrame, returns: DataFrame
) -> DataFrame:
    """Gross, cost, units, returns, net revenue and margin for every order.

    Completed orders: net = gross + shipping - refund, margin = gross - cogs -
    refund. Other statuses keep gross, cogs and units but have net and margin
    0. Orders without lines or returns get zeros. Exact decimals, unrounded.
    """
    return financials_from_rollup(orders, item_rollup(lines, products), returns)


def financials_from_rollup(orders: DataFrame, rollup: DataFrame, returns: DataFrame) -> DataFrame:
    """Order financials from orders, a precomputed :func:`item_rollup` and returns.

    Rollup rows and returns of orders not in ``orders`` are ignored, as the
    joins start from the orders.
    """
    ret = returns.select("order_id", "returned", "refund_amount")
    joined = orders.join(rollup, "order_id", "left").join(ret, "order_id", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    gross = F.coalesce(F.col("gross_revenue"), zero)
    cogs = F.coalesce(F.col("cogs"), zero)
    refund = F.coalesce(F.col("refund_amount"), F.lit(0).cast("decimal(18,2)"))
    done = is_completed()
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "device",
        "payment_method",
        "discount_pct",
        "shipping_fee",
        "status",
        gross.cast("decimal(38,2)").alias("gross_revenue"),
        cogs.cast("decimal(38,2)").alias("cogs"),
        F.coalesce(F.col("units"), F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(F.col("returned"), F.lit(0)).cast("int").alias("returned"),
        refund.cast("decimal(18,2)").alias("refund_amount"),
        F.when(done, gross + F.col("shipping_fee") - refund)
        .otherwise(zero)
        .cast("decimal(38,2)")
        .alias("net_revenue"),
        F.when(done, gross - cogs - refund).otherwise(zero).cast("decimal(38,2)").alias("gross_margin"),
    )
