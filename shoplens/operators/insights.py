"""Questions behind the headline reports: restated months, retention, margin leaks.

Each function reduces its largest input to the grain it needs (order, order
and product, customer and month) before it joins anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import month_key, safe_divide, utc_date
from .features import CATEGORY_PREFIXES, NUMERIC_FEATURES
from .financials import completed_orders, is_completed
from .ordering import running_totals
from .relational import left_join_default

MONEY = "decimal(38,2)"

#: Fields of an order that a later delivery may change.
DELIVERY_FIELDS = ["customer_id", "order_date", "device", "payment_method", "discount_pct", "shipping_fee", "status"]


def _with_amounts(orders: DataFrame, rollup: DataFrame, returns: DataFrame, *return_columns: str) -> DataFrame:
    """Orders with gross revenue and refund, 0 where they have no lines or no return."""
    sold = left_join_default(orders, rollup.select("order_id", "gross_revenue"), "order_id", {"gross_revenue": 0})
    back = returns.select("order_id", "refund_amount", *return_columns)
    return left_join_default(sold, back, "order_id", {"refund_amount": 0})


def revenue_restatement(first_deliveries: DataFrame, rollup: DataFrame, returns: DataFrame, session_tz: str) -> DataFrame:
    """Net revenue per order month as known at month end, and what changed it later.

    ``first_deliveries`` has one row per order with its ``ingested_at``. Orders
    that arrived after the last day of their month are late; refunds count at
    month end if the order was known and the goods were back by then.
    """
    done = _with_amounts(completed_orders(first_deliveries), rollup, returns, "return_date")
    close = F.last_day("order_date")
    amounts = done.select(
        month_key(F.col("order_date")).alias("month"),
        (F.col("gross_revenue") + F.col("shipping_fee")).alias("sales"),
        F.col("refund_amount").alias("refund"),
        F.coalesce(utc_date(F.col("ingested_at"), session_tz) <= close, F.lit(False)).alias("known"),
        F.coalesce(F.col("return_date") <= close, F.lit(False)).alias("back"),
    )

    def total(value, condition=None):
        return F.coalesce(F.sum(value if condition is None else F.when(condition, value)), F.lit(0)).cast(MONEY)

    known, refund_known = F.col("known"), F.col("known") & F.col("back")
    return (
        amounts.groupBy("month")
        .agg(
            total(F.col("sales"), known).alias("known_sales"),
            total(F.col("refund"), refund_known).alias("known_refunds"),
            F.count_if(~known).alias("late_orders"),
            total(F.col("sales"), ~known).alias("late_revenue"),
            total(F.col("refund"), ~refund_known).alias("later_refunds"),
            total(F.col("sales") - F.col("refund")).alias("final_revenue"),
        )
        .select(
            "month",
            (F.col("known_sales") - F.col("known_refunds")).cast(MONEY).alias("closed_revenue"),
            "late_orders",
            "late_revenue",
            "later_refunds",
            "final_revenue",
        )
    )


def cohort_retention(fin: DataFrame) -> DataFrame:
    """Customers and revenue of every first-purchase month in each month since.

    Months in which nobody of a cohort bought have a row with zeros, up to the
    last month with a completed order. Orders without a date are left out.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    spent = (
        completed_orders(fin)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month.alias("month"))
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    # At most one row per customer and month, so a busy customer weighs no more than any other.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (
        spent.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    # From here on there is one row per pair of calendar months.
    rows = cells.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue")))).alias("by_month"),
        F.max("month").alias("latest"),
    )
    last = F.max("latest").over(Window.partitionBy(F.lit(0)))
    grid = rows.withColumn("last", last).withColumn("month", F.explode(F.sequence("cohort", "last")))
    cell, size = F.col("by_month")[F.col("month")], F.col("by_month")[F.col("cohort")]["active"]
    active = F.coalesce(cell["active"], F.lit(0))
    return grid.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        size.alias("cohort_customers"),
        active.alias("active_customers"),
        safe_divide(active, size).alias("retention_rate"),
        F.coalesce(cell["revenue"], F.lit(0)).cast(MONEY).alias("net_revenue"),
    )


def product_margin_leaks(orders: DataFrame, lines: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """What discounts, refunds and costs take from each product's list-price value.

    Covers completed orders and known products. An order's refund is spread
    over its lines in proportion to what they cost the customer.
    """
    per_order = (
        lines.join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("paid"))
        .join(completed_orders(orders).select("order_id"), "order_id", "left_semi")
        .join(returns.select("order_id", "returned", "refund_amount"), "order_id", "left")
    )
    # One row per product of an order, so the window holds no more than the product range.
    order_total = F.sum("paid").over(Window.partitionBy("order_id"))
    share = safe_divide(F.col("paid"), order_total) * F.col("refund_amount").cast("double")
    sold = (
        per_order.withColumn("refund", share)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("returned") == 1).alias("returned_orders"),
            F.sum("units").alias("units"),
            F.sum("paid").cast(MONEY).alias("paid"),
            F.coalesce(F.sum("refund"), F.lit(0.0)).alias("refunds"),
        )
    )
    units = F.col("units").cast("decimal(19,0)")
    list_value, cost = (units * F.col("list_price")).cast(MONEY), (units * F.col("unit_cost")).cast(MONEY)
    return sold.join(products, "product_id").select(
        "product_id",
        "category",
        "subcategory",
        "orders",
        "returned_orders",
        "units",
        list_value.alias("list_value"),
        (list_value - F.col("paid")).cast(MONEY).alias("discounts"),
        "refunds",
        cost.alias("cost"),
        ((F.col("paid") - cost).cast("double") - F.col("refunds")).alias("margin"),
    )


def bought_together(orders: DataFrame, lines: DataFrame, partners: int = 5) -> DataFrame:
    """For every product, the products most closely tied to it in completed orders.

    Affinity is the number of orders with both products over the number with
    at least one. Ranks compare it as an exact fraction for up to ten billion
    orders a product.
    """
    held = lines.select("order_id", "product_id").distinct().join(
        completed_orders(orders).select("order_id"), "order_id", "left_semi"
    )
    other = held.withColumnRenamed("product_id", "partner_id")
    # Each pair once; partial sums shrink the pairs before they are shuffled.
    pairs = (
        held.join(other, "order_id")
        .where(F.col("product_id") < F.col("partner_id"))
        .groupBy("product_id", "partner_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sizes = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    known = pairs.join(sizes, "product_id").join(sizes.toDF("partner_id", "partner_n"), "partner_id")
    either = F.col("n") + F.col("partner_n") - F.col("orders_together")
    scored = known.select("product_id", "partner_id", "orders_together", either.alias("either"))
    both_ways = scored.union(scored.select("partner_id", "product_id", "orders_together", "either"))
    whole = F.col("orders_together").cast("decimal(38,0)") * F.lit(str(10**20)).cast("decimal(21,0)")
    exact = ((whole - F.pmod(whole, F.col("either").cast("decimal(38,0)"))) / F.col("either")).cast("decimal(38,0)")
    place = Window.partitionBy("product_id").orderBy(F.col("exact").desc(), "partner_id")
    ranked = both_ways.withColumn("exact", exact).withColumn("partner_rank", F.row_number().over(place))
    return ranked.where(F.col("partner_rank") <= partners).select(
        "product_id",
        "partner_rank",
        "partner_id",
        "orders_together",
        safe_divide(F.col("orders_together"), F.col("either")).alias("affinity"),
    )


def redelivery_impact(deliveries: DataFrame, rollup: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders whose last delivery differs from their first, per field, with their revenue under either."""
    whole = F.struct("ingest_seq", *DELIVERY_FIELDS)
    ends = deliveries.groupBy("order_id").agg(F.min(whole).alias("first"), F.max(whole).alias("last"))
    differs = {f: ~F.col(f"first.{f}").eqNullSafe(F.col(f"last.{f}")) for f in DELIVERY_FIELDS}
    changed = ends.select("order_id", "first", "last", *[c.alias(f) for f, c in differs.items()]).where(
        F.exists(F.array(*DELIVERY_FIELDS), lambda c: c)
    )
    amounts = _with_amounts(changed, rollup, returns)

    def net(delivery: str):
        earned = F.col("gross_revenue") + F.col(f"{delivery}.shipping_fee") - F.col("refund_amount")
        return F.when(is_completed(f"{delivery}.status"), earned).otherwise(F.lit(0)).cast(MONEY)

    valued = amounts.select(*DELIVERY_FIELDS, net("first").alias("first_net"), net("last").alias("last_net"))
    # One row of sums, so that fields nothing changed in are there as well.
    sums = valued.agg(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.count_if(F.col(f)).alias("changed_orders"),
                F.coalesce(F.sum(F.when(F.col(f), F.col("first_net"))), F.lit(0)).cast(MONEY).alias("first_revenue"),
                F.coalesce(F.sum(F.when(F.col(f), F.col("last_net"))), F.lit(0)).cast(MONEY).alias("last_revenue"),
            ).alias(f)
            for f in DELIVERY_FIELDS
        ]
    )
    return sums.select(F.inline(F.array(*DELIVERY_FIELDS)))


def feature_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """How far the distribution of every customer feature moved between two groups.

    Behaviour features: the largest difference between the groups' shares of
    customers with at most some value (values rounded to 6 places).
    Attributes: half the summed differences between the shares of each value,
    null being one. 0 means equal distributions; null, that a group is empty.
    """
    features = [*NUMERIC_FEATURES, *CATEGORY_PREFIXES]
    both = reference.select(*features, F.lit(1).alias("is_ref")).union(current.select(*features, F.lit(0).alias("is_ref")))
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    values = [
        F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("number"), no_text.alias("text"))
        for f in NUMERIC_FEATURES
    ] + [F.struct(F.lit(f).alias("feature"), no_number.alias("number"), F.col(f).alias("text")) for f in CATEGORY_PREFIXES]
    counts = (
        both.select("is_ref", F.inline(F.array(*values)))
        .groupBy("feature", "number", "text")
        .agg(F.sum("is_ref").alias("ref"), F.sum(1 - F.col("is_ref")).alias("cur"))
    )
    upto = running_totals(
        counts, ["number", "text"], {"ref_upto": F.col("ref"), "cur_upto": F.col("cur")}, partition_by=["feature"]
    )
    sizes = upto.groupBy("feature").agg(F.sum("ref").alias("n_ref"), F.sum("cur").alias("n_cur"))

    def gap(ref: str, cur: str):
        return F.abs(safe_divide(F.col(ref), F.col("n_ref")) - safe_divide(F.col(cur), F.col("n_cur")))

    # One row per feature: small by construction.
    moved = upto.join(F.broadcast(sizes), "feature").groupBy("feature", "n_ref", "n_cur").agg(
        F.when(F.col("feature").isin(NUMERIC_FEATURES), F.max(gap("ref_upto", "cur_upto")))
        .otherwise(F.sum(gap("ref", "cur")) / 2)
        .alias("drift")
    )
    names = reference.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(moved, "feature", "left").select(
        "feature",
        F.coalesce("n_ref", F.lit(0)).alias("reference_customers"),
        F.coalesce("n_cur", F.lit(0)).alias("current_customers"),
        "drift",
    )
