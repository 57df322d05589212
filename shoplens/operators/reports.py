"""Business reports over the order financials.

Every report is a grouped aggregate whose grouping key is small (months,
channels, categories, discount levels), so Spark aggregates map-side and
ships only partial sums. Reports that need a customer attribute first reduce
orders to customer grain, then join the customer dimension: the join never
sees the raw order volume of a heavy customer.

Money is summed in exact decimals and rounded once at the end; ratios are
rounded from exact values with :func:`round_ratio`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import money, month_key, percent_label, round_ratio, safe_divide, utc_date
from .financials import is_completed
from .ordering import running_totals
from .relational import dense_rank_top_k


def _completed_count():
    return F.count_if(is_completed())


def _completed_net():
    return F.sum(F.when(is_completed(), F.col("net_revenue")))


MONTHLY_SUMS = ["orders", "net", "margin", "done_net", "done", "ret"]


def monthly_sums(fin: DataFrame) -> DataFrame:
    """Additive per-month sums behind :func:`monthly_trend`."""
    return fin.groupBy(month_key(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_revenue").alias("net"),
        F.sum("gross_margin").alias("margin"),
        _completed_net().alias("done_net"),
        _completed_count().alias("done"),
        F.sum("returned").alias("ret"),
    )


def monthly_trend_from_sums(sums: DataFrame) -> DataFrame:
    """Round :func:`monthly_sums` into the monthly trend report."""
    return sums.select(
        "month",
        F.col("orders").cast("bigint").alias("orders"),
        money(F.col("net")).alias("net_revenue"),
        round_ratio(F.col("done_net"), F.col("done"), 2, 2).alias("aov"),
        money(F.col("margin")).alias("gross_margin"),
        round_ratio(F.col("ret"), F.col("done"), 4).alias("return_rate"),
    ).orderBy("month")


def monthly_trend(fin: DataFrame) -> DataFrame:
    """Orders, net revenue, AOV, gross margin and return rate per order month."""
    return monthly_trend_from_sums(monthly_sums(fin))


def customer_totals(fin: DataFrame) -> DataFrame:
    """Per ordering customer: orders (any status) and summed net revenue."""
    return fin.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net")
    )


def channel_totals(customers: DataFrame, fin: DataFrame) -> DataFrame:
    """Unrounded channel totals: customers (buyers or not), orders, net revenue."""
    joined = customers.select("customer_id", "acquisition_channel").join(
        customer_totals(fin), "customer_id", "left"
    )
    return joined.groupBy("acquisition_channel").agg(
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("net").alias("net"),
    )


def channel_economics(customers: DataFrame, fin: DataFrame) -> DataFrame:
    """Customers, orders, net revenue and per-customer ratios per channel."""
    t = channel_totals(customers, fin)
    return t.select(
        "acquisition_channel",
        "customers",
        "orders",
        money(F.col("net")).alias("net_revenue"),
        round_ratio(F.col("orders"), F.col("customers"), 2).alias("orders_per_customer"),
        round_ratio(F.col("net"), F.col("customers"), 2, 2).alias("revenue_per_customer"),
    ).orderBy(F.col("net_revenue").desc_nulls_last(), "acquisition_channel")


def category_margin(category_rollup: DataFrame, returns: DataFrame) -> DataFrame:
    """Item revenue, pre-refund margin, orders and order return rate per category.

    ``category_rollup`` is at (category, order) grain, so each order's return
    flag is counted once per category it touches.
    """
    joined = category_rollup.join(returns.select("order_id", "returned"), "order_id", "left")
    agg = joined.groupBy("category").agg(
        F.sum("revenue").alias("rev"),
        F.sum(F.col("revenue") - F.col("cogs")).alias("margin"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(F.col("returned"), F.lit(0))).alias("ret"),
    )
    return agg.select(
        "category",
        money(F.col("rev")).alias("item_revenue"),
        money(F.col("margin")).alias("pre_refund_margin"),
        "orders",
        round_ratio(F.col("ret"), F.col("orders"), 4).alias("order_return_rate"),
    ).orderBy(F.col("pre_refund_margin").desc(), "category")


def completed_customer_summary(orders: DataFrame) -> DataFrame:
    """Per customer with a completed order: count and first order date."""
    return (
        orders.where(is_completed())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.min("order_date").alias("first_order_date"))
    )


def cohort_repeat(orders: DataFrame) -> DataFrame:
    """Repeat-purchase rate by the month of each customer's first completed order."""
    per = completed_customer_summary(orders)
    agg = per.groupBy(month_key(F.col("first_order_date")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"),
    )
    return agg.select(
        "cohort_month",
        "customers",
        "repeat_customers",
        round_ratio(F.col("repeat_customers"), F.col("customers"), 4).alias("repeat_rate"),
    ).orderBy("cohort_month")


def cohort_repeat_by_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort repeat rate split by the customer's cleaned acquisition channel."""
    per = completed_customer_summary(orders).join(
        customers.select("customer_id", "acquisition_channel"), "customer_id", "left"
    )
    agg = per.groupBy(
        month_key(F.col("first_order_date")).alias("cohort_month"), "acquisition_channel"
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"),
    )
    return agg.select(
        "cohort_month",
        "acquisition_channel",
        "customers",
        "repeat_customers",
        round_ratio(F.col("repeat_customers"), F.col("customers"), 4).alias("repeat_rate"),
    ).orderBy("cohort_month", "acquisition_channel")


def discount_efficiency(fin: DataFrame) -> DataFrame:
    """Completed orders and their averages per exact discount level."""
    agg = (
        fin.where(is_completed())
        .groupBy("discount_pct")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("net_revenue").alias("net"),
            F.sum("gross_margin").alias("margin"),
            F.sum("returned").alias("ret"),
        )
    )
    return agg.orderBy("discount_pct").select(
        percent_label(F.col("discount_pct")).alias("discount_band"),
        "orders",
        round_ratio(F.col("net"), F.col("orders"), 2, 2).alias("avg_net_revenue"),
        round_ratio(F.col("margin"), F.col("orders"), 2, 2).alias("avg_margin"),
        round_ratio(F.col("ret"), F.col("orders"), 4).alias("return_rate"),
    )


def completed_spend(fin: DataFrame) -> DataFrame:
    """Per customer: completed orders and their exact net revenue."""
    return (
        fin.where(is_completed())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net"))
    )


def top_customers(fin: DataFrame, k: int = 50) -> DataFrame:
    """The k best customers by completed net revenue, with dense revenue ranks.

    Ranks only the k candidate rows (see :func:`dense_rank_top_k`) instead of
    sorting every customer into one partition.
    """
    ranked = dense_rank_top_k(completed_spend(fin), "net", "customer_id", k, "revenue_rank")
    return ranked.select(
        "customer_id",
        "orders",
        money(F.col("net")).alias("net_revenue"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    ).orderBy("revenue_rank", "customer_id")


def customer_revenue_ranks(fin: DataFrame) -> DataFrame:
    """Every customer's dense revenue rank, and the share of customers and revenue at that rank or a better one.

    The distinct revenues are ranked, not the customers, and without sorting
    them in one task (see :func:`running_totals`).
    """
    spend = completed_spend(fin).select("customer_id", "orders", F.col("net").cast("decimal(38,2)").alias("net_revenue"))
    levels = spend.groupBy("net_revenue").agg(F.count(F.lit(1)).alias("_n"))
    held = F.col("net_revenue") * F.col("_n")
    ranked = running_totals(levels, [F.col("net_revenue").desc()], sums={"_customers": F.col("_n"), "_revenue": held.cast("decimal(38,2)")}, pos_col="_pos")
    totals = levels.agg(F.sum("_n").alias("_all"), F.sum(held.cast("decimal(38,2)")).alias("_total"))
    shares = ranked.crossJoin(totals).select(
        "net_revenue",
        (F.col("_pos") + 1).alias("revenue_rank"),
        safe_divide(F.col("_customers"), F.col("_all")).alias("customer_share"),
        safe_divide(F.col("_revenue"), F.col("_total")).alias("revenue_share"),
    )
    return spend.join(shares, "net_revenue").select("customer_id", "orders", "net_revenue", "revenue_rank", "customer_share", "revenue_share")


def kpi_totals(fin: DataFrame) -> DataFrame:
    """One row of exact KPI sums and counts."""
    return fin.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("net_revenue").alias("net"),
        F.sum("gross_margin").alias("margin"),
        _completed_net().alias("done_net"),
        _completed_count().alias("done"),
        F.sum("returned").alias("ret"),
    )


def kpis(fin: DataFrame) -> DataFrame:
    """Orders, active customers, net revenue, AOV, gross margin, return rate."""
    return kpi_totals(fin).select(
        "orders",
        "active_customers",
        money(F.col("net")).alias("net_revenue"),
        round_ratio(F.col("done_net"), F.col("done"), 2, 2).alias("aov"),
        money(F.col("margin")).alias("gross_margin"),
        round_ratio(F.col("ret"), F.col("done"), 4).alias("return_rate"),
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Buyers, repeat buyers (2+ completed orders) and their share."""
    per = orders.where(is_completed()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    )
    return agg.select(
        "buyers",
        "repeat_buyers",
        round_ratio(F.col("repeat_buyers"), F.col("buyers"), 4).alias("repeat_purchase_rate"),
    )


HEADLINE_NAMES = [
    "orders",
    "active_customers",
    "net_revenue",
    "aov",
    "gross_margin",
    "return_rate",
    "repeat_purchase_rate",
]


def headline_metrics(kpi_row: DataFrame, repeat_row: DataFrame) -> DataFrame:
    """The seven headline values as ordered (name, value) rows."""
    wide = kpi_row.crossJoin(repeat_row.select("repeat_purchase_rate"))
    stack = ", ".join(f"{i}, '{n}', CAST({n} AS DOUBLE)" for i, n in enumerate(HEADLINE_NAMES))
    return (
        wide.selectExpr(f"stack({len(HEADLINE_NAMES)}, {stack}) AS (pos, name, value)")
        .orderBy("pos")
        .select("name", "value")
    )


def chart_series(monthly: DataFrame, channel: DataFrame) -> DataFrame:
    """The data behind the monthly revenue and revenue-per-customer charts."""
    a = monthly.select(
        F.lit("monthly_net_revenue").alias("series"),
        F.col("month").alias("label"),
        F.col("net_revenue").alias("value"),
    )
    b = channel.select(
        F.lit("revenue_per_customer").alias("series"),
        F.col("acquisition_channel").alias("label"),
        F.col("revenue_per_customer").alias("value"),
    )
    return a.unionByName(b)


def kpi_tiles(kpi_row: DataFrame) -> DataFrame:
    """Five dashboard tiles (label, display) from the KPI row."""
    def shown(c):
        return F.coalesce(c, F.lit(""))

    tiles = kpi_row.select(
        shown(F.format_number(F.col("orders").cast("double"), 0)).alias("t_orders"),
        shown(F.format_number(F.col("active_customers").cast("double"), 0)).alias("t_customers"),
        shown(F.format_number(F.col("net_revenue"), 0)).alias("t_net"),
        shown(F.format_number(F.col("aov"), 2)).alias("t_aov"),
        shown(F.concat(F.format_number(F.col("return_rate") * F.lit(100.0), 1), F.lit("%"))).alias("t_rate"),
    )
    return tiles.selectExpr(
        "stack(5, 0, 'Orders', t_orders, 1, 'Active customers', t_customers, "
        "2, 'Net revenue', t_net, 3, 'AOV', t_aov, 4, 'Return rate', t_rate) AS (pos, label, display)"
    ).orderBy("pos").select("label", "display")


def customer_order_stats(fin: DataFrame) -> DataFrame:
    """Lifetime completed-order summary per buying customer."""
    agg = (
        fin.where(is_completed())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("net_revenue").alias("net"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return agg.select(
        "customer_id",
        "orders",
        F.col("net").cast("decimal(38,2)").alias("net_revenue"),
        safe_divide(F.col("net"), F.col("orders")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


def monthly_channel_trend(fin: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly trend split by the customer's cleaned acquisition channel.

    Orders are first summed per (customer, month), so the join to customers
    carries at most one row per customer and month.
    """
    per = fin.groupBy("customer_id", month_key(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_revenue").alias("net"),
        _completed_net().alias("done_net"),
        _completed_count().alias("done"),
        F.sum("returned").alias("ret"),
    )
    joined = per.join(customers.select("customer_id", "acquisition_channel"), "customer_id", "left")
    agg = joined.groupBy("month", "acquisition_channel").agg(
        F.sum("orders").alias("orders"),
        F.sum("net").alias("net"),
        F.sum("done_net").alias("done_net"),
        F.sum("done").alias("done"),
        F.sum("ret").alias("ret"),
    )
    return agg.select(
        "month",
        "acquisition_channel",
        F.col("orders").cast("bigint").alias("orders"),
        money(F.col("net")).alias("net_revenue"),
        round_ratio(F.col("done_net"), F.col("done"), 2, 2).alias("aov"),
        round_ratio(F.col("ret"), F.col("done"), 4).alias("return_rate"),
    ).orderBy("month", "acquisition_channel")


def reconcile_totals(fin: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and net revenue: KPI total vs. summed months vs. summed channels."""
    total = fin.agg(F.count(F.lit(1)).alias("k_orders"), F.sum("net_revenue").alias("k_net"))
    months = (
        fin.groupBy(month_key(F.col("order_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("net"))
        .agg(F.sum("orders").alias("m_orders"), F.sum("net").alias("m_net"))
    )
    channels = channel_totals(customers, fin).agg(
        F.sum("orders").alias("c_orders"), F.coalesce(F.sum("net"), F.lit(0)).alias("c_net")
    )
    wide = total.crossJoin(months).crossJoin(channels)
    zero = F.lit(0).cast("decimal(38,2)")
    rows = wide.select(
        F.col("k_orders").cast("double").alias("o_k"),
        F.col("m_orders").cast("double").alias("o_m"),
        F.col("c_orders").cast("double").alias("o_c"),
        money(F.coalesce(F.col("k_net"), zero)).alias("n_k"),
        money(F.coalesce(F.col("m_net"), zero)).alias("n_m"),
        money(F.coalesce(F.col("c_net"), zero)).alias("n_c"),
    ).selectExpr(
        "stack(2, 'orders', o_k, o_m, o_c, 'net_revenue', n_k, n_m, n_c) "
        "AS (measure, kpi_total, by_month, by_channel)"
    )
    return rows.withColumn(
        "matches",
        (F.col("kpi_total") == F.col("by_month")) & (F.col("kpi_total") == F.col("by_channel")),
    )


def late_order_arrivals(raw_orders: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """How many days after the order day each delivery arrived, per order month."""
    lag = F.datediff(utc_date(F.col("ingested_at"), session_tz), F.col("order_date"))
    rows = raw_orders.select(
        month_key(F.col("order_date")).alias("month"), "order_id", lag.alias("lag_days")
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if(F.col("lag_days") > 2).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    ).orderBy("month")


def approx_active_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ distinct-customer estimate per month."""
    agg = orders.groupBy(month_key(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("est"),
    )
    return agg.select(
        "month", "orders", F.least(F.col("est"), F.col("orders")).cast("bigint").alias("active_customers")
    ).orderBy("month")


def approx_order_value_quantiles(fin: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of completed-order net revenue per month.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches, so no month's values are ever sorted in one task. With
    ``accuracy`` A the rank error is at most n / A.
    """
    q = F.percentile_approx(F.col("net_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = (
        fin.where(is_completed())
        .groupBy(month_key(F.col("order_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    )
    return agg.select(
        "month",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    ).orderBy("month")


def return_reason_mix(fin: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned orders, refunds and their shares per return reason.

    Over returned orders (``returned = 1``); a missing reason is its own row.
    ``share_of_returns`` is the reason's share of all returned orders and
    ``refund_rate`` its refunds over the line revenue of those orders.
    """
    returned = fin.where(F.col("returned") == 1).join(
        returns.select("order_id", "return_reason"), "order_id", "left"
    )
    per = returned.groupBy("return_reason").agg(
        F.count(F.lit(1)).alias("returned_orders"),
        F.sum("refund_amount").alias("refund"),
        F.sum("gross_revenue").alias("gross"),
    )
    total = returned.agg(F.count(F.lit(1)).alias("all_returns"))
    return per.crossJoin(total).select(
        "return_reason",
        "returned_orders",
        money(F.col("refund")).alias("refund_amount"),
        round_ratio(F.col("returned_orders"), F.col("all_returns"), 4).alias("share_of_returns"),
        round_ratio(F.col("refund"), F.col("gross"), 4, 2).alias("refund_rate"),
    ).orderBy(F.col("returned_orders").desc(), F.col("return_reason").asc_nulls_last())


def device_payment_mix(fin: DataFrame) -> DataFrame:
    """Orders, completed orders, net revenue and AOV per month, device and payment method."""
    agg = fin.groupBy(
        month_key(F.col("order_date")).alias("month"), "device", "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        _completed_count().alias("completed_orders"),
        F.sum("net_revenue").alias("net"),
        _completed_net().alias("done_net"),
    )
    return agg.select(
        "month",
        "device",
        "payment_method",
        "orders",
        "completed_orders",
        money(F.col("net")).alias("net_revenue"),
        round_ratio(F.col("done_net"), F.col("completed_orders"), 2, 2).alias("aov"),
    ).orderBy("month", "device", "payment_method")
