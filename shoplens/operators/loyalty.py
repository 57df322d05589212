"""Whether and when customers come back, and what moved the revenue they bring.

Each function first reduces the orders to one row per customer and day or per
customer, so an account with a large share of all orders weighs little in what
follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .financials import completed_orders

MONEY = "decimal(38,2)"


def _with_last_day(per_customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the latest order date of all customers, one value, as ``last_day``."""
    return per_customer.crossJoin(F.broadcast(orders.agg(F.max("order_date").alias("last_day"))))


def time_to_second_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each channel's customers who ordered again within so many days.

    Counts completed orders. Customers without a second order count until the
    latest order date in the data and then leave the group at risk, so recent
    customers do not lower the share (a Kaplan-Meier estimate). There is one
    row for every number of days after which somebody came back.
    """
    done = completed_orders(orders).where(F.col("order_date").isNotNull())
    days = done.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per calendar day, however many orders a customer has.
    firsts = days.groupBy("customer_id").agg(
        F.min("order_date").alias("first"),
        F.min_by("n", "order_date").alias("n_first"),
        F.get(F.array_sort(F.collect_list("order_date")), F.lit(1)).alias("next"),
    )
    wait = F.when(F.col("n_first") > 1, 0).otherwise(F.datediff("next", "first"))
    followed = _with_last_day(firsts, done).select(
        "customer_id", wait.alias("wait"), F.coalesce(wait, F.datediff("last_day", "first")).alias("days")
    )
    by_day = (
        followed.join(customers.select("customer_id", "acquisition_channel"), "customer_id")
        .groupBy("acquisition_channel", "days")
        .agg(F.count(F.lit(1)).alias("left"), F.count("wait").alias("second_orders"))
    )
    channel = Window.partitionBy("acquisition_channel")
    at_risk = by_day.withColumn("at_risk", F.sum("left").over(channel.orderBy(F.desc("days"))))
    stayed_away = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(channel.orderBy("days"))
    return (
        at_risk.where(F.col("second_orders") > 0)
        .withColumn("repeat_share", 1 - stayed_away)
        .select("acquisition_channel", "days", "at_risk", "second_orders", "repeat_share")
    )


def discount_payback(fin: DataFrame, days: int = 180) -> DataFrame:
    """Margin that customers bring within ``days`` of their first order, by its discount.

    Counts completed orders, and only customers whose first order lies at
    least ``days`` before the latest one in the data, so that all are followed
    equally long.
    """
    done = completed_orders(fin).where(F.col("order_date").isNotNull())
    daily = done.groupBy("customer_id", "order_date").agg(
        F.min(F.struct("order_id", "discount_pct", "gross_margin")).alias("earliest"),
        F.count(F.lit(1)).alias("n"),
        F.sum("gross_margin").cast(MONEY).alias("margin"),
    )
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    followed = (
        daily.withColumn("first_day", first_day)
        .where(F.col("order_date") <= F.date_add("first_day", days))
        .groupBy("customer_id", "first_day")
        .agg(F.min_by("earliest", "order_date").alias("first"), F.sum("n").alias("n"), F.sum("margin").cast(MONEY).alias("margin"))
    )
    whole = _with_last_day(followed, done).where(F.date_add("first_day", days) <= F.col("last_day"))
    # One row per discount and amount keeps the median from holding every customer.
    amounts = whole.groupBy(F.col("first.discount_pct").alias("discount_pct"), "margin").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("first.gross_margin").cast(MONEY).alias("first_margin"),
        F.count_if(F.col("n") > 1).alias("returning"),
        F.sum(F.col("n") - 1).alias("later_orders"),
    )
    total = F.sum(F.col("margin") * F.col("customers")).cast(MONEY)
    customers = F.sum("customers")

    def per_customer(amount: Column) -> Column:
        return amount.cast("double") / customers

    return amounts.groupBy("discount_pct").agg(
        customers.alias("customers"),
        per_customer(F.sum("first_margin")).alias("first_margin"),
        per_customer(F.sum("returning")).alias("repeat_rate"),
        F.sum("later_orders").alias("later_orders"),
        per_customer(total - F.sum("first_margin")).alias("later_margin"),
        F.percentile("margin", F.lit(0.5), F.col("customers")).alias("median_margin"),
    )


def revenue_drivers(fin: DataFrame, customers: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Split each channel's change in revenue between two periods into its causes.

    Periods are first and last dates. Customers who bought in one period only
    were gained or lost. For the others, the change is split into what more or
    fewer orders at their earlier order value explain, and the rest. The
    revenue before plus the four effects is the revenue after.
    """
    early, late = (F.col("order_date").between(*(F.lit(day).cast("date") for day in period)) for period in (before, after))
    zero = F.lit(0).cast(MONEY)
    sums = (
        completed_orders(fin)
        .where(early | late)
        .groupBy("customer_id")
        .agg(
            F.count_if(early).alias("n0"),
            F.count_if(late).alias("n1"),
            F.coalesce(F.sum(F.when(early, F.col("net_revenue"))), zero).cast(MONEY).alias("r0"),
            F.coalesce(F.sum(F.when(late, F.col("net_revenue"))), zero).cast(MONEY).alias("r1"),
        )
    )
    gained, lost = F.col("n0") == 0, F.col("n1") == 0
    kept = ~gained & ~lost
    value = F.col("r0").cast("double") / F.col("n0")

    def money(amount: Column) -> Column:
        return F.sum(amount).cast(MONEY)

    def effect(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(kept, amount)), F.lit(0.0))

    return (
        sums.join(customers.select("customer_id", "acquisition_channel"), "customer_id")
        .groupBy("acquisition_channel")
        .agg(
            F.count_if(gained).alias("gained_customers"),
            F.count_if(lost).alias("lost_customers"),
            F.count_if(kept).alias("kept_customers"),
            money(F.col("r0")).alias("before_revenue"),
            money(F.when(gained, F.col("r1")).otherwise(zero)).alias("gained_revenue"),
            money(F.when(lost, -F.col("r0")).otherwise(zero)).alias("lost_revenue"),
            effect((F.col("n1") - F.col("n0")) * value).alias("frequency_effect"),
            effect(F.col("r1").cast("double") - F.col("n1") * value).alias("order_value_effect"),
            money(F.col("r1")).alias("after_revenue"),
        )
    )
