"""Hand-worked cases for loyalty and insight reports; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import insights as IS
from shoplens.operators import loyalty as LO

d = dt.date.fromisoformat
FIN = "order_id string, customer_id string, order_date date, discount_pct decimal(5,4), status string, net_revenue decimal(38,2), gross_margin decimal(38,2)"
CHANNELS = "customer_id string, acquisition_channel string"
DELIVERIES = (
    "order_id string, customer_id string, order_date date, device string, payment_method string, discount_pct decimal(5,4), "
    "shipping_fee decimal(18,2), status string, ingest_seq long, ingested_at timestamp"
)
ROLLUP = "order_id string, gross_revenue decimal(38,2)"
RETURNS = "order_id string, returned int, return_date date, return_reason string, refund_amount decimal(18,2)"


def _fin(spark, rows):
    filled = [(f"O{i}", c, d(day), D(disc), status, D(net), D(margin)) for i, (c, day, disc, status, net, margin) in enumerate(rows)]
    return spark.createDataFrame(filled, FIN)


def _delivery(order, day, seq, arrived, fee="0", status="completed", device="mobile"):
    return (order, "C1", d(day), device, "card", D("0"), D(fee), status, seq, dt.datetime.fromisoformat(arrived))


def test_time_to_second_order(spark):
    orders = _fin(
        spark,
        [
            ("A", "2025-01-01", "0", "completed", "1", "1"), ("A", "2025-01-01", "0", "completed", "1", "1"),  # back on day 0
            ("B", "2025-01-01", "0", "completed", "1", "1"), ("B", "2025-01-11", "0", "completed", "1", "1"),  # back after 10
            ("C", "2025-01-06", "0", "completed", "1", "1"),  # followed for 5 days only
            ("D", "2025-01-01", "0", "completed", "1", "1"), ("D", "2025-01-02", "0", "cancelled", "1", "1"),  # never back
            ("E", "2025-01-11", "0", "completed", "1", "1"),  # nobody of this channel comes back
        ],
    )
    customers = spark.createDataFrame([(c, "web") for c in "ABCD"] + [("E", "shop"), ("F", "shop")], CHANNELS)
    found = sorted(map(tuple, LO.time_to_second_order(orders, customers).collect()))
    # Day 0: 1 of 4. Day 10: 1 of the 2 still followed. 1 - 3/4 * 1/2 = 5/8.
    assert found == [("web", 0, 4, 1, 0.25), ("web", 10, 2, 1, 0.625)]
    assert LO.time_to_second_order(orders.where("false"), customers).collect() == []


def test_discount_payback(spark):
    fin = _fin(
        spark,
        [
            ("A", "2025-01-01", "0.1", "completed", "0", "10"), ("A", "2025-01-01", "0", "completed", "0", "4"),
            ("A", "2025-06-30", "0", "completed", "0", "5"),  # day 180 counts
            ("A", "2025-07-01", "0", "completed", "0", "100"),  # day 181 does not
            ("B", "2025-01-02", "0.1", "completed", "0", "-3"), ("B", "2025-01-03", "0", "cancelled", "0", "0"),
            ("C", "2025-01-03", "0.1", "completed", "0", "7"),  # only 179 days to the latest order
        ],
    )
    # A: 10 at first, 9 later; B: -3 and nothing.
    assert list(map(tuple, LO.discount_payback(fin).collect())) == [(D("0.1000"), 2, 3.5, 0.5, 2, 4.5, 8.0)]


def test_revenue_drivers(spark):
    fin = _fin(
        spark,
        [
            ("gone", "2024-01-01", "0", "completed", "30", "0"), ("new", "2025-06-30", "0", "completed", "20", "0"),
            ("kept", "2024-06-30", "0", "completed", "10", "0"), ("kept", "2025-01-01", "0", "completed", "12", "0"), ("kept", "2025-02-01", "0", "completed", "14", "0"),
            ("kept", "2024-07-01", "0", "completed", "99", "0"), ("other", "2025-02-01", "0", "cancelled", "0", "0"),
        ],
    )
    customers = spark.createDataFrame([(c, "web") for c in ("gone", "new", "kept", "other")], CHANNELS)
    found = LO.revenue_drivers(fin, customers, ("2024-01-01", "2024-06-30"), ("2025-01-01", "2025-06-30")).collect()
    # One more order at 10 each, and 26 instead of 20 for the two.
    assert list(map(tuple, found)) == [("web", 1, 1, 1, D(40), D(20), D(-30), 10.0, 6.0, D(46))]


def test_revenue_restatement(spark):
    orders = spark.createDataFrame(
        [_delivery("O1", "2025-01-10", 1, "2025-01-10", "5"), _delivery("O2", "2025-01-31", 2, "2025-02-01"), _delivery("O3", "2025-01-05", 3, "2025-01-06")], DELIVERIES
    )
    rollup = spark.createDataFrame([("O1", D(100)), ("O2", D(40)), ("O3", D(50))], ROLLUP)
    returns = spark.createDataFrame([("O1", 1, d("2025-02-03"), None, D(30)), ("O3", 1, d("2025-01-31"), None, D(20))], RETURNS)
    # Known at month end: 105 and 50 less the 20 refunded by then. Later: O2 arrives, O1 comes back.
    found = IS.revenue_restatement(orders, rollup, returns, "UTC").collect()
    assert list(map(tuple, found)) == [("2025-01", D(135), 1, D(40), D(30), D(145))]


def test_cohort_retention(spark):
    fin = _fin(
        spark,
        [("A", "2024-12-31", "0", "completed", "10", "0"), ("A", "2025-02-01", "0", "completed", "5", "0"), ("B", "2024-12-01", "0", "completed", "1", "0"), ("B", "2025-01-01", "0", "cancelled", "0", "0")],
    )
    found = sorted(map(tuple, IS.cohort_retention(fin).collect()))
    assert found == [("2024-12", 0, 2, 2, 1.0, D(11)), ("2024-12", 1, 2, 0, 0.0, D(0)), ("2024-12", 2, 2, 1, 0.5, D(5))]


def test_margin_leaks_and_products_bought_together(spark):
    orders = spark.createDataFrame([_delivery(o, "2025-01-10", i, "2025-01-10", status=s) for i, (o, s) in enumerate([("O1", "completed"), ("O2", "completed"), ("O3", "cancelled")])], DELIVERIES)
    lines = spark.createDataFrame(
        [("O1", "P1", 2, D(9)), ("O1", "P2", 1, D(6)), ("O2", "P1", 1, D(10)), ("O3", "P2", 1, D(8))], "order_id string, product_id string, quantity int, unit_price decimal(18,2)"
    )
    products = spark.createDataFrame([("P1", "Home", "x", D(4), D(10)), ("P2", "Home", "y", D(5), D(8))], "product_id string, category string, subcategory string, unit_cost decimal(18,2), list_price decimal(18,2)")
    returns = spark.createDataFrame([("O1", 1, d("2025-02-03"), None, D(12))], RETURNS)
    found = {r["product_id"]: r for r in IS.product_margin_leaks(orders, lines, products, returns).collect()}
    # O1 cost 18 + 6, so its refund of 12 falls to P1 by 9 and to P2 by 3.
    one, two = found["P1"], found["P2"]
    assert (one["orders"], one["returned_orders"], one["units"], one["list_value"], one["discounts"], one["cost"]) == (2, 1, 3, D(30), D(2), D(12))
    assert (one["refunds"], one["margin"]) == (pytest.approx(9), pytest.approx(7))
    assert (two["units"], two["discounts"], two["refunds"], two["margin"]) == (1, D(2), pytest.approx(3), pytest.approx(-2))
    # One order with both, two with at least one.
    assert sorted(map(tuple, IS.bought_together(orders, lines).collect())) == [("P1", 1, "P2", 1, 0.5), ("P2", 1, "P1", 1, 0.5)]


def test_redelivery_impact(spark):
    deliveries = spark.createDataFrame(
        [
            _delivery("O1", "2025-01-10", 1, "2025-01-10", "5"), _delivery("O1", "2025-01-10", 4, "2025-01-11", "7"),
            _delivery("O2", "2025-01-10", 2, "2025-01-10"), _delivery("O2", "2025-01-10", 5, "2025-01-11", status="cancelled"),
            _delivery("O3", "2025-01-10", 3, "2025-01-10"), _delivery("O3", "2025-01-10", 3, "2025-01-10"),
        ],
        DELIVERIES,
    )
    rollup = spark.createDataFrame([("O1", D(100)), ("O2", D(40))], ROLLUP)
    returns = spark.createDataFrame([("O1", 1, d("2025-02-03"), None, D(30))], RETURNS)
    found = {r[0]: tuple(r)[1:] for r in IS.redelivery_impact(deliveries, rollup, returns).collect()}
    assert found.pop("shipping_fee") == (1, D(75), D(77)) and found.pop("status") == (1, D(40), D(0))
    assert set(found.values()) == {(0, D(0), D(0))}
