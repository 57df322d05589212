"""A hand-worked fixture: tiny made-up tables with every trap in them.

Expected values were worked out by hand from the metric definitions; the
rows are invented for this test (orders listed in arrival order).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplens.functions.numeric import month_key
from shoplens.operators import clean as C
from shoplens.operators import features as FE
from shoplens.operators import financials as FN
from shoplens.operators import measures as M
from shoplens.operators import reports as R
from shoplens.sources.raw import RAW_SCHEMAS

d = dt.date.fromisoformat


@pytest.fixture(scope="module")
def raw(spark):
    customers = [
        ("C1", d("2023-05-01"), " uk ", "organic", "consumer"),
        ("C2", d("2023-06-01"), "GERMANY", "", "pro"),
        ("C3", d("2024-01-10"), "guinea-bissau", "organic", "consumer"),
        ("C4", d("2024-02-01"), "France", "email", "small_business"),
    ]
    products = [("P1", "Electronics", "Audio", D("6.00"), D("10.00")), ("P2", "Home", "Decor", D("12.00"), D("20.00"))]
    t = dt.datetime(2025, 1, 1)
    orders = [
        ("O1", "C1", d("2025-01-15"), "mobile", "card", D("0.00"), D("5.00"), "completed", 1, t),
        ("O2", "C1", d("2025-02-28"), "desktop", "card", D("0.10"), D("0.00"), "completed", 2, t),
        ("O3", "C2", d("2025-02-10"), "mobile", "paypal", D("0.00"), D("4.00"), "cancelled", 3, t),
        ("O4", "C2", d("2025-03-01"), "mobile", "card", D("0.00"), D("3.00"), "completed", 4, t),
        ("O5", "C3", d("2025-01-20"), "tablet", "card", D("0.00"), D("0.00"), "completed", 5, t),
        ("O6", "C1", d("2025-05-31"), "mobile", "card", D("0.00"), D("0.00"), "completed", 6, t),
        ("O1", "C1", d("2025-01-15"), "mobile", "card", D("0.00"), D("9.00"), "completed", 7, t),
    ]
    items = [
        ("O1", "P1", 2, D("10.00")),
        ("O1", "P2", 1, D("20.00")),
        ("O2", "P1", 1, D("9.00")),
        ("O2", "P2", 2, D("18.00")),
        ("O3", "P2", 1, D("20.00")),
        ("O5", "P1", 1, D("10.00")),
        ("O6", "P1", 1, D("10.00")),
        ("O9", "P1", 1, D("10.00")),
    ]
    returns = [
        ("O1", 0, None, None, D("0.00")),
        ("O2", 1, d("2025-03-10"), "damaged", D("30.00")),
        ("O4", 0, None, None, D("0.00")),
        ("O5", 0, None, None, D("0.00")),
        ("O6", 0, None, None, D("0.00")),
        ("O9", 1, d("2025-01-05"), "damaged", D("5.00")),
    ]

    def make(rows, name):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return C.RawTables(
        customers=make(customers, "raw_customers"),
        products=make(products, "raw_products"),
        orders=make(orders, "raw_orders"),
        order_items=make(items, "raw_order_items"),
        returns=make(returns, "raw_returns"),
    )


@pytest.fixture(scope="module")
def star(raw):
    return C.clean_star(raw)


@pytest.fixture(scope="module")
def fin(star):
    return FN.order_financials(star.orders, star.order_items, star.products, star.returns)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning(star):
    got = {r["customer_id"]: (r["country"], r["acquisition_channel"]) for r in star.customers.collect()}
    assert got == {
        "C1": ("UK", "organic"),
        "C2": ("Germany", "unknown"),
        "C3": ("Guinea-Bissau", "organic"),
        "C4": ("France", "email"),
    }
    o1 = star.orders.where("order_id = 'O1'").collect()
    assert len(o1) == 1 and o1[0]["shipping_fee"] == D("5.00")
    assert star.order_items.where("order_id = 'O9'").count() == 0
    assert star.returns.where("order_id = 'O9'").count() == 0


def test_cleaning_is_idempotent(star):
    again = C.clean_customers(star.customers)
    assert sorted(rows(again)) == sorted(rows(star.customers))


def test_order_financials(fin):
    got = {r["order_id"]: (float(r["net_revenue"]), float(r["gross_margin"])) for r in fin.collect()}
    assert got == {"O1": (45, 16), "O2": (15, -15), "O3": (0, 0), "O4": (3, 0), "O5": (10, 4), "O6": (10, 4)}


def test_monthly_trend(fin):
    assert rows(R.monthly_trend(fin)) == [
        ("2025-01", 2, 55.0, 27.5, 20.0, 0.0),
        ("2025-02", 2, 15.0, 15.0, -15.0, 1.0),
        ("2025-03", 1, 3.0, 3.0, 0.0, 0.0),
        ("2025-05", 1, 10.0, 10.0, 4.0, 0.0),
    ]


def test_channel_economics(star, fin):
    assert rows(R.channel_economics(star.customers, fin)) == [
        ("organic", 2, 4, 80.0, 2.0, 40.0),
        ("unknown", 1, 2, 3.0, 2.0, 3.0),
        ("email", 1, 0, None, 0.0, None),
    ]


def test_category_margin(star):
    cat = FN.category_order_rollup(star.order_items, star.products)
    assert rows(R.category_margin(cat, star.returns)) == [
        ("Home", 76.0, 28.0, 3, 0.3333),
        ("Electronics", 49.0, 19.0, 4, 0.25),
    ]


def test_cohorts_discounts_top_customers(star, fin):
    assert rows(R.cohort_repeat(star.orders)) == [("2025-01", 2, 1, 0.5), ("2025-03", 1, 0, 0.0)]
    assert rows(R.discount_efficiency(fin)) == [("0%", 4, 17.0, 6.0, 0.0), ("10%", 1, 15.0, -15.0, 1.0)]
    assert rows(R.top_customers(fin)) == [("C1", 3, 70.0, 1), ("C3", 1, 10.0, 2), ("C2", 1, 3.0, 3)]


def test_every_customer_is_ranked(fin):
    found = {r[0]: r[1:] for r in rows(R.customer_revenue_ranks(fin))}
    assert found == {"C1": (3, D("70.00"), 1, 1 / 3, 70 / 83), "C3": (1, D("10.00"), 2, 2 / 3, 80 / 83), "C2": (1, D("3.00"), 3, 1.0, 1.0)}


def test_measures_of_every_drill_down(star, fin):
    cube = M.bi_measures_cube(fin.withColumn("month", month_key(F.col("order_date"))), star.customers)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()}
    assert len({key[0] for key in found}) == 16
    assert found["", None, None, None, None] == (D("95.00"), 6, 3, 95 / 6, 0.2, 2, 2 / 3)
    # C1 bought in three months, once in each.
    assert found["country", None, "UK", None, None][5] == 1
    assert found["month,country", "2025-02", "UK", None, None] == (D("15.00"), 1, 1, 15.0, 1.0, 0, 0.0)


def test_kpis_and_repeat_rate(star, fin):
    assert rows(R.kpis(fin)) == [(6, 3, 83.0, 16.6, 9.0, 0.2)]
    assert rows(R.repeat_purchase_rate(star.orders)) == [(3, 1, 0.3333)]


def test_bi_measures_differ_from_kpis(fin):
    (r,) = M.bi_measures(fin).collect()
    assert float(r["net_revenue"]) == 95.0
    assert (r["orders"], r["customers"], r["repeat_customers"]) == (6, 3, 2)
    assert r["aov"] == pytest.approx(95 / 6)
    assert r["return_rate"] == pytest.approx(0.2)
    assert r["repeat_rate"] == pytest.approx(2 / 3)


def test_bi_status_slice_keeps_completed_denominator(fin):
    got = {r["status"]: r["return_rate"] for r in M.bi_measures(fin, by_order=["status"]).collect()}
    assert got == {"completed": pytest.approx(0.2), "cancelled": 0.0}


def test_bi_month_slice_counts_repeats_within_month(fin):
    by_month = fin.withColumn("month", month_key(F.col("order_date")))
    got = {r["month"]: r["repeat_customers"] for r in M.bi_measures(by_month, by_order=["month"]).collect()}
    assert got == {"2025-01": 0, "2025-02": 0, "2025-03": 0, "2025-05": 0}


def test_history_features_and_target(star, fin):
    table = {r["customer_id"]: r for r in FE.training_table(fin, star.customers).collect()}
    assert set(table) == {"C1", "C3"}
    c1 = table["C1"]
    assert (c1["hist_orders"], c1["hist_revenue"], c1["hist_aov"], c1["hist_returns"], c1["recency_days"]) == (
        2, 60.0, 30.0, 1, 0
    )
    assert c1["avg_discount"] == pytest.approx(0.05)
    assert c1["target"] == 1
    c3 = table["C3"]
    assert (c3["hist_orders"], c3["hist_revenue"], c3["recency_days"], c3["target"]) == (1, 10.0, 39, 0)


def test_point_in_time_features_drop_future_refunds(star, fin):
    got = {r["customer_id"]: r for r in FE.history_features(fin, returns=star.returns, point_in_time=True).collect()}
    c1 = got["C1"]
    assert (c1["hist_orders"], c1["hist_revenue"], c1["hist_aov"], c1["hist_returns"]) == (2, 90.0, 45.0, 0)
