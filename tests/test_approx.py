"""Approximate reports against exact brute-force answers, within their error bounds."""

from __future__ import annotations

import collections
import math

import pytest

from shoplens import queries

from .conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_customers_within_five_percent(spark, dataset):
    raw_dir = data_dir(dataset)
    got = {r["month"]: r for r in queries.approx_active_customers_by_month(spark, raw_dir).collect()}
    orders = queries.dedupe_orders(spark, raw_dir).collect()
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for o in orders:
        m = o["order_date"].strftime("%Y-%m")
        exact[m].add(o["customer_id"])
        counts[m] += 1
    assert set(got) == set(exact)
    for m, r in got.items():
        assert r["orders"] == counts[m]
        assert abs(r["active_customers"] - len(exact[m])) <= 0.05 * len(exact[m])
        assert r["active_customers"] <= r["orders"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_bounds(spark, dataset):
    raw_dir = data_dir(dataset)
    got = {r["month"]: r for r in queries.approx_order_value_quantiles(spark, raw_dir).collect()}
    values = collections.defaultdict(list)
    for o in queries.order_financials(spark, raw_dir).where("status = 'completed'").collect():
        values[o["order_date"].strftime("%Y-%m")].append(float(o["net_revenue"]))
    assert set(got) == set(values)
    for m, r in got.items():
        v = sorted(values[m])
        n = len(v)
        assert r["orders"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = v[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= r[col] <= hi
