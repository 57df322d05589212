"""Global ordering, splits and seeded sampling against brute-force answers."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from shoplens import queries
from shoplens.operators import clean as C
from shoplens.operators import features as FE
from shoplens.operators import sampling as SA
from shoplens.operators.ordering import running_totals

from .conftest import data_dir


def test_running_totals_match_python(spark):
    rows = [(i % 3, f"k{i:03d}", (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, k string, v int")
    got = running_totals(df, [F.col("v"), F.col("k")], sums={"cv": F.col("v")}, partition_by=["g"], num_partitions=7)
    out = {(r["g"], r["k"]): (r["pos"], r["cv"]) for r in got.collect()}
    for g in range(3):
        members = sorted((v, k) for gg, k, v in rows if gg == g)
        run = 0
        for pos, (v, k) in enumerate(members):
            run += v
            assert out[(g, k)] == (pos, run)


def test_running_totals_spread_a_hot_value(spark):
    df = spark.range(3000).select(F.lit(1).alias("v"), F.format_string("k%05d", "id").alias("k"))
    got = running_totals(df, [F.col("v"), F.col("k")], num_partitions=6)
    assert sorted(r["pos"] for r in got.collect()) == list(range(3000))


def test_holdout_split_is_exact_and_stable(spark):
    df = spark.range(1003).select(F.format_string("C%05d", "id").alias("customer_id"))
    a = {r[0]: r[1] for r in FE.holdout_split(df).collect()}
    assert sum(v == "train" for v in a.values()) == int(0.8 * 1003)
    b = {r[0]: r[1] for r in FE.holdout_split(df.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b
    c = {r[0]: r[1] for r in FE.holdout_split(df, seed=43).collect()}
    assert c != a


def test_keys_of_every_type_can_choose_rows(spark):
    columns = ["id", "cast(id as int) i", "cast(id as smallint) s", "cast(id as decimal(9,2)) d", "date_add(date'2024-01-01', cast(id as int)) day"]
    df = spark.range(50).selectExpr(*columns, "if(id % 2 = 0, null, id) n")
    assert df.where(SA.first_by_hash(df, 20, 3, df.columns)).count() == 20


@pytest.mark.parametrize("last_rows", [10_000, 1, 0])
def test_exactly_k_rows_are_chosen(spark, monkeypatch, last_rows):
    # With few rows left to look at, more and more bits of the hashes are counted.
    monkeypatch.setattr(SA, "LAST_ROWS", last_rows)
    df = spark.createDataFrame([(None if i == 5 else f"k{i}", i % 4) for i in range(900)], "key string, v int").repartition(3)
    eligible = F.col("v") != 3
    order = [r[0] for r in df.where(eligible).orderBy(SA.seeded_hash(9, "key"), "key").select("key").collect()]
    for k in [0, 1, 333, 674, 675, 5000]:
        chosen = df.where(SA.first_by_hash(df, k, 9, ["key"], eligible)).select("key").collect()
        assert {r[0] for r in chosen} == set(order[:k]) and len(chosen) == min(k, 675)


def test_inject_duplicates_then_dedupe_is_unchanged(spark):
    raw = C.RawTables.read(spark, data_dir("sf0.001"))
    more = SA.inject_duplicates(raw.orders, 50, 11, ["ingest_seq", "order_id"])
    assert more.count() == raw.orders.count() + 50
    before = sorted(map(tuple, C.dedupe_orders(raw.orders).collect()))
    after = sorted(map(tuple, C.dedupe_orders(more).collect()))
    assert before == after
    again = SA.inject_duplicates(raw.orders.repartition(3), 50, 11, ["ingest_seq", "order_id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, more.collect()))


@pytest.mark.parametrize("mode", ["upper", "lower", "blank"])
def test_corrupt_values_changes_exactly_k(spark, mode):
    raw = C.RawTables.read(spark, data_dir("odd"))
    k = 40
    out = SA.corrupt_values(raw.customers, "country", "customer_id", k, mode, 5)
    joined = raw.customers.alias("a").join(out.alias("b"), "customer_id")
    changed_rows = joined.where(~F.col("a.country").eqNullSafe(F.col("b.country"))).count()
    if mode == "blank":
        assert changed_rows == k
    else:
        assert changed_rows <= k
        assert sorted(map(tuple, C.clean_customers(out).collect())) == sorted(
            map(tuple, C.clean_customers(raw.customers).collect())
        )
    assert out.count() == raw.customers.count()


def test_weighted_sample_shares(spark):
    lines = queries.clean_order_lines(spark, data_dir("sf0.001"))
    n = 200_000
    sample = SA.weighted_sample(lines, "quantity", n, 3, queries.LINE_ORDER)
    assert sample.count() == n
    assert sample.select("draw").distinct().count() == n
    qty = {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.sum("quantity")).collect()}
    total = sum(qty.values())
    drawn = collections.Counter(r[0] for r in sample.select("product_id").collect())
    for pid, q in qty.items():
        share = q / total
        assert abs(drawn[pid] / n - share) <= 5 * math.sqrt(share * (1 - share) / n) + 1 / n
    again = SA.weighted_sample(lines.repartition(3), "quantity", 1000, 3, queries.LINE_ORDER, group_rows=100)
    first = SA.weighted_sample(lines, "quantity", 1000, 3, queries.LINE_ORDER, group_rows=100)
    assert first.count() == 1000
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_weighted_pick_first_choice_frequency(spark):
    weights = [("g", f"p{i}", w) for i, w in enumerate([50, 30, 15, 5])]
    df = spark.createDataFrame(weights, "category string, product_id string, units bigint")
    firsts = collections.Counter()
    seeds = 120
    for s in range(seeds):
        picks = SA.weighted_pick_per_group(df, "category", "product_id", "units", 3, s).collect()
        assert sorted(p["pick"] for p in picks) == [1, 2, 3]
        assert len({p["product_id"] for p in picks}) == 3
        firsts[[p["product_id"] for p in picks if p["pick"] == 1][0]] += 1
    assert abs(firsts["p0"] / seeds - 0.5) < 0.15


def test_rfm_scores_are_quintiles_that_equal_customers_share(spark):
    rows = queries.rfm_segments(spark, data_dir("sf0.001")).collect()
    n = len(rows)
    for score, measure, better in [("r_score", "recency_days", -1), ("f_score", "hist_orders", 1), ("m_score", "hist_revenue", 1)]:
        ordered = sorted(rows, key=lambda r: better * r[measure])
        values = [r[measure] for r in ordered]
        bounds = [-(-n * (s - 1) // 5) for s in range(1, 6)]
        for row in ordered:
            place = values.index(row[measure])
            assert abs(row[score] - sum(place >= b for b in bounds)) <= (place in {b - 1 for b in bounds})
        assert all(len({r[score] for r in rows if r[measure] == v}) == 1 for v in set(values))
    assert all(r["rfm_cell"] == f"{r['r_score']}{r['f_score']}{r['m_score']}" for r in rows)
    assert {r["segment"] for r in rows} <= {"champions", "loyal", "at_risk", "new", "hibernating", "regular"}


def test_rfm_segments_work_out_the_history_once(spark):
    segments = queries.rfm_segments(spark, data_dir("sf0.001"))
    assert not segments.inputFiles()
