"""Model checks: small synthetic tables built here (rows are made up), and the laws of one
modelling run over the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from shoplens.operators import features as FE
from shoplens.operators.clean import RawTables, clean_star
from shoplens.plans.modelling import encode, score_customers

from .conftest import data_dir


def _planted(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1] + 0.2
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"c{i:04d}", "train" if i < int(0.8 * n) else "test", [float(v) for v in x[i]], int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, split string, features array<double>, target int")
    return df.withColumn("features", array_to_vector("features")), x, y


def _newton(x, y, w, iters=50):
    """Minimise sum w * logloss + 0.5 * |b|^2 (intercept unpenalised)."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = xa.T @ (w * (p - y)) + pen * theta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_balanced_weights_sum_to_half_each(spark):
    df, _, _ = _planted(spark)
    weighted = FE.balanced_weights(df.where("split = 'train'"))
    sums = {r["target"]: r["s"] for r in weighted.groupBy("target").agg(F.sum("weight").alias("s")).collect()}
    n = weighted.count()
    assert sums[0] == pytest.approx(n / 2) and sums[1] == pytest.approx(n / 2)


TRAINING = (
    "customer_id string, hist_orders bigint, hist_revenue double, hist_aov double, avg_discount double, "
    "hist_returns bigint, recency_days int, country string, acquisition_channel string, customer_segment string, target int, split string"
)


def test_encoding_orders_names_and_zeroes_unseen_levels(spark):
    table = spark.createDataFrame(
        [("a", 1, 2.0, 3.0, 0.1, 0, 5, "UK", "email", "pro", 1, "train"),
         ("b", 2, 4.0, 2.0, 0.0, 1, 9, "Spain", "organic", "consumer", 0, "train"),
         ("c", 1, 1.0, 1.0, 0.0, 0, 1, "Chile", None, "pro", 0, "test")],
        TRAINING,
    )
    data = encode(table)
    names = [r["feature"] for r in data.features.orderBy("position").collect()]
    assert names == [
        "avg_discount", "channel=email", "channel=organic", "country=Spain", "country=UK",
        "hist_aov", "hist_orders", "hist_returns", "hist_revenue", "recency_days",
        "segment=consumer", "segment=pro",
    ]
    c = data.encoded.where("customer_id = 'c'").first()["features"]
    assert c.toArray().tolist() == [0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 0.0, 1.0, 1.0, 0.0, 1.0]


def test_current_customers_are_ranked_in_ten_groups(spark):
    star = clean_star(RawTables.read(spark, data_dir("sf0.001")))
    scores = score_customers(star).toPandas().sort_values(["probability", "customer_id"], ascending=[False, True])
    buyers = star.orders.where("status = 'completed' AND order_date <= DATE'2025-06-30'").select("customer_id").distinct()
    assert sorted(scores.customer_id) == sorted(r[0] for r in buyers.collect())
    assert scores.decile.is_monotonic_increasing and set(scores.decile) == set(range(1, 11))
    assert scores.groupby("decile").size().max() - scores.groupby("decile").size().min() <= 1
