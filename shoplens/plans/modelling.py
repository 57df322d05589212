"""The modelling run: training table, split, encodings, fits, scores, metrics.

The training table is checkpointed once (it feeds the split and the encoding),
and the encoded rows are written before fitting, so executor loss during the iterative fits never recomputes the warehouse.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import encoding as EN
from ..operators import evaluation as EV
from ..operators import features as FE
from ..operators import models as MD
from ..operators.clean import CleanStar
from ..operators.financials import order_financials
from ..operators.logistic import LogisticModel
from ..operators.ordering import running_totals
from ..operators.relational import score_buckets
from ..session import checkpoint_base


@dataclass
class PreparedData:
    """A training table, its split, the numbered features and the encoded rows.

    ``encoded`` has customer_id, split, target and the vectors ``features`` and ``scaled``.
    """

    training: DataFrame
    split: DataFrame
    features: DataFrame
    encoded: DataFrame

    def part(self, name: str) -> DataFrame:
        return self.encoded.where(F.col("split") == name)


def encode(rows: DataFrame) -> PreparedData:
    """Features learned from the 'train' rows of a training table, and the vectors of all rows."""
    features = EN.number_features(rows.where(F.col("split") == "train"))
    encoded = EN.encode_rows(rows, features, ["customer_id", "split", "target"])
    return PreparedData(rows, rows.select("customer_id", "split"), features, encoded)


def split_training_table(
    star: CleanStar,
    cutoff: dt.date | str = FE.DEFAULT_CUTOFF,
    end: dt.date | str = FE.DEFAULT_END,
    seed: int = 42,
    fraction: float = 0.8,
) -> tuple[DataFrame, DataFrame]:
    """The training table and the split of its customers, both stored."""
    checkpoint_base(star.orders.sparkSession)
    fin = order_financials(star.orders, star.order_items, star.products, star.returns)
    training = FE.training_table(fin, star.customers, cutoff, end).checkpoint(eager=True)
    return training, FE.holdout_split(training, fraction=fraction, seed=seed).checkpoint(eager=True)


def prepare(star: CleanStar, **options) -> PreparedData:
    """Training table, split and encoded rows; options as for the split."""
    training, split = split_training_table(star, **options)
    return encode(training.join(split, "customer_id"))


def prepare_periods(train: DataFrame, scored: DataFrame) -> PreparedData:
    """Features learned from ``train`` alone, applied to ``scored`` as well.

    Both have the columns of a training table; the target of ``scored`` may be null.
    """
    checkpoint_base(train.sparkSession)
    rows = train.withColumn("split", F.lit("train")).unionByName(scored.withColumn("split", F.lit("test")))
    return encode(rows.checkpoint(eager=True))


#: Training cutoff, scoring date and end of three successive quarters.
BACKTEST_PERIODS = [
    ("2024-05-31", "2024-08-31", "2024-11-30"),
    ("2024-08-31", "2024-11-30", "2025-02-28"),
    ("2024-11-30", "2025-02-28", "2025-05-31"),
]


def backtest(star: CleanStar, periods: list[tuple[str, str, str]] = BACKTEST_PERIODS) -> tuple[DataFrame, DataFrame]:
    """Train on each earlier period and score the next: (predictions, metrics) of all periods.

    Features count only returns known at their own cutoff, so a model never
    sees what was still to come when it would have been used.
    """
    checkpoint_base(star.orders.sparkSession)
    fin = order_financials(star.orders, star.order_items, star.products, star.returns).checkpoint(eager=True)
    predictions, metrics = [], []
    for cutoff, scoring, end in periods:
        train = FE.training_table(fin, star.customers, cutoff, scoring, star.returns)
        data = prepare_periods(train, FE.training_table(fin, star.customers, scoring, end, star.returns))
        found = baseline_scores(data.encoded).unionByName(logistic_scores(data)[0]).unionByName(forest_scores(data))
        found = found.withColumn("scoring_date", F.lit(scoring).cast("date")).checkpoint(eager=True)
        sizes = found.groupBy("scoring_date", "model").agg(
            F.count(F.lit(1)).alias("customers"), F.avg("actual").alias("positive_rate")
        )
        predictions.append(found)
        metrics.append(sizes.join(EV.model_metrics(found.drop("scoring_date")), "model").select("scoring_date", *sizes.columns[1:], *EV.METRICS))
    return reduce(DataFrame.unionByName, predictions), reduce(DataFrame.unionByName, metrics)


def score_customers(
    star: CleanStar, today: dt.date | str = "2025-06-30", cutoff: dt.date | str = "2025-03-31"
) -> DataFrame:
    """Every customer's chance of buying again, in ten ranked groups.

    The logistic model learns from what customers known at ``cutoff`` did until
    ``today`` and is applied to the customers as they are today.
    """
    checkpoint_base(star.orders.sparkSession)
    fin = order_financials(star.orders, star.order_items, star.products, star.returns).checkpoint(eager=True)
    train = FE.training_table(fin, star.customers, cutoff, today, star.returns)
    now = FE.customer_features(fin, star.customers, today, star.returns).withColumn("target", F.lit(None).cast("int"))
    data = prepare_periods(train, now)
    scores, _ = logistic_scores(data)
    known = data.training.where(F.col("split") == "test").select("customer_id", "hist_orders", "recency_days")
    ranked = running_totals(
        scores.select("customer_id", "probability").join(known, "customer_id"),
        [F.col("probability").desc(), F.col("customer_id").asc()],
        pos_col="_pos",
        size_col="_n",
    )
    return ranked.select(
        "customer_id", "probability", score_buckets("_pos", "_n").alias("decile"), "hist_orders", "recency_days"
    )


@dataclass
class ModellingResult:
    predictions: DataFrame
    metrics: DataFrame
    best: DataFrame
    lift: DataFrame
    coefficients: DataFrame


def logistic_scores(data: PreparedData) -> tuple[DataFrame, LogisticModel]:
    model = MD.fit_logistic(FE.balanced_weights(data.part("train")))
    return MD.score(model, data.part("test"), "logistic"), model


def forest_scores(data: PreparedData) -> DataFrame:
    model = MD.fit_random_forest(FE.balanced_weights(data.part("train")))
    return MD.score(model, data.part("test"), "random_forest")


def baseline_scores(rows: DataFrame) -> DataFrame:
    """Baseline scores of the 'test' rows; needs customer_id, split and target only."""
    return MD.prevalence_baseline(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"))


def train_repeat_models(star: CleanStar, **kwargs) -> ModellingResult:
    """Fit and evaluate the baseline, logistic and forest models."""
    data = prepare(star, **kwargs)
    logistic, model = logistic_scores(data)
    predictions = (
        baseline_scores(data.encoded).unionByName(logistic).unionByName(forest_scores(data)).checkpoint(eager=True)
    )
    metrics = EV.model_metrics(predictions).checkpoint(eager=True)
    best = EV.best_model(metrics)
    best_name = best.first()["model"]
    lift = EV.lift_by_decile(predictions.where(F.col("model") == best_name))
    return ModellingResult(predictions, metrics, best, lift, EN.name_coefficients(model, data.features))
