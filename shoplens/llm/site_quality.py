"""Document quality from the text itself and from where it was found.

A classifier judges every text by its form. Hosts and paths get posteriors by
empirical Bayes: a path with few documents is drawn towards its host, a host
with few documents towards the whole corpus, each as strongly as such groups
really differ. The path's posterior then replaces the corpus average as the
prior of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import hashed_words, mix, text_blocks

TRAITS = ["log_words", "word_length", "capitals", "digits", "marks", "symbols", "repeated_words", "lines"]
#: Labelled documents that the classifier is fitted on, at most about this many.
SAMPLE = 20_000

_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[list(b".,;:'\"()-?!")] = 3
_CLASS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 4
_CLASS[10] = 5


def text_traits(docs: DataFrame, *keep: str) -> DataFrame:
    """Numbers that describe the form of every text, after doc_id and the columns to keep; null counts as empty."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            traits = np.zeros((batch.num_rows, len(TRAITS)))
            for row, data, offsets in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                words, text = hashed_words(data, offsets)
                count = np.bincount(text, minlength=n)
                owner = np.repeat(np.arange(n), np.diff(offsets))
                kinds = np.bincount(owner * 6 + _CLASS[data], minlength=n * 6).reshape(n, 6)
                _, first = np.unique(mix(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
                distinct = np.bincount(text[first], minlength=n)
                size, some = np.maximum(np.diff(offsets), 1), np.maximum(count, 1)
                marks = kinds[:, 1:] / np.where(np.arange(5) < 2, size[:, None], some[:, None])
                traits[row : row + n] = np.column_stack([np.log1p(count), np.diff(offsets) / some, marks[:, :4], 1 - distinct / some, marks[:, 4]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, traits.T)], names=[*batch.schema.names[:-1], *TRAITS])

    rows = docs.select(F.col("doc_id").cast("long"), *keep, F.col("text").cast("string"))
    kind = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), *(f"{t} double" for t in TRAITS)])
    return rows.mapInArrow(described, kind)


def fit_form_classifier(traits: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights (the intercept last) of a logistic model of ``quality`` (1 good, 0 bad).

    Fitted on about ``sample`` labelled documents drawn by hash, all if there
    are fewer. Without labels of both kinds all weights are 0.
    """
    labelled = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), "quality")
    share = min(1.0, sample / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = traits.join(drawn, "doc_id").select(*TRAITS, "quality").toPandas()
    values, good = rows[TRAITS].to_numpy(float), rows["quality"].to_numpy(float)
    if len(set(good)) < 2:
        return np.zeros(len(TRAITS)), np.ones(len(TRAITS)), np.zeros(len(TRAITS) + 1)
    centre, scale = values.mean(0), values.std(0) + 1e-9
    inputs = np.column_stack([(values - centre) / scale, np.ones(len(values))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (good - chance) - 1e-2 * weights
        curve = (inputs * (chance * (1 - chance) + 1e-9)[:, None]).T @ inputs + 1e-2 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return centre, scale, weights


def _odds(chance: Column) -> Column:
    bounded = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _strength(groups: DataFrame, total: str, size: str, centre: Column | float) -> float:
    """How many documents a group's prior is worth, from the spread of group means beyond chance."""
    mean = F.col(total) / F.col(size)
    row = groups.where(F.col(size) > 1).agg(
        F.sum(F.col(size) * F.pow(mean - centre, 2)).alias("spread"), F.sum(size).alias("docs"), F.count("*").alias("groups"), F.sum(F.col(size) * mean * (1 - mean)).alias("noise")
    ).first()
    if not row["groups"] or not row["noise"]:
        return 100.0
    within = row["noise"] / row["docs"]
    between = max(0.0, (row["spread"] - row["groups"] * within) / row["docs"])
    return float(min(max(within / between if between else 1e4, 1.0), 1e4))


def judge_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Quality of every document: doc_id, form_quality, site_quality, quality (0 to 1) and kept (0.5 or more).

    ``host`` and ``path`` are expressions over ``docs``; null is a group of its
    own. A document's own verdict does not count in its site's posterior.
    """
    traits = text_traits(docs.withColumns({"site_host": host.cast("string"), "site_path": path.cast("string")}), "site_host", "site_path").checkpoint()
    centre, scale, weights = fit_form_classifier(traits, labels)
    log_odds = sum(((F.col(t) - float(c)) / float(s) * float(w) for t, c, s, w in zip(TRAITS, centre, scale, weights[:-1], strict=True)), F.lit(float(weights[-1])))
    judged = traits.select("doc_id", F.coalesce("site_host", F.lit("")).alias("host"), F.coalesce("site_path", F.lit("")).alias("path"), (1 / (1 + F.exp(-log_odds))).alias("form_quality"))
    paths = judged.groupBy("host", "path").agg(F.sum("form_quality").alias("path_sum"), F.count("*").alias("path_docs")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_docs").alias("host_docs"))
    overall = hosts.agg(F.sum("host_sum") / F.sum("host_docs")).first()[0] or 0.5
    sites = paths.join(hosts, "host")
    host_strength = _strength(hosts, "host_sum", "host_docs", F.lit(overall))
    path_strength = _strength(sites, "path_sum", "path_docs", F.col("host_sum") / F.col("host_docs"))
    own = F.col("form_quality")
    host_quality = (F.col("host_sum") - own + host_strength * overall) / (F.col("host_docs") - 1 + host_strength)
    site_quality = (F.col("path_sum") - own + path_strength * host_quality) / (F.col("path_docs") - 1 + path_strength)
    combined = judged.join(sites, ["host", "path"]).withColumn("site_quality", site_quality)
    quality = 1 / (1 + F.exp(-(_odds(own) + _odds(F.col("site_quality")) - _odds(F.lit(overall)))))
    return combined.withColumn("quality", quality).select("doc_id", "form_quality", "site_quality", "quality", (F.col("quality") >= 0.5).alias("kept"))
