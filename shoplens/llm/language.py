"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix, text_blocks

BUCKETS = 1 << 16
GRAM_SIZES = (2, 3)
#: Documents per language that the counts are learned from, at most about this many.
SAMPLE_PER_LANGUAGE = 5_000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def hashed_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every character n-gram that holds a letter.

    Everything between two runs of letters counts as one space, so digits,
    punctuation and layout play no part.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letter = _letters()[points]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(place))
    kept = letter.copy()
    kept[1:] |= letter[:-1] & (text[1:] == text[:-1])
    points, text = np.where(letter, points, np.uint32(32))[kept], text[kept]
    # One space before every text's first letter, so that word starts look alike.
    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else np.empty(0, np.int64)
    points, text = np.insert(points, begins, 32).astype(np.uint64), np.insert(text, begins, text[begins])
    buckets, owners = [], []
    for size in GRAM_SIZES:
        if len(points) < size:
            continue
        count = len(points) - size + 1
        value = np.full(count, size, np.uint64)
        for step in range(size):
            value = (value << np.uint64(21)) ^ points[step : step + count]
        inside = text[:count] == text[size - 1 :]
        buckets.append((mix(value[inside]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(text[:count][inside])
    if not buckets:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(buckets), np.concatenate(owners)


def _lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))


def learn_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (buckets x languages, last row the priors).

    Learns from rows with a text and a ``lang``. Counts come from a sample by
    hash of about ``sample_per_language`` documents per language, all of them
    where there are fewer; priors come from all rows. The number of distinct
    languages must be small enough for one matrix column each.
    """
    labelled = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("draw"))
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return [], np.zeros((BUCKETS + 1, 0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    sample = labelled.where(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for row, data, offsets in text_blocks(_lowered(batch.column(1))):
                bucket, text = hashed_grams(data, offsets)
                for lang in set(langs[row : row + len(offsets) - 1]):
                    own = bucket[(langs[row : row + len(offsets) - 1] == lang)[text]]
                    counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array([x.astype(np.int64).tobytes() for x in counts.values()])], names=["lang", "counts"])

    parts = sample.repartition(8).mapInArrow(counted, "lang string, counts binary").collect()
    langs = list(sizes)
    counts = np.zeros((BUCKETS, len(langs)))
    for part in parts:
        counts[:, langs.index(part["lang"])] += np.frombuffer(part["counts"], np.int64)
    shares = (counts + 0.5) / (counts + 0.5).sum(0)
    prior = np.array([sizes[x] for x in langs], dtype=float)
    return langs, np.vstack([np.log(shares), np.log(prior / prior.sum())])


def _predicted(column: pa.Array, langs: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index (-1: undetermined) and probability of every text's language."""
    best, score = np.full(len(column), -1), np.zeros(len(column))
    for row, data, offsets in text_blocks(_lowered(column)):
        bucket, text = hashed_grams(data, offsets)
        if not len(bucket) or not langs:
            continue
        size = len(offsets) - 1
        likely = np.stack([np.bincount(text, table[bucket, k], size) for k in range(len(langs))], 1) + table[-1]
        seen = np.bincount(text, minlength=size) > 0
        sure = 1 / np.exp(likely - likely.max(1, keepdims=True)).sum(1)
        best[row : row + size][seen], score[row : row + size][seen] = likely.argmax(1)[seen], sure[seen]
    return best, score


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Most probable language of every text: doc_id, lang_pred and score (its probability).

    Texts that are null or hold no letter get ``und`` and score 0, as do all
    texts if the model knows no language. Ties go to the first language name.
    """
    langs, matrix = model
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _predicted(batch.column(1), langs, shared.value)
            names = pa.array([langs[i] if i >= 0 else UNDETERMINED for i in best], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], least_score: float = 0.5) -> DataFrame:
    """The documents whose language is determined with at least ``least_score``; columns stay as they are."""
    langs, matrix = model
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _predicted(batch.column("text"), langs, shared.value)
            yield batch.filter(pa.array((best >= 0) & (score >= least_score)))

    return docs.mapInArrow(kept, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))
