"""Draw documents whose words resemble a target collection's, by importance resampling.

Features are single words and pairs of neighbouring words, hashed to buckets by
CRC-32. A bucket's gain compares its share in the target with its share in all
documents; a document's weight is the mean gain of its features. Adding Gumbel
noise and keeping the highest sums draws documents without replacement, with
chances in proportion to the exponential of their weights.

A CRC is linear in the bytes of a message, so the checksum of a feature is the
XOR of one table entry per byte, chosen by its value and its distance from the
feature's end, and of a constant for the feature's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import letters_and_digits, text_blocks, word_spans

#: Bytes that the position table reaches back from the end of a feature.
REACH = 64
#: Pieces of features whose bytes are looked up at once.
PIECES_AT_ONCE = 1 << 12
_ONES = np.uint32(0xFFFFFFFF)


def _byte_table() -> np.ndarray:
    """Remainder that each byte value leaves behind as the last of a message."""
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, state >> 1 ^ np.uint32(0xEDB88320), state >> 1)
    return state


_LAST = _byte_table()


def _position_table() -> np.ndarray:
    """Contribution of every byte value at every distance from the end (distance x value)."""
    rows = [_LAST]
    for _ in range(REACH - 1):
        rows.append(_LAST[rows[-1] & 255] ^ rows[-1] >> 8)
    return np.stack(rows)


_CONTRIBUTION = _position_table()


def _push(states: np.ndarray, table: np.ndarray) -> np.ndarray:
    """States after as many further zero bytes as ``table`` (byte of the state x value) stands for."""
    return reduce(np.bitwise_xor, (table[byte][states >> 8 * byte & 255] for byte in range(4)))


def _length_constants() -> np.ndarray:
    """What the initial state becomes by the end of messages of 0 to REACH bytes."""
    states = [_ONES]
    for _ in range(REACH):
        states.append(_LAST[states[-1] & 255] ^ states[-1] >> 8)
    return np.array(states, dtype=np.uint32)


_LENGTH = _length_constants()


def _push_tables() -> list[np.ndarray]:
    """Tables that push a state on by REACH bytes, twice, four times as many, and so on."""
    tables = [_CONTRIBUTION[REACH - 1 : REACH - 5 : -1]]
    while len(tables) < 32:
        tables.append(np.stack([_push(row, tables[-1]) for row in tables[-1]]))
    return tables


_PUSH = _push_tables()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes; spans may overlap, none may be empty.

    A span longer than the table's reach is folded: its pieces are looked up
    one by one and each is pushed on by the pieces behind it.
    """
    if not len(starts):
        return np.empty(0, np.uint32)
    pieces = -(-lengths // REACH)
    firsts = np.cumsum(pieces) - pieces
    place = np.arange(pieces.sum()) - np.repeat(firsts, pieces)
    head = lengths - REACH * (pieces - 1)
    size = np.where(place, REACH, np.repeat(head, pieces))
    begin = np.repeat(starts, pieces) + np.where(place, np.repeat(head, pieces) + REACH * (place - 1), 0)
    found = np.empty(len(size), np.uint32)
    for low in range(0, len(size), PIECES_AT_ONCE):
        part = slice(low, low + PIECES_AT_ONCE)
        ends = np.cumsum(size[part])
        offsets = ends - size[part]
        byte = np.arange(ends[-1])
        value = data[np.repeat(begin[part] - offsets, size[part]) + byte]
        distance = (np.repeat(ends, size[part]) - 1 - byte).astype(np.int32)
        found[part] = np.bitwise_xor.reduceat(_CONTRIBUTION.ravel()[distance << 8 | value], offsets)
    found[firsts] ^= _LENGTH[head]
    behind = np.repeat(pieces, pieces) - 1 - place
    for bit in range(int(behind.max()).bit_length()):
        far = np.flatnonzero(behind >> bit & 1)
        found[far] = _push(found[far], _PUSH[bit])
    return np.bitwise_xor.reduceat(found, firsts) ^ _ONES


def _features(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, number of texts, words per text, and bucket and text of every feature, block by block."""
    for first, data, offsets in text_blocks(column):
        letters = letters_and_digits(data)
        starts, ends, text = word_spans(letters, offsets)
        # Words move together until one space parts them, so that a pair is a span as well.
        lengths = ends - starts
        moved = np.cumsum(lengths + 1) - lengths - 1
        steps = np.zeros(len(data) + 1, dtype=np.int8)
        steps[starts] = 1
        steps[ends] -= 1
        inside = np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))
        joined = np.full(int(lengths.sum()) + len(starts), 32, dtype=np.uint8)
        joined[np.repeat(moved - starts, lengths) + inside] = letters[inside]
        pairs = np.flatnonzero(text[:-1] == text[1:])
        hashed = crc32_of_spans(joined, np.concatenate([moved, moved[pairs]]), np.concatenate([lengths, lengths[pairs] + 1 + lengths[pairs + 1]]))
        yield first, len(offsets) - 1, np.bincount(text, minlength=len(offsets) - 1), (hashed % buckets).astype(np.int64), np.concatenate([text, text[pairs]])


def feature_counts(texts: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many features of a column ``text`` fall into each bucket, over all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for *_, bucket, _ in _features(batch.column(0), buckets):
                total += np.bincount(bucket, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source, floored."""
    buckets, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    ratios = [(t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (floored mean gain, 0 without features) of every document."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, words, bucket, text in _features(batch.column(1), len(gains)):
                features = np.bincount(text, minlength=texts)
                total = np.bincount(text, weights=gains[bucket], minlength=texts).astype(np.int64)
                arrays = [batch.column(0).slice(first, texts), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, the likelier the more they resemble the target.

    Returns every document's doc_id, n_features, weight, score and rank (from 1,
    by falling score, ties to the smaller doc_id; null if not drawn). The noise
    in a score depends on the seed and the doc_id alone. Null texts count as
    empty; texts without words weigh 0 and are never drawn. Rows with equal
    doc_ids and scores rank in any order. An empty table gives an empty one; an
    empty target makes every word it lacks equally unlikely. Other columns of
    the tables are ignored.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise).checkpoint()

    # Scores are whole thousandths of a logarithm, so there are few distinct ones however many documents there are.
    eligible = F.col("n_words") >= min_words
    counts = sorted(scored.where(eligible).groupBy("score").count().collect(), reverse=True)
    drawn = sum(n for _, n in counts) * percent // 100
    ahead, above = 0, []
    for score, n in counts:
        if ahead >= drawn:
            break
        above.append((score, ahead))
        ahead += n
    lowest = above[-1][0] if above else math.inf
    chosen = eligible & (F.col("score") >= lowest)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("ahead")
    ranked = scored.where(chosen).join(F.broadcast(docs.sparkSession.createDataFrame(above, "score long, ahead long")), "score")
    ranked = ranked.withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    result = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*result, "rank").unionByName(scored.where(~chosen).select(*result, F.lit(None).cast("long").alias("rank")))
