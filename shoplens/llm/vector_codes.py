"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Codebooks are learned by Ball k-means. The parts that an entry holds form a
ball around it. Only entries closer than twice the ball's radius are its
neighbours; parts in the ball's stable core, nearer to the entry than half way
to the closest neighbour, stay without a comparison, and the rings around the
core meet only as many neighbours as can be closer. All sums and distances are
exact integers, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors with a component of this size or more are left out: their distances outgrow 64 bits.
TOO_LARGE = 1 << 17
#: Rows over which the members of one label are spread when their errors are joined.
SPREAD = 32

_CODED = "vec_id long, label string, embedding array<double>, codes binary"


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` and ``b``."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def nearest_entries(points: np.ndarray, book: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Index of each point's nearest entry, ties to the lower, given an entry that holds each point now."""
    own = ((points - book[held]) ** 2).sum(1)
    gaps = _squares(book, book)
    found = held.copy()
    order = np.argsort(held, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(held[order])) + 1):
        entry = held[members[0]]
        near = np.flatnonzero(gaps[entry] <= 4 * own[members].max())
        if len(near) == 1:
            continue
        near = near[np.argsort(gaps[entry, near], kind="stable")]
        # Number of entries, itself included, that may be as close to the member as its own.
        reach = np.searchsorted(gaps[entry, near], 4 * own[members], side="right")
        ring = np.ceil(np.log2(reach)).astype(int)
        for width in np.unique(ring[reach > 1]):
            inside = members[(ring == width) & (reach > 1)]
            candidates = np.sort(near[: 1 << width])
            found[inside] = candidates[_squares(points[inside], book[candidates]).argmin(1)]
    return found


def _parts(column: pa.Array, parts: int, books: np.ndarray) -> np.ndarray:
    """Integer parts (part x vector x component), as floats where those are exact, and faster."""
    values = np.floor(1024 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    largest = max(np.abs(values).max(initial=0), np.abs(books).max(initial=0))
    exact = 4 * largest * largest * books.shape[2] < 1 << 53
    return values.reshape(len(column), parts, -1).transpose(1, 0, 2).astype(np.float64 if exact else np.int64)


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Give every part the nearest entry of its codebook, starting from its entry so far, if any."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _parts(batch.column(2), len(books), books)
            held = np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
            codes = np.empty((batch.num_rows, len(books)), dtype=np.uint8)
            for k, (part, book) in enumerate(zip(points, books.astype(points.dtype), strict=True)):
                codes[:, k] = nearest_entries(part, book, held[:, k]) if held.shape[1] else _squares(part, book).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([c.tobytes() for c in codes], pa.binary())], names=batch.schema.names)

    return rows.mapInArrow(assigned, _CODED)


def _updated(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry moved to the floored mean of its parts; unused entries stay."""
    shape = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape, dtype=np.int64), np.zeros(shape[:2], dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1)
            for k, part in enumerate(_parts(batch.column(0), shape[0], books)):
                np.add.at(total[k], codes[:, k], part.astype(np.int64))
                count[k] += np.bincount(codes[:, k], minlength=shape[1])
        cells = np.flatnonzero(np.repeat(count, shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells]), pa.array(count.ravel()[cells // shape[2]])], names=["cell", "total", "n"])

    sums = rows.select("embedding", "codes").mapInArrow(summed, "cell long, total long, n long").groupBy("cell").agg(F.sum("total"), F.sum("n"))
    moved = books.copy().ravel()
    for cell, total, n in sums.collect():
        moved[cell] = total // n
    return moved.reshape(shape)


def _errors(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code in hex digits and squared distance of every vector to its entries."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = batch.column(3).to_pylist()
            held = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(batch.num_rows, -1)
            error = sum(((part - book[held[:, k]]) ** 2).sum(1).astype(np.int64) for k, (part, book) in enumerate(zip(_parts(batch.column(2), len(books), books), books, strict=True)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([c.hex() for c in codes]), pa.array(error)], names=["vec_id", "label", "code", "error"])

    return rows.mapInArrow(measured, "vec_id long, label string, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part x entry x component) that decode them.

    ``vectors`` has vec_id, embedding and label; components are taken in
    1/1024ths, floored. The codebooks start from the vectors with the smallest
    vec_ids and are moved ``rounds`` times. Returned rows hold vec_id, label (as
    string), code (two hex digits a part) and error (squared distance between
    the vector and what its code stands for).

    Left out are vectors that are null or empty or hold components that are
    null, not finite or beyond 2 ** 17. The others must have one length, which
    ``parts`` divides, else a ValueError says so. With fewer vectors than
    ``entries`` the codebooks are as small as the table; without any there are
    no rows and empty codebooks. Repeated rows all count.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte a part needs 1 to 256 entries")
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    kept = kept.where((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE)))
    shortest, longest = kept.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if shortest is None:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64)
    if shortest != longest or longest % parts:
        raise ValueError(f"vectors have {shortest} to {longest} components; they need one length that {parts} divides")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    books = np.floor(1024 * np.array([r[0] for r in first])).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    rows = kept.withColumn("codes", F.lit(b""))
    for _ in range(rounds):
        # Lost partitions are worked out again from the table, with the same result.
        coded = _assign(rows, books).persist(StorageLevel.DISK_ONLY)
        books, before, rows = _updated(coded, books), rows, coded
        before.unpersist()
    result = _errors(_assign(rows, books), books).checkpoint()
    rows.unpersist()
    return result, books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows with an equal label; null labels are equal."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    totals = totals.select(F.col("label").alias("of_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("of_share"))
    # A label may hold a large part of all rows, so each is joined in shares.
    share = F.pmod(F.xxhash64("vec_id", "code"), F.lit(SPREAD)).cast("int")
    joined = codes.withColumn("share", share).join(totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("share") == F.col("of_share")))
    return joined.select(*codes.columns, "label_error")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
