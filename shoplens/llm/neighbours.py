"""Approximate nearest neighbours by a neighbour graph (NN-descent) and greedy search.

The graph links every distinct vector to close ones. It begins with vectors
that random cuts leave in the same cell, and improves by comparing the
neighbours of each vector with one another. A search walks the
graph from each query's best finds to their neighbours until none is closer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.near_duplicates import _runs

LINKS = 24
#: Times that the space is cut into cells, and vectors in a cell.
CUTS = 5
CELL = 512
ROUNDS = 4
#: Best finds kept for each query, and how many of them are followed in one step.
BEAM = 256
FOLLOWED = 64
STEPS = 8


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors that are not null, zero, or partly null or non-finite."""
    wide = rows.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null and size(embedding) > 0")
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return wide.where(good)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _squared(vectors: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs within each group (groups x members x members)."""
    size = (vectors * vectors).sum(-1)
    return np.maximum(size[:, :, None] + size[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1), 0)


def _closest(ids: np.ndarray, vectors: np.ndarray, filled: np.ndarray, reach: np.ndarray | None, count: int) -> pa.RecordBatch:
    """Each member's closest others in its group, only those nearer than ``reach`` if given."""
    distance = _squared(vectors)
    distance[~(filled[:, :, None] & filled[:, None, :])] = np.inf
    distance[ids[:, :, None] == ids[:, None, :]] = np.inf
    if reach is not None:
        distance[distance >= reach[:, :, None]] = np.inf
    count = min(count, ids.shape[1])
    near = np.argpartition(distance, count - 1, axis=2)[:, :, :count]
    found = np.take_along_axis(distance, near, 2)
    group, member, place = np.nonzero(found < np.inf)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[group, member]), pa.array(ids[group, near[group, member, place]]), pa.array(found[group, member, place])], names=["node", "near", "distance"]
    )


_LINK = "node long, near long, distance double"


def _nearest(links: DataFrame, count: int) -> DataFrame:
    """The closest ``count`` distinct links of every node."""
    order = Window.partitionBy("node").orderBy("distance", "near")
    return links.groupBy("node", "near").agg(F.min("distance").alias("distance")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _cells(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Halve the vectors at the middle of random directions until at most CELL are together."""
    ready, rest = [], [np.arange(len(vectors))]
    while rest:
        rows = rest.pop()
        if len(rows) <= CELL:
            ready.append(rows)
            continue
        order = np.argsort(vectors[rows] @ rng.normal(size=vectors.shape[1]), kind="stable")
        rest += np.array_split(rows[order], 2)
    return ready


def _first_links(nodes: DataFrame, width: int) -> DataFrame:
    """Links between vectors of the same cell, for each way of cutting the space."""

    def linked(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        # Each turn cuts elsewhere, or the cells' vectors would never meet those of other cells.
        rng = np.random.default_rng(turn)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for rows in _cells(vectors, rng):
                yield _closest(ids[None, rows], vectors[None, rows], np.ones((1, len(rows)), bool), None, LINKS // 2)

    found = None
    for turn, direction in enumerate(np.random.default_rng(7).normal(size=(CUTS, width))):
        weights = F.array(*[F.lit(float(x)) for x in direction])
        along = F.aggregate(F.zip_with("embedding", weights, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        ordered = nodes.withColumn("along", along).repartitionByRange("along", "node").sortWithinPartitions("along").select("node", "embedding")
        links = ordered.mapInArrow(partial(linked, turn=turn), _LINK)
        found = links if found is None else found.union(links)
    return found


def build_graph(nodes: DataFrame) -> DataFrame:
    """Links (node, near, distance squared, place) of every node to about its LINKS nearest others.

    ``nodes`` has distinct ids ``node`` and distinct vectors ``embedding`` of
    one length.
    """
    first = nodes.select(F.size("embedding")).first()
    width = first[0] if first else 1

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            owner = table.column(0).to_numpy()
            begins = np.flatnonzero(np.concatenate([[True], np.diff(owner) != 0]))
            sizes = np.diff(np.append(begins, len(owner)))
            ids, reach, vectors = table.column(1).to_numpy(), table.column(2).to_numpy(), _matrix(table.column(3).combine_chunks())
            for i in range(0, len(begins), 128):
                at = np.arange(sizes[i : i + 128].max())[None, :]
                filled = at < sizes[i : i + 128, None]
                rows = np.where(filled, begins[i : i + 128, None] + at, 0)
                yield _closest(ids[rows], vectors[rows], filled, reach[rows], LINKS // 2)

    graph = _nearest(_first_links(nodes, width), LINKS).checkpoint()
    for turn in range(ROUNDS):
        reach = graph.groupBy("node").agg(F.max("distance").alias("reach"), F.count("*").alias("n"))
        reach = reach.select("node", F.when(F.col("n") < LINKS, float("inf")).otherwise(F.col("reach")).alias("reach"))
        # Every vector calls its neighbours together, and of those that point at it another draw each round.
        back = Window.partitionBy("near").orderBy(F.xxhash64("node", "near", F.lit(turn)))
        called = graph.select(F.col("node").alias("host"), F.col("near").alias("node"))
        pointing = graph.withColumn("draw", F.row_number().over(back)).where(F.col("draw") <= LINKS)
        called = called.union(pointing.select(F.col("near").alias("host"), "node")).distinct()
        guests = called.join(nodes.join(reach, "node", "left"), "node").select("host", "node", F.coalesce("reach", F.lit(float("inf"))).alias("reach"), "embedding")
        better = guests.repartition("host").sortWithinPartitions("host").mapInArrow(met, _LINK)
        graph = _nearest(graph.select("node", "near", "distance").union(better), LINKS).checkpoint()
    return graph


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            gap = _matrix(batch.column(2)) - _matrix(batch.column(3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.sqrt((gap * gap).sum(1)))], names=["query_id", "node", "score"])


def _distances(pairs: DataFrame, queries: DataFrame, nodes: DataFrame) -> DataFrame:
    sought = queries.select("query_id", F.col("embedding").alias("sought"))
    return pairs.join(nodes, "node").join(sought, "query_id").select("query_id", "node", "sought", "embedding").mapInArrow(_measured, "query_id long, node long, score double")


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """The up to BEAM closest nodes found for every query: query_id, node and score (Euclidean distance).

    ``queries`` has query_id, start (a node to begin at) and embedding.
    """
    links = graph.select("node", "near").union(graph.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct().checkpoint()
    beam = _distances(queries.select("query_id", F.col("start").alias("node")), queries, nodes).withColumn("followed", F.lit(False))
    order = Window.partitionBy("query_id").orderBy("score", "node")
    open_first = Window.partitionBy("query_id").orderBy("followed", "score", "node")
    for _ in range(STEPS):
        beam = beam.withColumn("turn", F.row_number().over(open_first)).checkpoint()
        now = (~F.col("followed")) & (F.col("turn") <= FOLLOWED)
        chosen = beam.where(now)
        if chosen.isEmpty():
            break
        fresh = chosen.select("query_id", "node").join(links, "node").select("query_id", F.col("near").alias("node")).distinct()
        fresh = fresh.join(beam.select("query_id", "node"), ["query_id", "node"], "left_anti")
        found = _distances(fresh, queries, nodes).withColumn("followed", F.lit(False))
        beam = beam.select("query_id", "node", "score", (F.col("followed") | now).alias("followed")).union(found)
        beam = beam.withColumn("place", F.row_number().over(order)).where(F.col("place") <= BEAM).drop("place")
    return beam.select("query_id", "node", "score")


def nearest_neighbours(rows: DataFrame, is_query: str, count: int = 10) -> DataFrame:
    """The ``count`` nearest other rows of every query row: query_id, rank, vec_id and score.

    ``rows`` has vec_id and embedding; ``is_query`` is a SQL condition on
    vec_id. Nearness is Euclidean distance in double precision, ties go to the
    smaller vec_id. Equal vectors share one node of the graph. Vectors that are
    null, zero, or hold null or non-finite components take no part. All vectors
    must have one length.
    """
    good = usable_vectors(rows)
    # -0.0 becomes 0.0, so that equal vectors are equal keys.
    good = good.withColumn("embedding", F.transform("embedding", lambda x: F.when(x == 0, 0).otherwise(x)))
    nodes = good.groupBy("embedding").agg(F.min("vec_id").alias("node")).select("node", "embedding").checkpoint()
    same = Window.partitionBy("embedding").orderBy("vec_id")
    first = good.withColumn("place", F.row_number().over(same)).where(F.col("place") <= count + 1)
    members = first.join(nodes, "embedding").select("node", "vec_id").checkpoint()
    queries = good.where(is_query).join(nodes, "embedding").select(F.col("vec_id").alias("query_id"), F.col("node").alias("start"), "embedding").checkpoint()
    found = search_graph(build_graph(nodes), nodes, queries)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.join(members, "node").where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
