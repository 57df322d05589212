"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` (component < node); ids that are the smallest of their
    component, or have no links, get no row. Each pass points every id at the
    smallest id next to it; passes grow with the logarithm of the longest
    chain. Links with a null end or to itself are ignored.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .distinct()
        .checkpoint()
    )
    state = _digest(edges)
    while True:
        both = edges.union(edges.select("near", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        outward = both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        outward = outward.distinct()
        lowest = outward.groupBy("node").agg(F.min("near").alias("low"))
        inward = outward.join(lowest, "node").where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = lowest.select("node", F.col("low").alias("near")).union(inward).distinct().checkpoint()
        before, state = state, _digest(edges)
        if state == before:
            return edges.select("node", F.col("near").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())
