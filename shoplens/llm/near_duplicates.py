"""Near-duplicate documents by a chosen-path similarity join.

Documents become sets of word shingles with a minwise signature. Independent
trees branch the documents by selected signature tokens until a node is small;
small nodes are compared exhaustively on signatures, and every group found that
way is confirmed on the full shingle sets. Nodes that no branching makes small
are compared in parts first; then their most central documents are compared with
every document like them, and whatever is still apart in a node pair by pair.
Documents with equal sets are joined beforehand, so that thousands of copies
cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import mix, shingles, text_blocks

TOKENS = 64
TREES = 10
#: Nodes up to this many documents are compared exhaustively.
SMALL_NODE = 200
#: Nodes up to this many documents (64 bytes each) are branched inside one task.
TASK_NODE = 50_000
#: Levels that branch inside a task before a node counts as dense.
TASK_LEVELS = 8
#: Dense nodes are compared in parts of this size, each with the node's most central documents.
DENSE_PART = 1_000
CENTRAL = 24
#: Documents compared at once with one central document, and documents on either side of an exhaustive comparison.
BLOCK = 400
#: Bytes of the signature that a document must share in one place to be compared with a central document.
BAND = 4
#: Signature agreement below which two sets cannot, but for one pair in ten thousand, reach a similarity of 0.8.
LEAST_AGREEMENT = 38

#: Up to this many ids (8 bytes each) are sent to all executors to pick out texts; beyond, all texts are shuffled.
BROADCAST_IDS = 2_000_000

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_signatures(docs: DataFrame, shingle_words: int = 2) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the set, and its signature.

    Texts without words (null, empty, white space) have no shingles and a null
    signature.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, first, second = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            signature = np.zeros((n, TOKENS), np.uint8)
            for row, data, offsets in text_blocks(batch.column(1)):
                found, owner = shingles(data, offsets, shingle_words)
                if not len(found):
                    continue
                begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                texts = owner[begins] + row
                for k, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat((found ^ seed) * seed, begins)
                    signature[texts, k] = mix(least) >> np.uint64(56)
                for text, part in zip(texts, np.split(found, begins[1:]), strict=True):
                    part = np.unique(part)
                    sizes[text] = len(part)
                    first[text] = part.sum(dtype=np.uint64).view(np.int64)
                    second[text] = mix(part).sum(dtype=np.uint64).view(np.int64)
            values = [x.tobytes() if size else None for x, size in zip(signature, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(first), pa.array(second), pa.array(values, pa.binary())],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "signature"],
            )

    kind = "doc_id long, n_shingles long, set_sum long, set_mix long, signature binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(signed, kind)


def _children(node: np.ndarray, signature: np.ndarray, wide: bool) -> tuple[np.ndarray, np.ndarray]:
    """Child node and row index of every branch taken.

    The node chooses which signature tokens its documents branch by: always
    one, and at wide levels a second in one node of four, which keeps the
    expected number of nodes shared by a pair at similarity 0.8 from shrinking.
    """
    choice = mix(node)
    rows = np.arange(len(node))
    out_node, out_row = [], []
    for turn in range(2 if wide else 1):
        taken = rows if not turn else rows[(choice >> np.uint64(60)) % np.uint64(4) == 0]
        place = (choice[taken] >> np.uint64(8 * turn)) % np.uint64(TOKENS)
        token = signature[taken, place.astype(np.int64)].astype(np.uint64)
        out_node.append(mix(node[taken] + np.uint64(0x9E3779B97F4A7C15) * (token + np.uint64(1) + np.uint64(256 * turn))))
        out_row.append(taken)
    return np.concatenate(out_node), np.concatenate(out_row)


def _packed(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)


def _branched(levels: int, from_root: bool):
    """A mapInArrow function that moves documents ``levels`` further down every tree."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signature = _packed(batch.column("signature"))
            if from_root:
                rows = np.tile(np.arange(len(signature)), TREES)
                node = mix(np.repeat(np.arange(1, TREES + 1, dtype=np.uint64), len(signature)))
            else:
                rows = np.arange(len(signature))
                node = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
            for _ in range(levels):
                node, taken = _children(node, signature[rows], wide=True)
                rows = rows[taken]
            for part in range(0, len(rows), 50_000):
                some = pa.array(rows[part : part + 50_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[part : part + 50_000].view(np.int64)), batch.column("doc_id").take(some), batch.column("signature").take(some)],
                    names=["node", "doc_id", "signature"],
                )

    return branch


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (held and held[-1].column(0)[-1].as_py() != keys[0]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _agreeing(group: np.ndarray, rows: np.ndarray, signature: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within each run of ``group`` whose signatures agree enough."""
    n = len(group)
    run_end = np.searchsorted(group, group, side="right")
    partners = run_end - np.arange(n) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    begin = 0
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + 200_000, side="right")) - 1)
        left = np.repeat(np.arange(begin, end), partners[begin:end])
        right = left + 1 + np.arange(len(left)) - (total[left] - total[begin])
        same = (signature[rows[left], :16] == signature[rows[right], :16]).sum(1) >= 5
        left, right = left[same], right[same]
        same = (signature[rows[left]] == signature[rows[right]]).sum(1) >= LEAST_AGREEMENT
        yield left[same], right[same]
        begin = end


def merge_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index linked to each index."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        for side in (left, right):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _similar_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents with agreeing signatures among those that share a node.

    The members of dense nodes come as well, with their place in the order of
    centrality; rows of groups have no place.
    """
    for table in _runs(batches):
        ids = table.column("doc_id").to_numpy()
        signature = _packed(table.column("signature").combine_chunks())
        node, rows = table.column("node").to_numpy().view(np.uint64), np.arange(len(ids))
        for level in range(TASK_LEVELS + 1):
            order = np.argsort(node, kind="stable")
            node, rows = node[order], rows[order]
            size = np.searchsorted(node, node, side="right") - np.searchsorted(node, node, side="left")
            small = size <= SMALL_NODE
            yield from _grouped(node[small], rows[small], ids, signature)
            node, rows = node[~small], rows[~small]
            if not len(node):
                break
            if level < TASK_LEVELS:
                node, taken = _children(node, signature[rows], wide=level < 2)
                rows = rows[taken]
        else:
            begins = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            for name, members in zip(node[begins], np.split(rows, begins[1:]), strict=True):
                members = _by_centrality(members, ids, signature)
                cluster = np.full(len(members), name).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cluster), pa.array(ids[members]), pa.array(np.arange(len(members), dtype=np.int32))], names=["cluster", "doc_id", "place"]
                )
                yield from _grouped(*_dense_parts(members, ids, name), ids, signature)


def _by_centrality(members: np.ndarray, ids: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """Members in order of agreement with the most frequent token at every place of the signature.

    Copies with edits of their own agree less with it than the text they were made from.
    """
    own = signature[members]
    usual = np.array([np.bincount(column, minlength=256).argmax() for column in own.T], np.uint8)
    return members[np.lexsort([ids[members], -(own == usual).sum(1)])]


def _dense_parts(members: np.ndarray, ids: np.ndarray, name: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Split the members of a dense node, most central first, into parts that all hold the most central ones."""
    central, rest = members[:CENTRAL], members[CENTRAL:]
    rest = rest[np.argsort(mix(ids[rest].astype(np.uint64) ^ name), kind="stable")]
    parts = [np.concatenate([central, rest[i : i + DENSE_PART]]) for i in range(0, len(rest), DENSE_PART)]
    return np.repeat(np.arange(len(parts), dtype=np.uint64), [len(x) for x in parts]), np.concatenate(parts)


def _grouped(node: np.ndarray, rows: np.ndarray, ids: np.ndarray, signature: np.ndarray) -> Iterator[pa.RecordBatch]:
    pairs = list(_agreeing(node, rows, signature)) if len(node) > 1 else []
    left, right = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.empty(0, int),) * 2
    if not len(left):
        return
    label = merge_labels(len(rows), left, right)
    linked = np.unique(np.concatenate([left, right]))
    found = pd.DataFrame({"group": label[linked], "doc_id": ids[rows[linked]]}).drop_duplicates()
    found["key"] = mix(found.doc_id.to_numpy().astype(np.uint64))
    key = found.groupby("group")["key"].transform("sum").to_numpy().astype(np.uint64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(found.doc_id.to_numpy()), pa.nulls(len(found), pa.int32())], names=["cluster", "doc_id", "place"]
    )


def candidate_groups(signatures: DataFrame) -> DataFrame:
    """Groups (cluster, doc_id) of documents that look similar in some tree.

    ``signatures`` has one row per distinct set. Groups hold at most
    DENSE_PART + CENTRAL documents; equal groups of different trees are one.
    Rows with a ``place`` are no group but the members of a dense node, 0 being
    the most central; where a node was too large for one task, each of its
    parts has an order, and the whole node comes again with place -1.
    """
    kind = "node long, doc_id long, signature binary"
    nodes = signatures.mapInArrow(_branched(2, from_root=True), kind)
    ready, whole = [], None
    for _ in range(6):
        crowded = nodes.groupBy("node").count().where(F.col("count") > TASK_NODE)
        if crowded.isEmpty():
            break
        ready.append(nodes.join(crowded, "node", "left_anti"))
        nodes = nodes.join(crowded, "node", "left_semi").mapInArrow(_branched(2, from_root=False), kind).checkpoint()
    else:
        whole = nodes.select(F.col("node").alias("cluster"), "doc_id", F.lit(-1).alias("place"))
        parts = F.ceil(F.col("count") / TASK_NODE)
        nodes = nodes.join(nodes.groupBy("node").count(), "node").select(
            F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), parts)).alias("node"), "doc_id", "signature"
        )
    for part in ready:
        nodes = nodes.union(part)
    found = nodes.repartition("node").sortWithinPartitions("node").mapInArrow(_similar_groups, "cluster long, doc_id long, place int")
    return (found if whole is None else found.union(whole)).distinct()


def _with_components(ids: DataFrame, components: DataFrame) -> DataFrame:
    """``ids`` with the component of every doc_id, which is itself where nothing is linked."""
    found = ids.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.withColumn("component", F.coalesce("component", "doc_id"))


def _around_centres(centres: DataFrame, signatures: DataFrame, components: DataFrame) -> DataFrame:
    """Groups of a central document and up to about BLOCK documents like it that are not linked to it yet."""
    bands = F.posexplode(F.array(*[F.substring("signature", 1 + i, BAND) for i in range(0, TOKENS, BAND)])).alias("band", "tokens")
    known = _with_components(signatures, components)
    centre = known.join(centres, "doc_id", "left_semi").select(F.col("doc_id").alias("centre"), F.col("component").alias("own"), bands)
    near = known.select("doc_id", "component", bands).join(F.broadcast(centre), ["band", "tokens"]).where("component <> own").select("centre", "doc_id").distinct()
    near = near.checkpoint()
    parts = near.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = near.join(parts, "centre").select("centre", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "doc_id")
    each = parts.select("centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("centre").alias("doc_id"))
    return dealt.union(each).select(F.xxhash64("centre", "part").alias("cluster"), "doc_id")


def _still_apart(dense: DataFrame, signatures: DataFrame, components: DataFrame) -> DataFrame:
    """Groups of similar documents among all pairs that share a dense node but no component.

    Members outside the largest component of their node are compared with all
    members, block by block.
    """
    members = _with_components(dense.select("cluster", "doc_id").distinct(), components)
    sizes = members.groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.sum("count").alias("n"), F.max("count").alias("linked"))
    largest = largest.where("linked < n").select(
        "cluster", "main", F.ceil(F.col("n") / BLOCK).alias("all_blocks"), F.ceil((F.col("n") - F.col("linked")) / BLOCK).alias("apart_blocks")
    )
    members = members.join(largest, "cluster").join(signatures, "doc_id")
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    own = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    apart = members.where("component <> main").select("cluster", own("apart_blocks").alias("i"), every("all_blocks").alias("j"), "doc_id", "signature")
    others = members.select("cluster", every("apart_blocks").alias("i"), own("all_blocks").alias("j"), "doc_id", "signature")
    blocks = apart.union(others).select(F.xxhash64("cluster", "i", "j").alias("node"), "doc_id", "signature").distinct()
    return blocks.repartition("node").sortWithinPartitions("node").mapInArrow(_similar_in_blocks, "cluster long, doc_id long, place int").drop("place").distinct()


def _similar_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents with agreeing signatures in every node, whatever its size."""
    for table in _runs(batches):
        ids = table.column("doc_id").to_numpy()
        yield from _grouped(table.column("node").to_numpy(), np.arange(len(ids)), ids, _packed(table.column("signature").combine_chunks()))


def dense_links(dense: DataFrame, links: DataFrame, signatures: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``links`` and those that comparing dense nodes in parts has missed.

    The most central documents of all dense nodes are compared with every
    document like them, then the next ones, until that joins nothing more.
    Then all pairs of a node that are not in one component are compared.
    """
    if dense.isEmpty():
        return links
    links = links.checkpoint()
    components = connected_components(links)
    joined = components.count()
    for place in range(CENTRAL):
        around = _around_centres(dense.where(F.col("place") == place).select("doc_id"), signatures, components)
        links = links.union(confirmed_links(around, docs, shingle_words, percent)).checkpoint()
        components = connected_components(links)
        before, joined = joined, components.count()
        if joined == before:
            break
    return links.union(confirmed_links(_still_apart(dense, signatures, components), docs, shingle_words, percent))


def confirmed_links(groups: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) within each group, confirmed on the full shingle sets.

    Two documents are linked if 100 * intersection >= percent * union. Every
    connected part of a group is returned as links to its smallest id.
    """

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        sets = []
        for _, data, offsets in text_blocks(pa.array(group["text"], pa.string())):
            found, owner = shingles(data, offsets, shingle_words)
            sets += [np.unique(found[np.searchsorted(owner, i) : np.searchsorted(owner, i + 1)]) for i in range(len(offsets) - 1)]
        size = np.array([len(x) for x in sets], dtype=np.int64)
        common = shared_counts(sets)
        union = size[:, None] + size[None, :] - common
        left, right = np.nonzero(np.triu((100 * common >= percent * union) & (union > 0), 1))
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order, kind="stable")
        label = merge_labels(len(ids), place[left], place[right])
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[order][moved], "b": ids[order][label[moved]]})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = groups.checkpoint()
    wanted = groups.select("doc_id").distinct()
    if wanted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        # Texts that are in no group stay where they are.
        texts = texts.join(F.broadcast(wanted), "doc_id", "left_semi")
    return groups.join(texts, "doc_id").groupBy("cluster").applyInPandas(linked, "a long, b long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted, distinct arrays."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 4096
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        part = slice(*np.searchsorted(value, [low, low + width]))
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[owner[part], value[part] - low] = 1
        common += (present @ present.T).astype(np.int64)
    return common


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every document.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether it is that document). Texts without words
    are linked with nothing. A null doc_id is kept and linked with nothing.
    """
    signatures = shingle_signatures(docs, shingle_words).checkpoint()
    known = signatures.where("n_shingles > 0 and doc_id is not null")
    distinct_sets = known.groupBy("set_sum", "set_mix").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    distinct_sets = distinct_sets.checkpoint()
    sets = distinct_sets.select(F.col("first_id").alias("doc_id"), "signature")
    found = candidate_groups(sets).checkpoint()
    links = confirmed_links(found.where("place is null").drop("place"), docs, shingle_words, percent)
    links = dense_links(found.where("place is not null"), links, sets, docs, shingle_words, percent)
    components = connected_components(links)
    labels = distinct_sets.join(components, F.col("first_id") == F.col("node"), "left").select(
        "set_sum", "set_mix", F.coalesce("component", "first_id").alias("set_component")
    )
    labelled = known.select("doc_id", "n_shingles", "set_sum", "set_mix").join(labels, ["set_sum", "set_mix"])
    rest = signatures.where("n_shingles = 0 or doc_id is null")
    return (
        labelled.select("doc_id", "n_shingles", F.col("set_component").alias("component_id"))
        .union(rest.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without the near-duplicates of an earlier one; columns stay as they are."""
    dropped = near_duplicate_components(docs, shingle_words, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
