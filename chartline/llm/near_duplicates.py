"""Near-duplicate join: texts whose word-shingle sets have a Jaccard similarity over a threshold.

Candidates come from MinHash bands. Every band hashes a signature of its own, whose length is
the longest at which two texts at the threshold share one in some band with at least the target
recall. Texts connected through bands form a cluster, and all
pairs inside a cluster are then verified by their exact shingle sets, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.components import components
from chartline.llm.flat import binaries, groups, mix, pieces, shingles, unique_by_text
from chartline.llm.tables import saved
from chartline.sources.tables import read_table

TREES, DEPTH = 24, 10
BLOCK_TEXTS = 512
_COLUMNS = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest signature prefix that finds two texts of this similarity with this recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def trie_nodes(values: np.ndarray, starts: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """For every non-empty text and tree, the hash of its signature prefix."""
    seeds = np.random.default_rng(11).integers(1, 1 << 63, (2, trees, length), dtype=np.uint64)
    nodes = np.zeros((trees, len(starts)), np.uint64)
    for tree in range(trees):
        for level in range(length):
            hashed = values * (seeds[0, tree, level] | np.uint64(1)) + seeds[1, tree, level]
            hashed ^= hashed >> np.uint64(32)
            nodes[tree] = mix(nodes[tree] ^ np.minimum.reduceat(hashed * np.uint64(0x9E3779B97F4A7C15), starts)) + np.uint64(tree)
    return nodes.T


def set_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per non-empty text, equal for equal shingle sets."""
    return mix(np.add.reduceat(mix(values), starts)).view(np.int64)


def _sketch(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values, starts = unique_by_text(*shingles(batch.column("text")))
            full = np.flatnonzero(np.diff(starts))
            keys, nodes = np.zeros(batch.num_rows, np.int64), np.zeros((len(full), TREES), np.uint64)
            if len(full):
                keys[full] = set_keys(values, starts[full])
                nodes = trie_nodes(values, starts[full], length)
            offsets = np.r_[0, np.cumsum(np.diff(starts) > 0)] * TREES
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(nodes.ravel().view(np.int64)))
            keys = pa.array(keys, mask=np.diff(starts) == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), keys, lists], ["doc_id", "set_key", "nodes"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each candidate text; a row of another text under the same id goes."""
    for batch in pieces(batches, "text"):
        values, starts = unique_by_text(*shingles(batch.column("text")))
        full = np.flatnonzero(np.diff(starts))
        keys = np.zeros(batch.num_rows, np.int64)
        if len(full):
            keys[full] = set_keys(values, starts[full])
        same = pa.array((np.diff(starts) > 0) & (keys == batch.column("set_key").to_numpy()))
        rest = batch.select(["set_key", "cluster", "blocks"])
        yield pa.RecordBatch.from_arrays([*rest.columns, binaries(values, starts)], [*rest.schema.names, "shingles"]).filter(same)


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each two of these shingle sets reach the similarity: a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        held = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - low)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    close = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(close, False)
    return close


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["cluster", "low", "high"]):
            keys, first = np.unique(group.column("set_key").to_numpy(), return_index=True)
            if len(keys) < 2:
                continue
            held = group.take(pa.array(first))
            close = similar([np.frombuffer(x.as_py(), np.uint64) for x in held.column("shingles")], threshold)
            block = held.column("block").to_numpy()
            if group.column("low")[0] != group.column("high")[0]:
                close &= block[:, None] != block[None, :]
            root, before = np.arange(len(keys)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(close, root, len(keys)).min(1))
                root = root[root]
            names = ["set_key", "root", "links"]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[root]), pa.array(close.sum(1))], names)

    return run


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The near-duplicate class of every document: ``(doc_id, class_id, n_links, n_copies)``.

    Two texts are linked when their sets of five-word shingles (lower-cased words) have a
    Jaccard similarity of ``threshold`` or more; linked texts are in one class, named by its
    smallest doc_id. ``n_links`` counts the other distinct shingle sets linked to the
    document's own; ``n_copies`` counts the documents with exactly its set, itself included.

    Documents with equal sets are handled once, so copies cost nothing. Null, empty and blank
    texts are each a class of their own without links. Repeated rows count as copies. A row
    without doc_id takes part; a class of such rows alone has no class_id.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    length = prefix_length(threshold, recall)
    rows = saved(docs.mapInArrow(_sketch(length), f"doc_id {kind}, set_key bigint, nodes array<bigint>"), "near-duplicates")
    sets = rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.any_value("nodes").alias("nodes")
    )
    sets = saved(sets, "near-duplicates")
    under = sets.select("set_key", F.explode("nodes").alias("node"))
    heads = under.groupBy("node").agg(F.min("set_key").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = components(under.join(heads, "node").where("set_key != head").select("set_key", "head").distinct())

    members = clusters.select(F.col("node").alias("set_key"), F.col("root").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("set_key"), "cluster").distinct())
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    wanted = members.join(blocks, "cluster").join(sets.select("set_key", "first_id"), "set_key")
    texts = docs.join(wanted, docs.doc_id.eqNullSafe(wanted.first_id)).select("set_key", "cluster", "blocks", "text")
    own = F.pmod(F.xxhash64("set_key"), "blocks")
    held = texts.mapInArrow(_sets, "set_key bigint, cluster bigint, blocks bigint, shingles binary").withColumn("block", own)
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = held.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    units = held.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    links = saved(units.mapInArrow(_verify(threshold), "set_key bigint, root bigint, links bigint"), "near-duplicates")

    classes = components(links.where("set_key != root").select("set_key", "root"))
    counts = links.groupBy("set_key").agg(F.sum("links").alias("n_links"))
    named = sets.select("set_key", "first_id", "n_copies").join(counts, "set_key", "left")
    named = named.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("root", F.coalesce("root", "set_key"))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = named.join(firsts, "root").select("set_key", "class_id", "n_links", "n_copies")
    lone = F.col("set_key").isNull()
    return rows.select("doc_id", "set_key").join(named, "set_key", "left").select(
        "doc_id",
        F.when(lone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class, links and copies of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
