"""Benchmark decontamination: find test items inside documents of any length.

A test item is short and a document may be long, so comparing their MinHash signatures says
nothing about containment. Instead only the items are sketched: an item's sketch holds its
smallest shingle hashes, and a document is a candidate when it holds any of them. Items are
partitioned by size, and each partition's sketch is long enough that an item contained to
the wanted share cannot miss. Candidates are then verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chartline.llm.flat import SHINGLE_WORDS, pieces, shingles, unique_by_text, word_hashes
from chartline.sources.tables import read_table

BLOCK_BYTES = 64 << 20
_FILTER_BITS = 22


class ItemBlock:
    """A bounded block of test items: their shingles and the sketch that finds them."""

    def __init__(self, ids: list, texts: list[str | None], containment: float, words: int = SHINGLE_WORDS) -> None:
        values, starts = unique_by_text(*shingles(pa.array(texts, pa.string()), words))
        self.words = words
        self.ids, self.size = ids, np.diff(starts)
        owner = np.repeat(np.arange(len(ids)), self.size)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        partition = np.frexp(self.size)[1]
        largest = np.zeros(64, np.int64)
        np.maximum.at(largest, partition, self.size)
        sketch = np.floor((1 - containment) * largest[partition] + 1e-9).astype(np.int64) + 1
        rank = np.arange(len(values)) - np.repeat(starts[:-1], self.size)
        self.probes = np.unique(values[rank < sketch[owner]])
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.probes >> np.uint64(64 - _FILTER_BITS)] = True
        self.containment = containment

    def matches(self, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text index, item index and shared shingles of every contained item."""
        none = np.zeros(0, np.int64)
        near = np.flatnonzero(self.seen[values >> np.uint64(64 - _FILTER_BITS)])
        near = near[np.isin(values[near], self.probes)]
        found = []
        for doc in np.unique(np.searchsorted(starts, near, side="right") - 1):
            own = np.unique(values[starts[doc] : starts[doc + 1]])
            low, high = np.searchsorted(self.values, own), np.searchsorted(self.values, own, side="right")
            counts = high - low
            at = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            items, shared = np.unique(self.owner[at], return_counts=True)
            enough = shared >= self.containment * self.size[items] - 1e-9
            found.append((np.full(enough.sum(), doc), items[enough], shared[enough]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (none, none, none)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Pairs of a document and a test item of whose distinct shingles it holds at least
    ``containment``: ``(doc_id, item_id, item_words, item_shingles, shared, containment)``.

    Shingles take five lower-cased words, or all of an item with fewer. ``item_words`` tells such items, as
    a few words also stand in documents that have nothing to do with the item. Items are handled in blocks of bounded size, each
    sent to every task once, so documents are never shuffled; more items mean more blocks.
    Null and empty texts match nothing. Repeated documents and items each give their own row.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    cut = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    id_type, item_type = docs.schema[doc_id].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, item_words bigint, item_shingles bigint, shared bigint, containment double"
    kind = to_arrow_type(items.schema["item_id"].dataType)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = None
    for k in range(blocks):
        rows = cut.where(F.col("block") == k).select("item_id", "text").collect()
        block = spark.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))
        part = source.mapInArrow(_search(block, containment, kind), schema)
        found = part if found is None else found.unionAll(part)
    return found


def _search(block, containment: float, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = block.value
        lengths = np.diff(word_hashes(pa.array(texts, pa.string()))[1])
        by_words = []
        for words in np.unique(np.minimum(lengths[lengths > 0], SHINGLE_WORDS)).tolist():
            own = np.flatnonzero(np.minimum(lengths, SHINGLE_WORDS) == words)
            by_words.append((own, ItemBlock([ids[i] for i in own], [texts[i] for i in own], containment, words)))
        names = ["doc_id", "item_id", "item_words", "item_shingles", "shared", "containment"]
        for batch in pieces(batches, "text"):
            for own, held in by_words:
                docs, items, shared = held.matches(*shingles(batch.column("text"), held.words))
                if len(docs):
                    size = held.size[items]
                    found = pa.array([held.ids[i] for i in items], kind)
                    counts = [pa.array(x) for x in (lengths[own[items]], size, shared, shared / size)]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(docs)), found, *counts], names)

    return run


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document, with the share of its shingles found there."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
