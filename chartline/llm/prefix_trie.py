"""The tree of turns that conversations share from their start, and what sharing them saves.

A node stands for one sequence of first turns. Conversations are cut into blocks of turns and
dealt over shards. A shard lists the digests of its sequences, gives each a slot of flat arrays
by a minimal perfect hash, and adds up along an array of parent slots, deepest nodes first.

Shards share nodes, and what they add up must count once. So they first count members, which
simply add. Then each node is credited to its smallest member alone, and a second pass adds the
credits up the tree: this member goes through all nodes above, so their sums over all shards are whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartline.llm.flat import mix
from chartline.llm.tables import saved
from chartline.operators.ordering import number_rows
from chartline.session import new_run_dir

#: Turns of a conversation that stay together, and turns that a shard takes at once.
BLOCK_TURNS = 4096
SHARD_TURNS = 1 << 19

_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)
_ROWS = 1 << 14
_NODE = ["low", "high"]


class SlotTable:
    """A minimal perfect hash: n distinct keys, pairs of 64-bit numbers, have the slots 0 to n - 1.

    Keys are thrown into a row of places. Those alone in their place stay, the others are thrown
    into a new row. The slots are the taken places in order. Each holds its key, by which a key
    that is not in the table is told.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.zeros_like(keys)
        self.rows: list[np.ndarray] = []
        taken = 0
        while len(keys):
            size = 2 * len(keys)
            place = self._places(keys, len(self.rows), size)
            alone = np.bincount(place, minlength=size) == 1
            self.rows.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            stay = alone[place]
            self.keys[self.rows[-1][place[stay]]] = keys[stay]
            taken += np.count_nonzero(stay)
            keys = keys[~stay]

    @staticmethod
    def _places(keys: np.ndarray, row: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + _STEP * np.uint64(row))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for those not in the table."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, row in enumerate(self.rows):
            slot = row[self._places(keys[left], number, len(row))]
            found[left] = slot
            left = left[slot < 0]
        known = np.flatnonzero(found >= 0)
        found[known[(self.keys[found[known]] != keys[known]).any(1)]] = -1
        return found


class Shard:
    """Blocks of conversations, with a slot for each sequence of turns that they start with."""

    def __init__(self, blocks: pa.Table) -> None:
        turns = blocks["turns"].combine_chunks()
        sizes = pc.list_value_length(turns).to_numpy(zero_copy_only=False)
        turns = turns.flatten()
        self.depth, self.chars = (turns.field(name).to_numpy() for name in ("depth", "chars"))
        self.conv_id = np.repeat(blocks["conv_id"].to_numpy(), sizes)
        self.last = np.cumsum(sizes) - 1
        self.first = self.last - sizes + 1
        before = np.stack([blocks[f"{name}_before"].to_numpy() for name in _NODE], 1).view(np.uint64)
        own = np.stack([turns.field(name).to_numpy() for name in _NODE], 1).view(np.uint64)
        running = np.bitwise_xor.accumulate(own, axis=0)
        self.digest = running ^ np.repeat(running[self.first] ^ own[self.first] ^ before, sizes, axis=0)
        table = SlotTable(np.unique(self.digest, axis=0))
        self.nodes, self.slot = table.keys, table.slots(self.digest)
        inner = np.ones(len(self.slot), bool)
        inner[self.first] = False
        inner = np.flatnonzero(inner)
        self.parent = np.full(len(self.nodes), -1)
        self.parent[self.slot[inner]] = self.slot[inner - 1]
        self.above = np.zeros_like(self.nodes)
        self.above[self.slot[inner]] = self.digest[inner - 1]
        self.above[self.slot[self.first]] = before

    def scattered(self, values: np.ndarray) -> np.ndarray:
        """The values of all turns in one flat array."""
        by_slot = np.empty(len(self.nodes), values.dtype)
        by_slot[self.slot] = values
        return by_slot

    def summed_up(self, values: np.ndarray) -> np.ndarray:
        """The values of each slot and of all below it, within its block."""
        depth, total = self.scattered(self.depth), values.copy()
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            level = level[self.parent[level] >= 0]
            np.add.at(total, self.parent[level], total[level])
        return total


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("turns").flatten())
        if size >= SHARD_TURNS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _batch(nodes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    halves = dict(zip(_NODE, nodes.view(np.int64).T.copy(), strict=True))
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in (halves | columns).items()})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard with their members."""
    for table in _shards(batches):
        shard = Shard(table)
        smallest = np.full(len(shard.nodes), np.iinfo(np.int64).max)
        np.minimum.at(smallest, shard.slot, shard.conv_id)
        above = shard.above.view(np.int64)
        yield _batch(
            shard.nodes,
            low_above=above[:, 0].copy(),
            high_above=above[:, 1].copy(),
            depth=shard.scattered(shard.depth),
            chars=shard.scattered(shard.chars),
            n_convs=np.bincount(shard.slot, minlength=len(shard.nodes)),
            conv_id=smallest,
        )


def _credited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The credits below each node, as far as a shard holds them."""
    for table in _shards(batches):
        shard, sums = Shard(table), {}
        credits = table["credits"].combine_chunks()
        sizes = pc.fill_null(pc.list_value_length(credits), 0).to_numpy(zero_copy_only=False)
        credits = credits.flatten()
        place = credits.field("depth").to_numpy() + np.repeat(shard.first - shard.depth[shard.first], sizes)
        for name in ("n_leaves", "saved_tokens"):
            values = np.zeros(len(shard.nodes), np.int64)
            np.add.at(values, shard.slot[place], credits.field(name).to_numpy())
            np.add.at(values, shard.slot[shard.last], table[f"{name}_after"].to_numpy())
            sums[name] = shard.summed_up(values)
        yield _batch(shard.nodes, **sums)


def _by_node(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[:2])


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*part, strict=True), strict=True)))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of a node's rows that follow each other, joined in texts of bounded length."""

    def texts() -> Iterator[tuple]:
        for node, rows in _by_node(batches):
            while part := [row[2] for row in islice(rows, _ROWS)]:
                yield *node, part[0], ",".join(map(str, part))

    return _batches(texts(), [*_NODE, "conv_id", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's texts, joined by commas."""

    def digests() -> Iterator[tuple]:
        for node, rows in _by_node(batches):
            digest, comma = hashlib.sha256(), ""
            for *_, ids in rows:
                digest.update((comma + ids).encode())
                comma = ","
            yield *node, digest.hexdigest()

    return _batches(digests(), [*_NODE, "ends_sha256"])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` with turns numbered from 1 in each conversation.

    Turns go by ``turn`` (null first), then role and text; null roles and texts are empty. Rows
    without ``conv_id`` are left out. No conversation has to fit into one task.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    spark = turns.sparkSession
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = number_rows(spark, rows, order, "row_no", new_run_dir(spark, "turns"), range_keys=2)
    first = rows.groupBy("conv_id").agg(F.min("row_no").alias("first"))
    return rows.join(first, "conv_id").select("conv_id", (F.col("row_no") - F.col("first") + 1).alias("turn"), "role", "text")


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Up to ``BLOCK_TURNS`` turns in a row, with what the digests of their sequences start from.

    A sequence's digest is the bitwise sum of its turns' hashes, each taken with its number.
    """
    none = F.lit(0).cast("long")
    start = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    start = start.select("conv_id", *(none.alias(name) for name in ("depth", "low", "high", "chars")))
    rows = numbered_turns(turns).select(
        "conv_id",
        F.col("turn").alias("depth"),
        F.xxhash64("turn", "role", "text").alias("low"),
        F.xxhash64("text", "role", "turn").alias("high"),
        F.length("text").cast("long").alias("chars"),
    )
    blocks = (
        start.unionByName(rows)
        .groupBy("conv_id", F.expr(f"depth div {BLOCK_TURNS}").alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", "low", "high", "chars"))).alias("turns"),
            *(F.bit_xor(name).alias(name) for name in _NODE),
        )
    )
    blocks = saved(blocks, "trie-blocks")
    in_order = Window.partitionBy("conv_id").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select(
        "conv_id",
        "block",
        F.lead("block").over(in_order).isNull().alias("last"),
        *(F.coalesce(F.bit_xor(name).over(before), none).alias(f"{name}_before") for name in _NODE),
    )
    return blocks.join(sums, ["conv_id", "block"])


def _end_digests(blocks: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids. The ids are sorted and joined by
    many tasks, so that one task reads few long texts of a node where very many end."""
    ends = blocks.where("last").select(*(F.col(name).bitwiseXOR(F.col(f"{name}_before")).alias(name) for name in _NODE), "conv_id")
    order = [*_NODE, "conv_id"]
    texts = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_joined, "low bigint, high bigint, conv_id bigint, ids string")
    return texts.repartition(*_NODE).sortWithinPartitions(*order).mapInArrow(_hashed, "low bigint, high bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``(conv_id, turn, role, text)`` and is read as by ``numbered_turns``;
    ``conversations`` lists each ``conv_id``, also those without turns. Other columns are ignored;
    repeated rows are turns of their own. Without conversations there is no row.

    ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``:
    a node goes by its depth and the smallest conversation that starts with it. ``n_convs`` do,
    ``saved_tokens`` characters need not be read again below it and in its last turn, and
    ``ends_sha256`` is the digest of the ids, in order, of the conversations that end there.
    """
    blocks = saved(_blocks(turns, conversations), "trie-blocks-in-order")
    counted = blocks.mapInArrow(
        _counted, "low bigint, high bigint, low_above bigint, high_above bigint, depth bigint, chars bigint, n_convs bigint, conv_id bigint"
    )
    nodes = counted.groupBy(*_NODE).agg(
        *(F.max(name).alias(name) for name in ("low_above", "high_above", "depth", "chars")),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
    )
    nodes = saved(nodes, "trie-nodes")
    below = nodes.where("depth > 0").groupBy(F.col("low_above").alias("low"), F.col("high_above").alias("high"))
    nodes = nodes.join(below.agg(F.count("*").alias("n_children")), _NODE, "left").fillna(0, ["n_children"])

    credits = nodes.select(
        "conv_id",
        F.expr(f"depth div {BLOCK_TURNS}").alias("block"),
        "depth",
        F.expr("cast(n_children = 0 as bigint)").alias("n_leaves"),
        F.expr("(n_convs - 1) * chars").alias("saved_tokens"),
    )
    sums = ["n_leaves", "saved_tokens"]
    credits = credits.groupBy("conv_id", "block").agg(
        F.collect_list(F.struct("depth", *sums)).alias("credits"), *(F.sum(name).alias(name) for name in sums)
    )
    credits = saved(credits, "trie-credits")
    after = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    key = ["conv_id", "block"]
    later = blocks.select(*key).join(credits.drop("credits"), key, "left")
    later = later.select(*key, *(F.coalesce(F.sum(name).over(after), F.lit(0)).cast("long").alias(f"{name}_after") for name in sums))
    credited = blocks.join(credits.select(*key, "credits"), key, "left").join(later, key)
    below = credited.mapInArrow(_credited, "low bigint, high bigint, n_leaves bigint, saved_tokens bigint")
    below = below.groupBy(*_NODE).agg(*(F.sum(name).alias(name) for name in sums))

    parents = nodes.select(F.col("low").alias("low_above"), F.col("high").alias("high_above"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return (
        nodes.join(below, _NODE)
        .join(_end_digests(blocks), _NODE, "left")
        .join(parents, ["low_above", "high_above"], "left")
        .select("conv_id", "depth", parent, "n_convs", "n_children", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
