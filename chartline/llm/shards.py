"""Sharding by extendible hashing: every shard fits its byte limit, whatever the sizes.

A shard is a bucket of hash prefixes. The directory starts as one bucket; only buckets over
the limit split, each on one more bit of the hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.tables import saved
from chartline.sources.tables import read_table

SHARD_BYTES = 64 << 20
#: Bits looked at beyond those that even sizes would need; further bits follow where needed.
SPARE_BITS = 4
MOST_BITS = 60


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _split(sizes: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """The nodes of the directory between two depths: ``(depth, prefix, bytes, single, full)``."""
    totals = [F.sum("bytes").alias("bytes"), F.min("first").alias("first"), F.max("last").alias("last")]
    leaves = sizes.groupBy(_prefix(high).alias("leaf")).agg(
        F.sum("n_bytes").alias("bytes"), F.min("hash").alias("first"), F.max("hash").alias("last")
    )
    nodes = leaves.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
    prefix = F.expr(f"shiftright(leaf, {high} - depth)").alias("prefix")
    single = F.col("first") == F.col("last")
    nodes = nodes.groupBy("depth", prefix).agg(*totals).withColumn("single", single)
    return nodes.withColumn("full", (F.col("bytes") > max_bytes) & ~single).drop("first", "last")


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The shard of every document: ``(doc_id, n_bytes, shard, shard_bytes)``.

    ``shard`` is the bucket's hash prefix in binary digits after a ``b``, and a part number
    behind a dot where rows repeated as a whole outgrow a shard. ``shard_bytes`` is the UTF-8
    text in all of the bucket, at most ``max_bytes`` unless one document alone is larger, or
    the bucket was cut into parts. The assignment depends on the rows only, not on their order.

    Null texts count no bytes. Rows without an id and rows sharing one are placed by their text.
    """
    hashed = F.xxhash64(F.col(doc_id), F.col(text)).alias("hash")
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), hashed)
    sizes = saved(sizes, "shards")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, min(MOST_BITS, (total // max_bytes).bit_length() + SPARE_BITS)
    rest, found = sizes, []
    while True:
        nodes = saved(_split(rest, low, high, max_bytes), "shards")
        full = nodes.where("full")
        halves = full.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        fitting = nodes.where("not full").join(halves, ["depth", "prefix"])
        if not low:
            fitting = fitting.unionByName(nodes.where("depth = 0 and not full"))
        span = F.expr(f"shiftleft(1L, {high} - depth)")
        entry = F.explode(F.sequence(F.col("prefix") * span, (F.col("prefix") + 1) * span - 1))
        directory = fitting.select("*", entry.alias("entry"))
        inside = rest.withColumn("entry", _prefix(high))
        found.append(inside.join(directory, "entry").drop("entry", "full"))
        open_ends = full.where(F.col("depth") == high).select(F.col("prefix").alias("entry"))
        if open_ends.isEmpty():
            break
        rest = inside.join(open_ends, "entry", "left_semi").drop("entry")
        if high == MOST_BITS:
            # What the directory can't part any more is parted by whole hashes.
            whole = rest.groupBy("hash").agg(F.sum("n_bytes").alias("bytes"))
            whole = whole.select("hash", "bytes", F.lit(64).alias("depth"), F.col("hash").alias("prefix"), F.lit(True).alias("single"))
            found.append(rest.join(whole, "hash"))
            break
        low, high = high, min(MOST_BITS, high + 2 * SPARE_BITS)
    placed = reduce(DataFrame.unionByName, found)
    name = F.concat(F.lit("b"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise(""))
    placed = placed.withColumn("shard", name)
    columns = ["doc_id", "n_bytes", "shard", F.col("bytes").alias("shard_bytes")]
    repeated = F.col("single") & (F.col("bytes") > max_bytes) & (F.col("bytes") > F.col("n_bytes"))
    copies = placed.where(repeated).groupBy("doc_id", "n_bytes", "shard", "bytes").count()
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)))
    part = F.floor(F.col("copy") / F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("n_bytes"))))
    copies = copies.withColumn("shard", F.concat_ws(".", "shard", part.cast("string")))
    return placed.where(~repeated).select(columns).unionByName(copies.select(columns))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, in shards of at most 64 MiB of text."""
    return assign_shards(read_table(spark, folder, "documents"))
