"""Removal of long repeated substrings across a corpus.

Every byte is removed that lies in a string of ``length`` bytes which also starts earlier.
Sorting all suffixes of a corpus would shuffle many times its size, so the sort is kept for
the places that need it:

1. Each window of ``length`` bytes is assigned to the smallest hash among its 32-byte grams.
   Equal windows choose equal grams, so only windows under one gram can be equal. Consecutive
   windows with the same gram form a segment.
2. Segments with the same content are copies: all but the earliest are repeated as a whole.
3. Different segments under one gram may still share windows. Their suffixes are sorted by
   the difference-cover algorithm, and neighbours are compared over ``length`` bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartline.llm.flat import _BYTE_CODES, flat_bytes, groups, mix, pieces
from chartline.llm.suffixes import MOST_SYMBOLS, prefix_classes
from chartline.llm.tables import saved
from chartline.sources.tables import read_table

GRAM = 32
#: A segment has under two windows' length, so one suffix array holds so many.
GROUP_SEGMENTS = MOST_SYMBOLS // 200
_CHUNK = 1 << 20
_HELD = 1 << 20
_NO_ID = -(1 << 63)
_BASE = 0xD6E8FEB86659FD93


def _longer(hashes: np.ndarray, size: int, more: int) -> np.ndarray:
    """Hashes of strings ``more`` bytes longer, from those of ``size`` bytes (more <= size)."""
    return hashes[: len(hashes) - more] * np.uint64(pow(_BASE, size, 1 << 64)) + hashes[more:]


def _hashes(data: np.ndarray, sizes: tuple[int, int]) -> list[np.ndarray]:
    """Hashes of the strings of each of these sizes (ascending) at every position."""
    hashes, size, out = _BYTE_CODES[data], 1, []
    for goal in sizes:
        while size < goal:
            more = min(size, goal - size)
            hashes, size = _longer(hashes, size, more), size + more
        out.append(mix(hashes))
    return out


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, where its first smallest value is."""
    at, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        more = min(size, width - size)
        left, right = slice(0, len(values) - more), slice(more, None)
        later = values[right] < values[left]
        values, at = np.where(later, values[right], values[left]), np.where(later, at[right], at[left])
        size += more
    return at


def segments(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The segments of all texts: text, first window, windows, gram hash and content hash."""
    for low in range(0, max(len(data) - length + 1, 0), _CHUNK):
        part = data[low : low + _CHUNK + length - 1]
        grams, windows = _hashes(part, (GRAM, length))
        gram = _leftmost_least(grams, length - GRAM + 1)
        ends = np.searchsorted(starts, np.arange(low, low + len(windows)), side="right")
        inside = starts[ends] >= np.arange(low + length, low + length + len(windows))
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (ends[1:] != ends[:-1]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        if not len(first):
            continue
        stops = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside)
        text = ends[first] - 1
        content = mix(windows[first] + np.uint64(3) * windows[stops]) + (gram[first] - first).astype(np.uint64)
        yield text, low + first - starts[text], stops - first + 1, grams[gram[first]], content


_SEGMENT = "at bigint, place bigint, windows int, gram bigint, content bigint, copied boolean"


def _segment_rows(length: int):
    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        """Rows of many texts; those repeating an earlier one among them are marked at once."""
        at, place, windows, gram, content = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((place, at, content))
        at, place, windows, gram, content = (x[order] for x in (at, place, windows, gram, content))
        new = np.ones(len(at), bool)
        new[1:] = (content[1:] != content[:-1]) | (gram[1:] != gram[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        copied = (at != at[first]) | (place != place[first])
        gram = np.where(copied, mix(content + mix(place.view(np.uint64) + at.view(np.uint64))), gram)
        columns = (at, place, windows.astype(np.int32), gram.view(np.int64), content.view(np.int64), copied)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["at", "place", "windows", "gram", "content", "copied"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in pieces(batches, "text"):
            data, starts = flat_bytes(batch.column("text"))
            ids = batch.column("at").to_numpy()
            sums = np.array([zlib.crc32(data[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], np.int64) >> 1
            for text, first, windows, gram, content in segments(data, starts, length):
                held.append([ids[text], (sums[text] << 32) | first, windows, gram, content])
                rows += len(first)
            if rows > _HELD:
                yield flush(held)
                held, rows = [], 0
        if held:
            yield flush(held)

    return run


_REPEAT = "at bigint, place bigint, windows int, window bigint"


def _shared_windows(length: int):
    """Windows that repeat an earlier one of the same group, found in the group's suffix array.

    Where a group is split, the first of each class also leaves with its hash, to be compared
    with the other parts' firsts.
    """

    def search(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        at, place = table.column("at").to_numpy(), table.column("place").to_numpy()
        order = np.lexsort((place, at))
        order = order[np.r_[True, (np.diff(at[order]) != 0) | (np.diff(place[order]) != 0)]]
        at, place, parts = at[order], place[order], table.column("parts").to_numpy()[order]
        data, starts = flat_bytes_of(table.column("bytes").take(pa.array(order)))
        count = np.diff(starts) - length + 1
        owner = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        classes = prefix_classes(data, starts[owner] + offset, length)
        _, first = np.unique(classes, return_index=True)
        repeated = np.ones(len(owner), bool)
        repeated[first] = False
        new = repeated.copy()
        new[1:] &= ~(repeated[:-1] & (owner[1:] == owner[:-1]))
        last = repeated.copy()
        last[:-1] &= ~(repeated[1:] & (owner[1:] == owner[:-1]))
        a, b = np.flatnonzero(new), np.flatnonzero(last)
        firsts = first[parts[owner[first]] > 1]
        hashed = _hashes(data, (length,))[0][starts[owner[firsts]] + offset[firsts]] if len(firsts) else np.zeros(0, np.uint64)
        rows = np.r_[a, firsts]
        windows = np.r_[b - a + 1, np.ones(len(firsts), np.int64)].astype(np.int32)
        window = pa.array(np.r_[np.zeros(len(a), np.int64), hashed.view(np.int64)], mask=np.arange(len(rows)) < len(a))
        columns = [pa.array(at[owner[rows]]), pa.array(place[owner[rows]] + offset[rows]), pa.array(windows), window]
        return pa.RecordBatch.from_arrays(columns, ["at", "place", "windows", "window"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in groups(batches, ["gram", "part"]):
            more = group.num_rows * 2 * length
            if held and size + more > MOST_SYMBOLS:
                yield search(held)
                held, size = [], 0
            held.append(group)
            size += more
        if held:
            yield search(held)

    return run


def flat_bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one array, and where each value starts."""
    values = column.combine_chunks().cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    starts = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(values.buffers()[2], np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def kept_spans(size: int, repeats: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The byte spans of a text left by removing these runs of repeated windows."""
    kept, end = [], 0
    for first, windows in sorted(repeats):
        if first > end:
            kept.append((end, first))
        end = max(end, first + windows - 1 + length)
    return [*kept, (end, size)] if end < size else kept


def _digest(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, starts = flat_bytes(batch.column("text"))
            found, rows = batch.column("repeats"), []
            for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
                repeats = [(r["place"], r["windows"]) for r in found[k].as_py() or ()]
                kept = kept_spans(b - a, repeats, length)
                left = b"".join(data[a + x : a + y].tobytes() for x, y in kept)
                runs = len(kept) + 1 - (bool(kept) and kept[0][0] == 0) - (bool(kept) and kept[-1][1] == b - a)
                rows.append((b - a, b - a - len(left), runs if repeats else 0, hashlib.sha256(left).hexdigest(), left))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            columns = [pa.array(x) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("at"), *columns], ["at", *names])

    return run


def without_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without its repeated bytes: ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``.

    A byte of the UTF-8 text is removed when it lies in a string of ``length`` bytes (over 32)
    that also starts earlier: in a document with a smaller integer ``doc_id``, or before in the
    same one. Strings are judged on the input, overlaps count and no string crosses documents.
    ``n_spans`` counts maximal removed runs; ``kept`` holds the remaining bytes, which may cut
    characters, and ``kept_sha256`` their digest.

    Null and short texts keep everything. Rows without an id come before all others. Of rows
    with one id but different texts, either order may count as earlier, the same in every run;
    rows repeated as a whole count as one document and each gets its result.
    """
    at = F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID))
    docs = docs.select(at.alias("at"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = docs.mapInArrow(_segment_rows(length), _SEGMENT).repartition("gram")
    by_gram = Window.partitionBy("gram")
    order = F.dense_rank().over(Window.partitionBy("gram", "content").orderBy("at", "place"))
    marks = rows.withColumn("copied", F.col("copied") | (order > 1))
    marks = marks.withColumn("contents", F.sum(F.when(~F.col("copied"), 1)).over(by_gram))
    marks = saved(marks.where("copied or contents > 1"), "repeated-text")

    text_key = F.shiftright(F.crc32(F.col("text").cast("binary")), 1)
    keyed = docs.withColumn("sum", text_key)
    split = marks.withColumns({"sum": F.shiftright("place", 32), "place": F.col("place").bitwiseAND((1 << 32) - 1)})
    parts = F.ceil(F.col("contents") / GROUP_SEGMENTS)
    unsure = split.where("not copied").withColumns({"parts": parts, "part": F.pmod("content", parts)})
    unsure = unsure.groupBy("at", "sum").agg(F.collect_list(F.struct("place", "windows", "gram", "parts", "part")).alias("found"))
    cut = F.expr(f"substring(cast(text as binary), cast(x.place as int) + 1, x.windows + {length - 1})").alias("bytes")
    unsure = keyed.join(unsure, ["at", "sum"]).select("at", "sum", "text", F.explode("found").alias("x"))
    unsure = unsure.select("at", (F.shiftleft("sum", 32) + F.col("x.place")).alias("place"), "x.gram", "x.parts", "x.part", cut)
    unsure = unsure.repartition("gram", "part").sortWithinPartitions("gram", "part")
    shared = saved(unsure.mapInArrow(_shared_windows(length), _REPEAT), "repeated-text")
    again = F.dense_rank().over(Window.partitionBy("window").orderBy("at", "place"))
    firsts = shared.where("window is not null").withColumn("again", again).where("again > 1")

    columns = ["at", "place", "windows"]
    repeats = marks.where("copied").select(columns).union(shared.where("window is null").select(columns)).union(firsts.select(columns))
    repeats = repeats.groupBy("at", F.shiftright("place", 32).alias("sum")).agg(
        F.collect_set(F.struct(F.col("place").bitwiseAND((1 << 32) - 1).alias("place"), "windows")).alias("repeats")
    )
    whole = keyed.join(repeats, ["at", "sum"], "left").select("at", "text", "repeats")
    schema = "at bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    result = whole.mapInArrow(_digest(length), schema)
    return result.select(F.when(F.col("at") != _NO_ID, F.col("at")).alias("doc_id"), *result.columns[1:])


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after removing its repeats of 100 bytes and more."""
    return without_repeats(read_table(spark, folder, "documents")).drop("kept")
