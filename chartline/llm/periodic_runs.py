"""Finding stretches of text that repeat a group of words over and over.

A run is a stretch of consecutive words in which every word equals the one ``period`` words
before, at least ``REPEATS`` periods and ``LEAST_WORDS`` words long, and as long as it can be.

Every word of a run occurs ``REPEATS`` times in it. So a word that is rarer than that in the
stretch under view is in no run there and splits the stretch; the parts are viewed in the same
way until nothing splits. What is left is short or repetitive, and is compared with itself at
every lag. A run matches itself at three neighbouring multiples of its period, so looking at
those places alone finds it: all lags together take n log n steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.flat import pieces
from chartline.sources.tables import read_table

REPEATS = 4
LEAST_WORDS = 6

_BATCH_BYTES = 4 << 20
_NO = np.zeros(1, bool)
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def repetitive_segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, and the segment of each.

    ``words`` are numbers that stand for words, ``text`` the text each is in, rising.
    """
    place, segment = np.arange(len(words)), text
    found, n_found = [], 0
    while len(place):
        _, word, often = np.unique(segment * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        frequent = often[word] >= REPEATS
        settled = np.ones(segment[-1] + 1, bool)
        settled[segment[~frequent]] = False
        done = settled[segment]
        if done.any():
            _, number = np.unique(segment[done], return_inverse=True)
            found.append((place[done], number + n_found))
            n_found += number[-1] + 1
        left = frequent & ~done
        place, segment = place[left], segment[left]
        if len(place):
            cut = np.r_[True, (np.diff(place) > 1) | (np.diff(segment) > 0)]
            segment = np.cumsum(cut) - 1
            long = np.bincount(segment)[segment] >= LEAST_WORDS
            place, segment = place[long], segment[long]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([p for p, _ in found]), np.concatenate([s for _, s in found])


def word_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs as rows of first place, length and period, by place, then period."""
    place, segment = repetitive_segments(words, text)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    sizes = np.bincount(segment)
    order = np.lexsort((place, segment, -sizes[segment]))
    place, segment = place[order], segment[order]
    word, size = words[place], sizes[segment]
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, size[0] // REPEATS + 1):
        least = max(LEAST_WORDS, REPEATS * period)
        n = np.searchsorted(-size, -least, "right")  # the segments long enough stand first
        at = np.arange(0, n - period, period)
        same = (word[at] == word[at + period]) & (segment[at] == segment[at + period])
        several = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if not len(several):
            continue
        first = several[np.r_[True, np.diff(several) > 1]] * period
        last = (several[np.r_[np.diff(several) > 1, True]] + 2) * period
        for low, high in zip(np.maximum(first - period + 1, 0).tolist(), np.minimum(last + period, n - period).tolist(), strict=True):
            equal = (word[low:high] == word[low + period : high + period]) & (segment[low:high] == segment[low + period : high + period])
            padded = np.concatenate((_NO, equal, _NO))
            edges = np.flatnonzero(padded[1:] != padded[:-1])
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                if b - a + period >= least:
                    # A multiple of a run's period gives the same stretch again.
                    runs.setdefault((int(place[low + a]), b - a + period), period)
    return np.array(sorted((start, length, period) for (start, length), period in runs.items()), np.int64).reshape(-1, 3)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", _BATCH_BYTES):
        split = [text.split() for text in batch.column("text").fill_null("").cast(pa.binary()).to_pylist()]
        sizes = np.array([len(words) for words in split])
        starts = np.r_[0, np.cumsum(sizes)]
        number: defaultdict[bytes, int] = defaultdict(count().__next__)
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, starts[-1])
        runs = word_runs(words, np.repeat(np.arange(len(split)), sizes))
        repeated = np.zeros(starts[-1] + 1, np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(repeated)[:-1] == 0
        bounds = np.searchsorted(runs[:, 0], starts)
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            split[i] = [word for word, keep in zip(split[i], kept[starts[i] : starts[i + 1]].tolist(), strict=True) if keep]
            runs[bounds[i] : bounds[i + 1], 0] -= starts[i]
        lists = pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()),
            pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in runs.T], ["start", "length", "period"]),
        )
        collapsed = pa.array([b" ".join(text) for text in split], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), lists, collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def collapsed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's runs and its text with every run cut to its first period.

    ``(doc_id, n_words, runs, collapsed)``. Words are what stands between ASCII white space and
    compare exactly; ``runs`` lists start (number of the first word, from 0), length and period in
    words, by start, then period; ``collapsed`` joins the words kept by one space. Null and
    empty texts have no words. Texts of any length are searched whole, each alone in its row:
    repeated rows give equal rows, other columns of ``docs`` are ignored, an empty table gives none.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_searched, f"doc_id {kind}, n_words bigint, runs {_RUNS}, collapsed string")


def _most_repeated(runs: Column) -> Column:
    """The run with most periods; the first of equals."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """How repetitive each document is, and digests of its runs and of its collapsed text.

    ``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256)``;
    the four in the middle describe the run with most periods and are null without one.
    """
    line = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"], F.lit("\n"))), "")
    return (
        collapsed_documents(docs)
        .withColumn("most", _most_repeated(F.col("runs")))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.replace(line, F.lit(",\n"), F.lit("\n")), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of repeated words in every document."""
    return run_digests(read_table(spark, folder, "documents"))
