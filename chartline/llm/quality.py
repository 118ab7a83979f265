"""Quality classification with evidence from the document, its site and its part of the site.

A logistic model judges each text on its own. Hierarchical empirical Bayes then adds what the
other documents of the site and of the path say: their mean judgements are drawn towards the
level above, the more so the fewer documents they rest on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.flat import binaries, flat_bytes, pieces, unique_by_text, word_hashes
from chartline.llm.logistic import fit, scores
from chartline.llm.tables import saved
from chartline.sources.tables import read_table

#: The models are fitted on this many labelled documents at most, picked by a hash of the id.
TRAINING_ROWS = 20_000
_BITS = 18
_LEVELS = 24


def _shares(texts: pa.Array, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shape of each text as shares between 0 and 1: what kind of characters and words it has."""
    data, at = flat_bytes(texts)
    kinds = [(data >= 65) & (data <= 90), (data >= 97) & (data <= 122), (data >= 48) & (data <= 57), data <= 32, data >= 128]
    kinds += [(data == 46) | (data == 44), data == 124, data == 10]
    kinds.append(~np.logical_or.reduce(kinds))
    ends = [np.r_[0, np.cumsum(kind)][at] for kind in kinds]
    size = np.maximum(np.diff(at), 1)
    _, distinct = unique_by_text(words, starts)
    many = np.maximum(np.diff(starts), 1)
    return np.stack([*(np.diff(end) / size for end in ends), np.diff(distinct) / many, np.minimum(many / 1000, 1), np.minimum(size / many / 40, 1)], 1)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features: its hashed words, and each share of its shape as a level."""
    words, starts = word_hashes(texts)
    levels = (_shares(texts, words, starts) ** 0.5 * (_LEVELS - 1)).round().astype(np.int64)
    codes = (np.arange(levels.shape[1]) * _LEVELS + levels).astype(np.uint64)
    first = np.uint64(levels.shape[1] * _LEVELS)
    hashed = first + words % (np.uint64(1 << _BITS) - first)
    owner = np.r_[np.repeat(np.arange(len(texts)), np.diff(starts)), np.repeat(np.arange(len(texts)), levels.shape[1])]
    order = np.argsort(owner, kind="stable")
    return unique_by_text(np.r_[hashed, codes.ravel()][order], np.searchsorted(owner[order], np.arange(len(texts) + 1)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        values, starts = text_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([*batch.select(["good", "toxic"]).columns, binaries(values.astype(np.int32), starts)], ["good", "toxic", "features"])


def train(docs: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, float]]:
    """Models for good quality and for toxicity, from at most ``TRAINING_ROWS`` labelled texts.

    Labels join by ``doc_id``; null labels are left out. Without both kinds of a label its
    model is constant.
    """
    marked = labels.where("quality is not null and toxic is not null").select(
        "doc_id", F.col("quality").cast("int").alias("good"), F.col("toxic").cast("int").alias("toxic")
    )
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "good", "toxic").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "good", "toxic")
    found = rows.mapInArrow(_features, "good int, toxic int, features binary").toArrow()
    lists = [np.frombuffer(x, np.int32) for x in found.column("features").to_pylist()]
    starts = np.r_[0, np.cumsum([len(x) for x in lists], dtype=np.int64)]
    values = np.concatenate([*lists, np.zeros(0, np.int32)])
    models = []
    for name, default in (("good", 1.0), ("toxic", 0.0)):
        target = found.column(name).to_numpy().astype(float)
        constant = not len(target) or target.min() == target.max()
        rate = target[0] if constant and len(target) else default
        models.append((np.zeros(1 << _BITS), 30 * (2 * rate - 1)) if constant else fit(values, starts, target, 1 << _BITS))
    return models


def _judge(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (good, good_bias), (toxic, toxic_bias) = models.value
        for batch in pieces(batches, "text"):
            values, starts = text_features(batch.column("text"))
            values = values.astype(np.int64)
            fine = scores(good, good_bias, values, starts) * (1 - scores(toxic, toxic_bias, values, starts))
            fine[np.diff(flat_bytes(batch.column("text"))[1]) == 0] = 0.0
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "site", "path"]).columns, pa.array(fine)], ["doc_id", "site", "path", "p_text"])

    return run


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: str) -> Column:
    """How many documents the level above is worth, from the spread of the groups' means."""
    row = groups.agg(
        F.sum("total").alias("t"), F.sum("n").alias("n"), F.count("*").alias("g"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col(mean), 2)).alias("s")
    ).first()
    if not row["n"]:
        return F.lit(1.0)
    rate = row["t"] / row["n"]
    within = max(rate * (1 - rate), 1e-9)
    between = max(row["s"] / row["n"] - within * row["g"] / row["n"], within * 1e-4)
    return F.lit(max(within / between - 1, 1.0))


def judged_documents(
    docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang", threshold: float = 0.5, row_id: str = "doc_id"
) -> DataFrame:
    """How likely each document is worth keeping: ``(doc_id, p_text, p_site, p_path, p_keep, keep)``.

    Worth keeping means of good quality and not toxic. ``p_text`` judges the text alone,
    ``p_site`` and ``p_path`` are the shrunk means of the document's site and of its path in it,
    and ``p_keep`` joins all three. ``keep`` is whether it reaches ``threshold``.

    Labels join by ``doc_id``; the result names rows by the column ``row_id``.
    ``site`` and ``path`` name columns of ``docs``; nulls form a group of their own. Null and
    empty texts have ``p_text`` 0. Repeated rows are judged alike.
    """
    models = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    names = ((site, "site"), (path, "path"))
    docs = docs.select(F.col(row_id).alias("doc_id"), "text", *(F.col(a).cast("string").alias(b) for a, b in names))
    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = saved(docs.mapInArrow(_judge(models), f"doc_id {kind}, site string, path string, p_text double"), "quality")
    judged = judged.withColumns({"site": F.coalesce("site", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    paths = judged.groupBy("site", "path").agg(F.sum("p_text").alias("total"), F.count("*").alias("n"))
    sites = paths.groupBy("site").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    whole = sites.agg(F.sum("total"), F.sum("n")).first()
    rate = F.lit(whole[0] / whole[1] if whole[1] else 0.5)
    strength = _strength(sites.withColumn("above", rate), "above")
    sites = sites.select("site", ((F.col("total") + strength * rate) / (F.col("n") + strength)).alias("p_site"))
    paths = paths.join(sites, "site")
    strength = _strength(paths, "p_site")
    paths = paths.select("site", "path", "p_site", ((F.col("total") + strength * F.col("p_site")) / (F.col("n") + strength)).alias("p_path"))
    joined = _logit(F.col("p_text")) + _logit(F.col("p_path")) - _logit(rate)
    result = judged.join(paths, ["site", "path"]).withColumn("p_keep", 1 / (1 + F.exp(-joined)))
    return result.select("doc_id", "p_text", "p_site", "p_path", "p_keep", (F.col("p_keep") >= threshold).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The judgement of every document, with its source as site and its language as path."""
    return judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
