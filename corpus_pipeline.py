"""From raw documents to training tokens, in stages that each write their result.

Low-quality and toxic documents go, one document of each group of near copies stays, documents
holding benchmark items go, secrets are replaced, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm import decontaminate, near_duplicates, pieces, quality, secrets
from chartline.llm.flat import SHINGLE_WORDS
from chartline.llm.tables import saved
from chartline.sources.tables import read_table


def _named(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that names each row by what it holds, as ids may be null or
    repeated, and that column's name, which no other column has."""
    row, taken = "row", {name.lower() for name in docs.columns}
    while row in taken:
        row = f"_{row}"
    return docs.withColumn(row, F.xxhash64("doc_id", "text")), row


def _without(docs: DataFrame, row: str, found: DataFrame) -> DataFrame:
    """The rows that are not named by ``doc_id`` of ``found``."""
    return docs.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    rows, row = _named(docs)
    judged = quality.judged_documents(rows, read_table(spark, folder, "labels"), row_id=row)
    return _without(rows, row, judged.where("not keep")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class; of rows repeated as a whole, one row."""
    rows, row = _named(docs)
    copies = near_duplicates.near_duplicates(rows, doc_id=row).where("doc_id != class_id")
    return _without(rows, row, copies).dropDuplicates([row]).select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold a benchmark item. A few words alone are no sign of one."""
    rows, row = _named(docs)
    found = decontaminate.contained_items(rows, read_table(spark, folder, "benchmark"), doc_id=row)
    return _without(rows, row, found.where(F.col("item_words") >= SHINGLE_WORDS)).select(docs.columns)


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced and lengths counted anew."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as piece ids."""
    return pieces.encoded_documents(docs, pieces.tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secret scan", safe_documents),
    ("piece coding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents; each stage reads what the last one wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
