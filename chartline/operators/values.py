"""Values written in document text: laboratory results and what identifies a patient."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartline.functions.text import WHITESPACE_CLASS, joined_text, strip_ws
from chartline.operators.reports import ALNUM, HEADER_LABELS, label_regex

#: Laboratory tests and the unit their results are written in.
LAB_TESTS = (
    ("haemoglobin", "g/L"),
    ("sodium", "mmol/L"),
    ("potassium", "mmol/L"),
    ("creatinine", "umol/L"),
    ("CRP", "mg/L"),
    ("WCC", "x10^9/L"),
    ("glucose", "mmol/L"),
    ("troponin", "ng/L"),
    ("lactate", "mmol/L"),
)

IDENTITY_FIELDS = ("name", "gender", "dob", "id_no", "nationality")


def lab_results(segments: DataFrame, tests: Sequence[tuple[str, str]] = LAB_TESTS) -> DataFrame:
    """One row per result in the ``content`` of chronology rows: test, number and unit, in any case.

    A result is a test's name, a number and that test's unit with white space between them, and no
    letter or digit directly around it. Equal results of a segment each give a row; a segment without
    text has none. Test and unit are spelt as in ``tests``.
    """
    space, number = f"{WHITESPACE_CLASS}+", r"([0-9]+(?:\.[0-9]+)?)"
    patterns = [f"{re.escape(test)}{space}{number}{space}{re.escape(unit)}" for test, unit in tests]
    anywhere = rf"(?i)(?<!{ALNUM})(?:{'|'.join(patterns)})(?!{ALNUM})"
    found = segments.select(
        "encounter_id", "document_id", "segment_no", "timestamp", F.explode(F.regexp_extract_all("content", F.lit(anywhere), 0)).alias("_found")
    )
    results = []
    for (test, unit), pattern in zip(tests, patterns, strict=True):
        whole = f"(?i)^{pattern}$"
        value = F.regexp_extract("_found", whole, 1).cast("double")
        results.append(F.when(F.col("_found").rlike(whole), F.struct(F.lit(test).alias("test"), value.alias("value"), F.lit(unit).alias("unit"))))
    return found.withColumn("_result", F.coalesce(*results)).select("encounter_id", "document_id", "segment_no", "timestamp", "_result.*")


def _birth_date(value: Column) -> Column:
    """A day/month/year or year/month/day text as yyyy-MM-dd, or null if it is no such date."""
    text = F.translate(value, "-", "/")
    day_first = F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_timestamp(text, F.lit("d/M/yyyy")))
    year_first = F.when(text.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"), F.try_to_timestamp(text, F.lit("yyyy/M/d")))
    return F.date_format(F.coalesce(day_first, year_first), "yyyy-MM-dd")


def patient_identity(docs: DataFrame) -> DataFrame:
    """Each patient's name, gender, date of birth, id number and nationality from all their documents.

    Every labelled value of every row counts. A field holds the value found in most documents, ties to
    the smallest; ``conflicts`` names the fields with several values, and ``n_documents`` counts the
    documents with any value. Repeated rows and revisions of a document count once. Patients without
    any value have a row of nulls; rows without a record number are left out.
    """
    rows = docs.where(F.col("mrn").isNotNull())
    texts = rows.select("mrn", "document_id", joined_text("content").alias("_text"))
    labels = dict(HEADER_LABELS)

    def values(field: str) -> Column:
        raw = F.regexp_extract_all("_text", F.lit(label_regex(labels[field])), 1)
        clean = F.transform(raw, lambda v: F.regexp_replace(strip_ws(v), r"\.$", ""))
        if field == "dob":
            clean = F.transform(clean, _birth_date)
        return F.transform(clean, lambda v: F.struct(F.lit(field).alias("field"), v.alias("value")))

    found = texts.select("mrn", "document_id", F.explode(F.flatten(F.array(*map(values, IDENTITY_FIELDS)))).alias("_v"))
    found = found.select("mrn", "document_id", "_v.*").where("value != ''").distinct()
    counted = found.groupBy("mrn", "field", "value").agg(F.count("*").alias("n"))
    best, several = [], []
    for field in IDENTITY_FIELDS:
        here = F.col("field") == field
        best.append(F.min_by("value", F.when(here, F.struct(-F.col("n"), "value"))).alias(field))
        several.append(F.when(F.count(F.when(here, 1)) > 1, F.lit(field)))
    identity = counted.groupBy("mrn").agg(*best, F.array_compact(F.array(*several)).alias("conflicts"))
    documents = found.select("mrn", "document_id").distinct().groupBy("mrn").agg(F.count("*").alias("n_documents"))
    return rows.select("mrn").distinct().join(identity, "mrn", "left").join(documents, "mrn", "left").select(
        "mrn",
        "name",
        "gender",
        F.col("dob").cast("date").alias("dob"),
        "id_no",
        "nationality",
        F.coalesce("conflicts", F.array().cast("array<string>")).alias("conflicts"),
        F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents"),
    )
