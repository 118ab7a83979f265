"""Chronology jobs: read the source tables from a folder, build and report the chronology.

Each job takes a session and the folder holding the tables (``<folder>/<table>.parquet``)
and returns a DataFrame. Jobs that must leave tables behind write them under a fresh run
folder in the shared output location (see :mod:`chartline.session`) and return what they
wrote, read back, so the returned frame does not recompute the pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.operators import chronology as chron
from chartline.operators import quality, rollups
from chartline.operators.ordering import number_rows
from chartline.operators.packing import LIMIT, packed_sources
from chartline.session import new_run_dir, path_join
from chartline.sources.csv_io import read_records_csv, write_records_csv
from chartline.sources.tables import read_table, require_columns, scan_table

DOCS = "encounter_docs"

# Expected-result SQL (DuckDB dialect, tables as views) stating what some jobs return; the
# tests compare the jobs with it.
_WS = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


LATEST_REVISIONS_SQL = """
with d as (
  select document_id, mrn, encounter_id, doc_type, author, content, created_at, source_system,
    count(*) as copies
  from encounter_docs group by all
), ranked as (
  select *,
    row_number() over (
      partition by document_id
      order by created_at desc, to_json(content)::varchar desc, mrn desc nulls last, encounter_id desc nulls last,
        doc_type desc nulls last, author desc nulls last, source_system desc nulls last) as rn,
    count(*) over (partition by document_id) as n_versions,
    sum(copies) over (partition by document_id) as n_copies
  from d
)
select document_id, mrn, encounter_id, doc_type, author, content, created_at, source_system,
  n_versions, cast(n_copies as bigint) as n_copies
from ranked where rn = 1
"""

VALIDATE_SOURCE_SQL = f"""
select document_id, encounter_id, created_at, reason from (
  select *, case
    when encounter_id is null or {_strip_sql('encounter_id')} = '' then 'null_encounter'
    when {_strip_sql('encounter_id')} <> encounter_id then 'padded_encounter'
    when content is null then 'null_content'
    when len(content) = 0 then 'empty_content'
    when len(list_filter(content, lambda x: x is null)) > 0 then 'null_piece'
    when len(list_filter(content, lambda x: {_strip_sql('x')} <> '')) = 0 then 'no_text'
  end as reason
  from encounter_docs
) where reason is not null
"""

SCAN_DOCUMENTS_SQL = "select * from encounter_docs"

CSV_ROUND_TRIP_SQL = "select document_id, mrn, encounter_id, content, exported_at from legacy_extract"

EXTRACT_ENCOUNTER_CSV_SQL = """
select document_id, mrn, encounter_id, doc_type, author, to_json(content)::varchar as content, created_at, source_system
from encounter_docs where encounter_id in ('39990001', '40000001')
"""

# The list-literal grammar of the content decoder, in RE2 syntax.
_LWS = r"[ \t\n\x0B\f\r]"
_TOKEN_RE2 = r"""(?:"(?:[^"\\\r\n]|\\[^\r\n])*"|''(?:[^''\\\r\n]|\\[^\r\n])*''|[-+]?[0-9]+(?:\.[0-9]+)?)"""

QUARANTINE_DECODE_ERRORS_SQL = f"""
select document_id, mrn, encounter_id, content from legacy_extract
where starts_with(content, '[') and ends_with(content, ']')
  and not regexp_full_match(content, '\\[{_LWS}*(?:{_TOKEN_RE2}(?:{_LWS}*,?{_LWS}*{_TOKEN_RE2})*(?:{_LWS}*,)?)?{_LWS}*\\]')
"""

PROFILE_TABLE_SQL = """
select
  (select count(*) from encounter_docs) as row_count,
  (select cast(count(*) as integer) from information_schema.columns where table_name = 'encounter_docs') as column_count,
  (select list(column_name order by ordinal_position) from information_schema.columns where table_name = 'encounter_docs') as column_names,
  (select substring(array_to_string(list_filter(content, lambda x: x is not null), ' '), 1, 200)
     from encounter_docs
     order by document_id, created_at, array_to_string(list_filter(content, lambda x: x is not null), ' ')
     limit 1) as preview
"""

FILTER_BY_QUESTIONS_SQL = f"""
select * from encounter_docs
where encounter_id in (
  select {_strip_sql('encounter_id')} from questions
  where encounter_id is not null and {_strip_sql('encounter_id')} <> ''
)
"""
LEGACY = "legacy_extract"
DEFAULT_EXTRACT_IDS = ("39990001", "40000001")
DEFAULT_LOOKUP_ID = "39990001"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCS)


def chronology_of(docs: DataFrame, mode: str = "segments", keep: Sequence[str] = ("document_id", "mrn", "encounter_id")) -> DataFrame:
    """Unordered chronology rows of a document table (no numbering, nothing written)."""
    return chron.chronology_rows(docs, mode=mode, keep=keep)


def _numbered(spark: SparkSession, rows: DataFrame, work_dir: str, name: str = "row_no") -> DataFrame:
    numbered = number_rows(spark, rows, chron.chronology_order(), name, work_dir)
    return numbered.select(name, *[c for c in rows.columns])


def _write_reports(chronology: DataFrame, run_dir: str) -> None:
    rollups.timestamp_coverage(chronology).write.mode("overwrite").parquet(path_join(run_dir, "coverage"))
    rollups.timestamp_range(chronology).write.mode("overwrite").parquet(path_join(run_dir, "range"))


def _finish_chronology(spark: SparkSession, rows: DataFrame, run_dir: str, csv: bool) -> DataFrame:
    numbered = _numbered(spark, rows, path_join(run_dir, "work"))
    table_path = path_join(run_dir, "chronology")
    numbered.write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path).select(*chron.CHRONOLOGY_COLUMNS)
    if csv:
        write_records_csv(table, path_join(run_dir, "chronology_csv"), timestamp_format="yyyy-MM-dd HH:mm:ss")
    _write_reports(table, run_dir)
    return table


# ---------------------------------------------------------------------------
# Decoding and mentions
# ---------------------------------------------------------------------------


def decode_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported content decoded into pieces and text, one row per exported row."""
    decoded = chron.decode_content(read_table(spark, data_dir, LEGACY))
    return decoded.select("document_id", "encounter_id", "pieces", "text", "status")


def quarantine_decode_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows that do not decode, written to their own quarantine table."""
    decoded = chron.decode_content(read_table(spark, data_dir, LEGACY))
    bad = chron.quarantine_decode_errors(decoded).select("document_id", "mrn", "encounter_id", "content")
    path = path_join(new_run_dir(spark, "quarantine_decode_errors"), "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def extract_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date and time mention in each delivered document, with its pattern and code-point offsets."""
    return chron.extract_mentions(_docs(spark, data_dir))


def normalize_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions that name a valid date or time, parsed to a timestamp with its precision."""
    return chron.normalize_mentions(_docs(spark, data_dir))


def merge_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping parsed mentions of each distinct document merged into the most precise one."""
    return chron.merge_mentions(_docs(spark, data_dir))


def carry_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged mentions with time-only values dated from the nearest dated mention of the document."""
    return chron.carry_date(_docs(spark, data_dir))


def segment_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct document cut at its dated mentions into segments that concatenate back to its text."""
    return chron.segment_documents(_docs(spark, data_dir))


def pattern_hit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern 1-17: matches, parsed, failed and distinct documents (repeats count)."""
    docs = _docs(spark, data_dir).select("document_id", "content")
    mentions = chron.explode_structs(
        chron.with_mentions(chron.document_text(docs)), "mentions", ["document_id"], "start"
    )
    counts = mentions.groupBy("pattern_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("ts").alias("parsed"),
        F.count_distinct("document_id").alias("documents"),
    )
    ids = spark.range(1, 18).select(F.col("id").cast("int").alias("pattern_id"))
    joined = ids.join(F.broadcast(counts), "pattern_id", "left")
    return joined.select(
        "pattern_id",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("parsed", F.lit(0)).cast("long").alias("parsed"),
        (F.coalesce("matches", F.lit(0)) - F.coalesce("parsed", F.lit(0))).cast("long").alias("failed"),
        F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
    )


# ---------------------------------------------------------------------------
# The chronology and its reports
# ---------------------------------------------------------------------------


def build_chronology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every document, number the rows in time order and write table, CSV and reports."""
    return whole_chronology(spark, chronology_of(_docs(spark, data_dir)))


def whole_chronology(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The result of :func:`build_chronology_job` from chronology rows that are at hand."""
    return _finish_chronology(spark, rows, new_run_dir(spark, "build_chronology"), csv=True)


def build_chronology_last_mention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-document chronology dated by each document's last mention."""
    rows = chronology_of(_docs(spark, data_dir), mode="last_mention")
    return _finish_chronology(spark, rows, new_run_dir(spark, "build_chronology_last_mention"), csv=False)


def chronology_from_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the legacy table to CSV, read it back as text, decode it and build the chronology."""
    run_dir = new_run_dir(spark, "chronology_from_csv")
    csv_in = path_join(run_dir, "input_csv")
    write_records_csv(read_table(spark, data_dir, LEGACY), csv_in)
    decoded = chron.decode_content(read_records_csv(spark, csv_in))
    rows = chron.chronology_rows(decoded, decoded=True)
    return _finish_chronology(spark, rows, run_dir, csv=True)


def timestamp_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many chronology rows carry a timestamp, as counts and percentages."""
    return rollups.timestamp_coverage(chronology_of(_docs(spark, data_dir)))


def timestamp_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest timestamp in the chronology."""
    return rollups.timestamp_range(chronology_of(_docs(spark, data_dir)))


def coverage_by_doc_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp coverage per kind of document, kinds compared without regard to case."""
    rows = chronology_of(_docs(spark, data_dir), keep=("document_id", "mrn", "encounter_id", "doc_type"))
    return rollups.coverage_by_doc_type(rows)


def coverage_by_source_system_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp coverage of the chronology per source system, to see which feed sends
    documents that cannot be dated."""
    rows = chronology_of(_docs(spark, data_dir), keep=("document_id", "mrn", "encounter_id", "source_system"))
    return rollups.timestamp_coverage(rows, by=["source_system"])


def pattern_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts a pattern matched but could not turn into a valid date or time, with how often
    and in how many documents, to audit the date rules (impossible dates, bad clock times)."""
    docs = _docs(spark, data_dir).select("document_id", "content")
    mentions = chron.explode_structs(chron.with_mentions(chron.document_text(docs)), "mentions", ["document_id"], "start")
    return (
        mentions.where(F.col("ts").isNull())
        .groupBy("pattern_id", "raw")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("document_id").alias("documents"))
    )


def coverage_by_encounter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp coverage and range per encounter, to find encounters that could not be dated."""
    return rollups.coverage_by_encounter(chronology_of(_docs(spark, data_dir)))


def daily_document_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the chronology: segments, documents, encounters and patients dated to it."""
    return rollups.daily_document_volume(chronology_of(_docs(spark, data_dir)))


def encounter_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter: dated span, documents, segments, documented days and the longest gap."""
    return rollups.encounter_span(chronology_of(_docs(spark, data_dir)))


def patient_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient record number: encounters, documents and the dated span across encounters."""
    return rollups.patient_rollup(chronology_of(_docs(spark, data_dir)))


def encounter_chronology_lookup_job(spark: SparkSession, data_dir: str, encounter_id: str = DEFAULT_LOOKUP_ID) -> DataFrame:
    """One encounter's chronology in time order, numbered from 1.

    The encounter filter is applied to the scan (pushed into Parquet), so only that
    encounter's documents are read and segmented.
    """
    docs = _docs(spark, data_dir).where(F.col("encounter_id") == F.lit(encounter_id))
    rows = chronology_of(docs)
    numbered = _numbered(spark, rows, path_join(new_run_dir(spark, "encounter_chronology_lookup"), "work"), "position")
    return numbered.select("position", *[c for c in chron.CHRONOLOGY_COLUMNS if c != "row_no"])


# ---------------------------------------------------------------------------
# Sources, sinks and data quality
# ---------------------------------------------------------------------------


def scan_documents_checked_job(spark: SparkSession, data_dir: str, required: Sequence[str] = ("document_id", "mrn", "encounter_id", "content")) -> DataFrame:
    """The whole source table, after checking required columns and that it has rows."""
    return scan_table(spark, read_table(spark, data_dir, DOCS), required=required, fail_on_empty=True, table=DOCS)


def extract_encounter_csv_job(spark: SparkSession, data_dir: str, encounter_ids: Sequence[str] = DEFAULT_EXTRACT_IDS) -> DataFrame:
    """Export every document of the given encounters to a CSV folder (nothing when none match)."""
    docs = require_columns(_docs(spark, data_dir), ["encounter_id"], DOCS)
    picked = docs.where(F.col("encounter_id").isin(list(encounter_ids))).withColumn("content", F.to_json("content"))
    out = path_join(new_run_dir(spark, "extract_encounter_csv"), "csv")
    if not picked.isEmpty():
        write_records_csv(picked, out, timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS")
    return picked


def csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported table as CSV and read it back with every field as text."""
    path = path_join(new_run_dir(spark, "csv_round_trip"), "csv")
    write_records_csv(read_table(spark, data_dir, LEGACY), path)
    return read_records_csv(spark, path)


def filter_encounters_by_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of every encounter named in the questions table (a semi join on the ids)."""
    from chartline.operators.tables import filter_encounters

    ids = read_table(spark, data_dir, "questions").select("encounter_id")
    docs = _docs(spark, data_dir)
    return filter_encounters(docs, ids).select(*docs.columns)


def validate_source_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a minimum rule, with the first rule broken; passing rows go on unchanged."""
    checked = quality.validation_reason(_docs(spark, data_dir))
    run_dir = new_run_dir(spark, "validate_source_documents")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path_join(run_dir, "quarantine"))
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(path_join(run_dir, "passed"))
    return spark.read.parquet(path_join(run_dir, "quarantine")).select("document_id", "encounter_id", "created_at", "reason")


def latest_document_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current revision of every document, with its version and copy counts."""
    return quality.latest_revisions(_docs(spark, data_dir))


def case_sources(spark: SparkSession, data_dir: str, limit: int = LIMIT) -> DataFrame:
    """The current revision of every document, as one source of bounded texts for each encounter."""
    return packed_sources(chronology_of(quality.latest_revisions(_docs(spark, data_dir))), limit)


def pack_case_prompts_job(spark: SparkSession, data_dir: str, limit: int = LIMIT) -> DataFrame:
    """Each encounter's whole chronology in numbered texts that fit a model's input limit."""
    return case_sources(spark, data_dir, limit)


def _rows_for_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir).withColumn("content_key", F.sha2(F.to_json("content"), 256))
    keep = ("document_id", "mrn", "encounter_id", "doc_type", "author", "created_at", "source_system", "content_key")
    return chron.chronology_rows(docs, keep=keep)


def late_documents_job(spark: SparkSession, data_dir: str, lag_days: float = 7.0) -> DataFrame:
    """Distinct rows ingested more than ``lag_days`` after the latest time their text names."""
    return quality.late_rows(_rows_for_lag(spark, data_dir), lag_days)


def approx_ingest_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ingest delay per source system."""
    return rollups.approx_lag_quantiles(quality.ingest_lags(_rows_for_lag(spark, data_dir)))


def approx_distinct_patients_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients and exact rows per ingest day, cheap enough for dashboards."""
    return rollups.approx_distinct_patients_daily(_docs(spark, data_dir))


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, schema and a 200-character preview of the first document."""
    from chartline.operators.tables import profile_table

    return profile_table(_docs(spark, data_dir))
