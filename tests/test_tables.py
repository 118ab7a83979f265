import duckdb
import pytest
from chartline.plans import chronology as jobs
from chartline.plans import retrieval as qa


def _duck(folder):
    con = duckdb.connect()
    for name in ("encounter_docs", "discharge_notes", "questions", "question_vectors", "doc_vectors", "legacy_extract"):
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(x):
    from decimal import Decimal

    if isinstance(x, Decimal):
        return int(x) if x == x.to_integral_value() else float(x)
    if isinstance(x, (list, tuple)):
        return tuple(_norm(v) for v in x)
    return x


def _bag(rows):
    from collections import Counter

    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_table_queries_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = _duck(folder)
    cases = [
        (qa.validate_requests_job, qa.VALIDATE_REQUESTS_SQL),
        (qa.text_cells_job, qa.TEXT_CELLS_SQL),
        (qa.assemble_encounter_documents_job, qa.ASSEMBLE_DOCUMENTS_SQL),
        (qa.list_encounters_job, qa.LIST_ENCOUNTERS_SQL),
        (jobs.latest_document_revisions_job, jobs.LATEST_REVISIONS_SQL),
        (jobs.validate_source_documents_job, jobs.VALIDATE_SOURCE_SQL),
        (jobs.filter_encounters_by_table_job, jobs.FILTER_BY_QUESTIONS_SQL),
        (jobs.scan_documents_checked_job, jobs.SCAN_DOCUMENTS_SQL),
        (jobs.csv_round_trip_job, jobs.CSV_ROUND_TRIP_SQL),
        (jobs.extract_encounter_csv_job, jobs.EXTRACT_ENCOUNTER_CSV_SQL),
        (jobs.quarantine_decode_errors_job, jobs.QUARANTINE_DECODE_ERRORS_SQL),
        (jobs.profile_table_job, jobs.PROFILE_TABLE_SQL),
        (qa.select_text_columns_job, qa.SELECT_TEXT_COLUMNS_SQL),
    ]
    for job, sql in cases:
        got = job(spark, folder)
        expected = con.execute(sql).fetchall()
        cols = [d[0] for d in con.description]
        got_rows = _bag(tuple(r[c] for c in cols) for r in got.collect())
        exp_rows = _bag(expected)
        assert got_rows == exp_rows, (job.__name__, list((got_rows - exp_rows).items())[:3], list((exp_rows - got_rows).items())[:3])


def test_profile_table(spark, sf001):
    row = jobs.profile_table_job(spark, sf001).collect()[0]
    docs = spark.read.parquet(f"{sf001}/encounter_docs.parquet")
    assert row.row_count == docs.count()
    assert row.column_names == docs.columns and row.column_count == len(docs.columns)
    first = sorted(
        docs.collect(), key=lambda r: (r.document_id, r.created_at, " ".join(p for p in (r.content or []) if p is not None))
    )[0]
    assert row.preview == " ".join(p for p in first.content if p is not None)[:200]
