import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from chartline.operators import chronology as C
from chartline.plans import chronology as jobs
from tests import chronology_brute_force as ref

COLS = ["document_id", "mrn", "encounter_id", "timestamp", "content", "segment_no", "status"]


def test_chronology_from_csv_equals_direct_decode(spark, sf001):
    via_csv = jobs.chronology_from_csv_job(spark, sf001)
    legacy = spark.read.parquet(f"{sf001}/legacy_extract.parquet")
    direct = C.chronology_rows(C.decode_content(legacy), decoded=True)
    assert Counter(tuple(r) for r in via_csv.select(*COLS).collect()) == Counter(tuple(r) for r in direct.select(*COLS).collect())
    numbers = sorted(r.row_no for r in via_csv.select("row_no").collect())
    assert numbers == list(range(1, len(numbers) + 1))


def test_lookup_equals_filtered_chronology(spark, sf001):
    lookup = jobs.encounter_chronology_lookup_job(spark, sf001, "39990001").orderBy("position").collect()
    full = jobs.build_chronology_job(spark, sf001).where(F.col("encounter_id") == "39990001").orderBy("row_no").collect()
    assert [r.position for r in lookup] == list(range(1, len(full) + 1))
    assert [tuple(r[c] for c in COLS) for r in lookup] == [tuple(r[c] for c in COLS) for r in full]


def test_pattern_hit_counts_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/encounter_docs.parquet").collect()
    matches, parsed, documents = Counter(), Counter(), {}
    for r in docs:
        for pid, _, _, _, ts, _ in ref.mentions(ref.doc_text(r.content)):
            matches[pid] += 1
            parsed[pid] += ts is not None
            documents.setdefault(pid, set()).add(r.document_id)
    got = {r.pattern_id: r for r in jobs.pattern_hit_counts_job(spark, sf001).collect()}
    assert sorted(got) == list(range(1, 18))
    for pid in range(1, 18):
        r = got[pid]
        assert (r.matches, r.parsed, r.failed, r.documents) == (
            matches[pid], parsed[pid], matches[pid] - parsed[pid], len(documents.get(pid, ()))
        )


def test_late_documents_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/encounter_docs.parquet").collect()
    expected = Counter()
    seen = set()
    for r in docs:
        key = (r.document_id, r.mrn, r.encounter_id, r.doc_type, r.author, repr(r.content), r.created_at, r.source_system)
        if key in seen:
            continue
        seen.add(key)
        rows = ref.chronology([r.asDict()])
        times = [t for _, _, _, t, _, _, _ in rows if t is not None]
        if not times:
            continue
        event = max(times)
        lag = (r.created_at - event).total_seconds() / 3600.0
        if lag > 7 * 24:
            expected[(r.document_id, r.encounter_id, r.source_system, event, r.created_at, round(lag, 6))] += 1
    got = Counter(
        (x.document_id, x.encounter_id, x.source_system, x.event_time, x.created_at, round(x.lag_hours, 6))
        for x in jobs.late_documents_job(spark, sf001).collect()
    )
    assert got == expected
