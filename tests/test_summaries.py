"""Summary jobs compared with plain Python over the rows they summarise."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from chartline.plans import chronology as jobs
from chartline.plans import reports as report_jobs
from chartline.plans import retrieval as qa


@pytest.fixture(scope="module")
def chron(spark, sf0001):
    return jobs.chronology_of(spark.read.parquet(f"{sf0001}/encounter_docs.parquet")).collect()


@pytest.fixture(scope="module")
def terms(spark, sf0001):
    return report_jobs.represent_encounter_job(spark, sf0001).collect()


@pytest.fixture(scope="module")
def coded(spark, sf0001, terms):
    """(encounter, term, category, system, code, description, mentions) from the code table read as rows."""
    codes = defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/code_table.parquet").collect():
        if r.term is not None:
            codes[r.system.strip().upper(), " ".join(r.term.lower().split())].add((r.code, r.description))
    rows = []
    for r in terms:
        system = "ACHI" if r.category == "procedure" else "ICD"
        for code, description in codes.get((system, r.term), [(None, None)]):
            rows.append((r.encounter_id, r.term, r.category, system, code, description, r.mentions))
    return rows


def _groups(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def _count(values):
    return len({v for v in values if v is not None})


def _span(rows):
    times = [r.timestamp for r in rows if r.timestamp]
    return (min(times), max(times)) if times else (None, None)


def test_encounter_span(spark, sf0001, chron):
    expected = set()
    for enc, rows in _groups(chron, lambda r: r.encounter_id).items():
        days = sorted({r.timestamp.date() for r in rows if r.timestamp})
        gap = max(((b - a).days for a, b in zip(days, days[1:])), default=0)
        if enc is not None:
            expected.add((enc, *_span(rows), _count(r.document_id for r in rows), len(rows), len(days), gap))
    assert {tuple(r) for r in jobs.encounter_span_job(spark, sf0001).collect()} == expected


def test_patient_rollup(spark, sf0001, chron):
    expected = {
        (mrn, _count(r.encounter_id for r in rows), _count(r.document_id for r in rows), *_span(rows))
        for mrn, rows in _groups(chron, lambda r: r.mrn).items()
        if mrn is not None
    }
    assert {tuple(r) for r in jobs.patient_rollup_job(spark, sf0001).collect()} == expected


def test_daily_document_volume(spark, sf0001, chron):
    expected = {
        (day, len(rows), *(_count(getattr(r, c) for r in rows) for c in ("document_id", "encounter_id", "mrn")))
        for day, rows in _groups([r for r in chron if r.timestamp], lambda r: r.timestamp.date()).items()
    }
    assert {tuple(r) for r in jobs.daily_document_volume_job(spark, sf0001).collect()} == expected


def test_coverage_by_encounter(spark, sf0001, chron):
    got = {r.encounter_id: r for r in jobs.coverage_by_encounter_job(spark, sf0001).collect()}
    groups = _groups(chron, lambda r: r.encounter_id)
    assert set(got) == set(groups)
    for enc, rows in groups.items():
        dated, r = sum(x.timestamp is not None for x in rows), got[enc]
        assert (r.total_records, r.with_timestamp, r.without_timestamp) == (len(rows), dated, len(rows) - dated)
        assert r.pct_with == pytest.approx(100 * dated / len(rows), abs=0.06)
        assert (r.earliest, r.latest) == _span(rows)


def test_assign_codes(spark, sf0001, coded):
    got = Counter(tuple(r) for r in report_jobs.assign_codes_job(spark, sf0001).collect())
    assert got == Counter(r[:6] for r in coded)


def test_unmatched_terms(spark, sf0001, coded):
    expected = {
        (*key, _count(r[0] for r in rows), sum(r[6] for r in rows))
        for key, rows in _groups([r for r in coded if r[4] is None], lambda r: (r[3], r[1])).items()
    }
    assert {tuple(r) for r in report_jobs.unmatched_terms_job(spark, sf0001).collect()} == expected


def test_principal_diagnosis_mix(spark, sf0001, coded):
    principal = [r for r in coded if r[2] == "principal"]
    total = _count(r[0] for r in principal)
    expected = {key: _count(r[0] for r in rows) for key, rows in _groups(principal, lambda r: (r[1], r[4])).items()}
    got = report_jobs.principal_diagnosis_mix_job(spark, sf0001).collect()
    assert {(r.term, r.code): r.encounters for r in got} == expected
    assert all(r.share == pytest.approx(r.encounters / total) for r in got)


def test_diagnosis_cooccurrence(spark, sf0001, terms):
    pairs, first = Counter(), Counter()
    for rows in _groups([r for r in terms if r.category != "procedure"], lambda r: r.encounter_id).values():
        for a, b in combinations(sorted(rows, key=lambda r: r.term), 2):
            pairs[a.term, b.term] += 1
            first[a.term, b.term] += a.category == "principal"
    got = report_jobs.diagnosis_cooccurrence_job(spark, sf0001).collect()
    assert {(r.term_a, r.term_b): (r.encounters, r.principal_a) for r in got} == {k: (n, first[k]) for k, n in pairs.items()}


def test_code_sheet(spark, sf0001, coded):
    facts = defaultdict(list)
    for r in sorted(report_jobs.daily_timeline_job(spark, sf0001).collect(), key=lambda r: r.day_label):
        facts[r.encounter_id] += [f.sentence for f in r.facts]
    headers = {r.encounter_id: r for r in report_jobs.extract_header_job(spark, sf0001).collect()}
    headings = {"principal": "Principal diagnosis", "additional": "Additional diagnoses", "supplemental": "Supplemental diagnoses", "procedure": "Procedures"}
    expected = {}
    for enc, rows in _groups(coded, lambda r: r[0]).items():
        h = headers[enc]
        text = f"Encounter: {enc}\nMRN: {h.mrn or ''}\nDate of Admission: {h.admission_date or ''}\nDate of Discharge: {h.discharge_date or ''}\n"
        for category, heading in headings.items():
            text += f"## {heading}\n"
            for _, term, _, _, code, description, _ in sorted((r for r in rows if r[2] == category), key=lambda r: (-r[6], r[1], r[4] or "")):
                evidence = [s for s in facts[enc] if term in s.lower()][:2]
                text += f"- {code} {description}\n" if code else f"- {term} (no code)\n"
                text += f"  - {' '.join(evidence)}\n"
        expected[enc] = text
    assert {r.encounter_id: r.markdown for r in report_jobs.code_sheet_job(spark, sf0001).collect()} == expected


def test_written_reports_equal_the_single_reports(spark, sf0001):
    got = {(r.kind, r.encounter_id): r.markdown for r in report_jobs.write_encounter_reports_job(spark, sf0001).collect()}
    sheets = {("codes", r.encounter_id): r.markdown for r in report_jobs.code_sheet_job(spark, sf0001).collect()}
    assert {k: v for k, v in got.items() if k[0] == "codes"} == sheets
    assert Counter(kind for kind, _ in got)["timeline"] == report_jobs.timeline_report_job(spark, sf0001).count()


def test_statement_support_summary(spark, sf0001):
    groups = _groups(report_jobs.verify_statements_job(spark, sf0001).collect(), lambda r: r.encounter_id)
    got = {r.encounter_id: r for r in report_jobs.statement_support_summary_job(spark, sf0001).collect()}
    assert set(got) == set(groups)
    for enc, rows in groups.items():
        r, supported = got[enc], sum(x.supported for x in rows)
        assert (r.statements, r.supported) == (len(rows), supported)
        assert r.pct_supported == pytest.approx(100 * supported / len(rows), abs=0.051)
        assert r.mean_share == pytest.approx(sum(x.best_share for x in rows) / len(rows))


def test_hit_quality_by_encounter(spark, sf0001):
    asked = {r.request_id: r.encounter_id.strip() for r in spark.read.parquet(f"{sf0001}/questions.parquet").collect() if r.encounter_id}
    first = [r for r in qa.nearest_chunks_job(spark, sf0001).collect() if r["rank"] == 1]
    groups = _groups(first, lambda r: asked[r.request_id])
    got = {r.encounter_id: r for r in qa.hit_quality_by_encounter_job(spark, sf0001).collect()}
    assert set(got) == set(groups)
    for enc, rows in groups.items():
        distances = [r.distance for r in rows]
        assert got[enc].requests == len(rows)
        assert (got[enc].mean_top1, got[enc].max_top1) == pytest.approx((sum(distances) / len(rows), max(distances)))
