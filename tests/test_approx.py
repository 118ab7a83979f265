import math

from chartline.plans import chronology as jobs


def test_distinct_patients_within_bound(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/encounter_docs.parquet").collect()
    exact, counts = {}, {}
    for r in rows:
        day = r.created_at.date()
        counts[day] = counts.get(day, 0) + 1
        if r.mrn is not None:
            exact.setdefault(day, set()).add(r.mrn)
    got = {r.day: r for r in jobs.approx_distinct_patients_daily_job(spark, sf001).collect()}
    assert set(got) == set(counts)
    for day, r in got.items():
        n = len(exact.get(day, ()))
        assert r.row_count == counts[day]
        assert abs(r.patients - n) <= (2 if n < 40 else 0.05 * n)


def test_lag_quantiles_within_rank_bound(spark, sf001):
    latest, lags = {}, {}
    for r in jobs._rows_for_lag(spark, sf001).where("timestamp is not null").collect():
        row = (r.source_system, r.created_at, r.document_id, r.mrn, r.encounter_id, r.doc_type, r.author, r.content_key)
        latest[row] = max(latest.get(row, r.timestamp), r.timestamp)
    for (system, created_at, *_), timestamp in latest.items():
        lags.setdefault(system, []).append((created_at - timestamp).total_seconds() / 3600)
    assert min(map(min, lags.values())) < 0
    got = {r.source_system: r for r in jobs.approx_ingest_lag_quantiles_job(spark, sf001).collect()}
    assert set(got) == set(lags)
    for system, values in lags.items():
        values.sort()
        n = len(values)
        r = got[system]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(math.isclose(est, v, abs_tol=1e-9) for v in values)
            target = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(est, v, abs_tol=1e-9)]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
