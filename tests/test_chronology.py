import datetime as dt

import pytest

from chartline.operators import chronology as C
from chartline.plans import chronology as jobs
from tests import chronology_brute_force as ref

SCHEMA = "document_id string, mrn string, encounter_id string, content array<string>, created_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)

# Hand-made documents covering each rule; the texts are made up for the test.
GOLDEN = {
    "g01": (["Progress note", "no date"], [(None, "Progress note no date")]),
    "g02": (["Seen 05/03/2024 well"], [(dt.datetime(2024, 3, 5), "Seen 05/03/2024 well")]),
    "g03": (["Date of Admission: 2024/03/05", "stable"], [(dt.datetime(2024, 3, 5), "Date of Admission: 2024/03/05 stable")]),
    "g04": (["Date: 2024-03-05 Time: 10:15:30 obs"], [(dt.datetime(2024, 3, 5, 10, 15, 30), "Date: 2024-03-05 Time: 10:15:30 obs")]),
    "g05": (["Lab 2024/03/05 10:15:30.987 ok"], [(dt.datetime(2024, 3, 5, 10, 15, 30), "Lab 2024/03/05 10:15:30.987 ok")]),
    "g06": (
        ["A 05/03/2024 fever", "B 06/03/2024 better"],
        [(dt.datetime(2024, 3, 5), "A 05/03/2024 fever B "), (dt.datetime(2024, 3, 6), "06/03/2024 better")],
    ),
    "g07": (["DOB 05/03/2024 Age 0"], [(None, "DOB 05/03/2024 Age 0")]),
    "g08": (["DOB 2024/03/15 Age 0"], [(None, "DOB 2024/03/15 Age 0")]),
    "g09": (
        ["Seen 05/03/2024 then 2:30 PM dose"],
        [(dt.datetime(2024, 3, 5), "Seen 05/03/2024 then "), (dt.datetime(2024, 3, 5, 14, 30), "2:30 PM dose")],
    ),
    "g10": (["Seen 05/03/2023 and 2024-03-05"], [(None, "Seen 05/03/2023 and 2024-03-05")]),
    "g13": (["Seen 31/02/2024"], [(None, "Seen 31/02/2024")]),
    "g14": (["Seen 03/25/2024"], [(dt.datetime(2024, 3, 25), "Seen 03/25/2024")]),
    "g15": (["a \U0001F600 Order Date 05-03-2024-14:30 x"], [(dt.datetime(2024, 3, 5, 14, 30), "a \U0001F600 Order Date 05-03-2024-14:30 x")]),
    "g16": (["Entry\xa014/04/2024\xa003:21:44."], [(dt.datetime(2024, 4, 14, 3, 21, 44), "Entry\xa014/04/2024\xa003:21:44.")]),
    "g17": (["Time of Admission: 2:30 PM. later 10:05:30AM"], [(None, "Time of Admission: 2:30 PM. later 10:05:30AM")]),
    "g18": (["Time: 23:10 then Seen 2024/07/01"], [(dt.datetime(2024, 7, 1, 23, 10), "Time: 23:10 then Seen "), (dt.datetime(2024, 7, 1), "2024/07/01")]),
    "g19": ([], [(None, "")]),
}


@pytest.fixture(scope="module")
def golden_docs(spark):
    rows = [(k, "M1", "E1", v[0], T0) for k, v in GOLDEN.items()]
    rows += [("g20", "M1", "E1", None, T0), ("g21", "M1", "E1", ["x", None], T0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_golden_segments(golden_docs):
    got = {}
    for r in C.chronology_rows(golden_docs).collect():
        got.setdefault(r.document_id, []).append((r.segment_no, r.timestamp, r.content, r.status))
    for key, (_, expected) in GOLDEN.items():
        rows = sorted(got[key])
        assert [(ts, content) for _, ts, content, _ in rows] == expected, key
        for _, ts, _, status in rows:
            assert status == ("ok" if ts else "no_timestamp")
    assert got["g20"] == [(1, None, None, "decode_error")]
    assert got["g21"] == [(1, None, "x", "decode_error")]


def test_segments_concatenate_to_text(golden_docs):
    rows = C.chronology_rows(golden_docs).where("status != 'decode_error'").collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.document_id, []).append((r.segment_no, r.content))
    for key, segs in by_doc.items():
        text = ref.doc_text(GOLDEN[key][0])
        assert "".join(c for _, c in sorted(segs)) == text


def test_last_mention_rule(golden_docs):
    got = {r.document_id: (r.timestamp, r.content) for r in C.chronology_rows(golden_docs, mode="last_mention").collect()}
    assert got["g06"] == (dt.datetime(2024, 3, 6), "06/03/2024 better")
    assert got["g04"] == (dt.datetime(1900, 1, 1, 10, 15, 30), "Time: 10:15:30 obs")
    assert got["g05"] == (dt.datetime(2024, 3, 5), "2024/03/05 10:15:30.987 ok")
    assert got["g02"] == (dt.datetime(2024, 3, 5), "Seen 05/03/2024 well")


def _source_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/encounter_docs.parquet")
    return docs, [r.asDict() for r in docs.select("document_id", "mrn", "encounter_id", "content", "created_at").collect()]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_mentions_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    docs, rows = _source_rows(spark, folder)
    got = sorted(
        (r.document_id, r.created_at, r.pattern_id, r.start, r.end, r.raw) for r in C.extract_mentions(docs).collect()
    )
    expected = sorted(
        (r["document_id"], r["created_at"], pid, s, e, raw)
        for r in rows
        for pid, s, e, raw, _, _ in ref.mentions(ref.doc_text(r["content"]))
    )
    assert got == expected
    got_ts = sorted((r.document_id, r.created_at, r.pattern_id, r.start, r.ts, r.precision) for r in C.normalize_mentions(docs).collect())
    expected_ts = sorted(
        (r["document_id"], r["created_at"], pid, s, ts, prec)
        for r in rows
        for pid, s, _, _, ts, prec in ref.mentions(ref.doc_text(r["content"]))
        if ts is not None
    )
    assert got_ts == expected_ts


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_chronology_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    docs, rows = _source_rows(spark, folder)
    table = jobs.build_chronology_job(spark, folder)
    got = [(r.document_id, r.mrn, r.encounter_id, r.timestamp, r.content, r.segment_no, r.status) for r in table.orderBy("row_no").collect()]
    assert [r.row_no for r in table.orderBy("row_no").collect()] == list(range(1, len(got) + 1))
    expected = ref.chronology(rows)
    assert got == expected


def test_last_mention_matches_brute_force(spark, sf001):
    docs, rows = _source_rows(spark, sf001)
    table = jobs.build_chronology_last_mention_job(spark, sf001)
    got = [(r.document_id, r.mrn, r.encounter_id, r.timestamp, r.content, r.segment_no, r.status) for r in table.orderBy("row_no").collect()]
    assert got == ref.chronology(rows, mode="last_mention")


def test_merge_and_carry_match_brute_force(spark, sf001):
    docs, rows = _source_rows(spark, sf001)
    distinct = {}
    for r in rows:
        distinct[(r["document_id"], r["created_at"], repr(r["content"]))] = r
    exp_merge = sorted(
        (r["document_id"], r["created_at"], m["start"], m["end"], m["ts"], m["precision"], m["pattern_id"], m["n"])
        for r in distinct.values()
        for m in ref.merged(ref.doc_text(r["content"]))
    )
    got_merge = sorted(
        (r.document_id, r.created_at, r.start, r.end, r.ts, r.precision, r.pattern_id, r.n_merged)
        for r in C.merge_mentions(docs).collect()
    )
    assert got_merge == exp_merge
    exp_carry = sorted(
        (r["document_id"], r["created_at"], m["start"], m["ts"], m["precision"], m["carried"])
        for r in distinct.values()
        for m in ref.carried(ref.doc_text(r["content"]))
    )
    got_carry = sorted((r.document_id, r.created_at, r.start, r.ts, r.precision, r.carried) for r in C.carry_date(docs).collect())
    assert got_carry == exp_carry
    exp_seg = sorted(
        (r["document_id"], r["created_at"], no, ts, content)
        for r in distinct.values()
        for no, ts, content in ref.segments(ref.doc_text(r["content"]))
    )
    got_seg = sorted((r.document_id, r.created_at, r.segment_no, r.timestamp, r.content) for r in C.segment_documents(docs).collect())
    assert got_seg == exp_seg
