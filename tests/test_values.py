"""Laboratory results, patient identity and code shortlists over small made-up documents."""

import datetime as dt

from chartline.operators import reports as rp
from chartline.operators import values


def test_lab_results(spark):
    rows = [
        ("e1", "d1", 1, "Sodium 138 mmol/L, sodium 138 MMOL/L; sodium 138 mmol/L. WCC 9.4 x10^9/L"),
        ("e1", "d1", 2, "xsodium 1 mmol/L sodium 2 mmol/Ls sodium 3 g/L sodium 4. mmol/L sodium mmol/L"),
        (None, "d2", 1, "crp 12 mg/L"),
        ("e2", "d3", 1, None),
        ("e2", "d4", 1, ""),
    ]
    segments = spark.createDataFrame(rows, "encounter_id string, document_id string, segment_no int, content string")
    got = values.lab_results(segments.selectExpr("*", "timestamp_ntz'2024-05-01 10:00:00' as timestamp"))
    found = sorted((r.document_id, r.segment_no, r.test, r.value, r.unit) for r in got.collect())
    assert found == [("d1", 1, "WCC", 9.4, "x10^9/L"), *[("d1", 1, "sodium", 138.0, "mmol/L")] * 3, ("d2", 1, "CRP", 12.0, "mg/L")]
    assert values.lab_results(segments.limit(0).selectExpr("*", "null as timestamp")).count() == 0


def test_patient_identity(spark):
    # Made up for the test: no real people.
    rows = [
        ("m1", "d1", ["Name: Ann Example; Gender: F", None, "DOB: 3/4/1980. Name: Ann Example"]),
        ("m1", "d1", ["Name: Ann Example; Gender: F", None, "DOB: 3/4/1980. Name: Ann Example"]),
        ("m1", "d2", ["Name: Bea Example; DOB: 1980-4-3; ID No: 7"]),
        ("m1", "d3", ["Name: Bea Example; DOB: 31/2/1980"]),
        ("m2", "d4", ["Gender: M"]),
        ("m2", "d5", ["Gender: F"]),
        ("m3", "d6", ["no labels"]),
        ("m4", "d7", None),
        (None, "d8", ["Name: Nobody"]),
    ]
    docs = spark.createDataFrame(rows, "mrn string, document_id string, content array<string>")
    got = {r.mrn: tuple(r)[1:] for r in values.patient_identity(docs).collect()}
    assert got == {
        "m1": ("Bea Example", "F", dt.date(1980, 4, 3), "7", None, ["name"], 3),
        "m2": (None, "F", None, None, None, ["gender"], 2),
        "m3": (None, None, None, None, None, [], 0),
        "m4": (None, None, None, None, None, [], 0),
    }


def test_code_shortlist(spark):
    terms = [("e1", "acute heart failure", "principal"), ("e2", "acute heart failure", "additional"), ("e1", "biopsy", "procedure"), ("e2", "gout", "additional")]
    codes = [
        (" icd", "Acute  Heart failure", "I50", "Failure"),
        (" icd", "Acute  Heart failure", "I50", "Failure"),
        ("ICD", None, "A00", "HEART, heart failure (acute)"),
        ("ICD", "heart block", "I44", "Block"),
        ("ICD", "biopsy", "Z01", "Wrong system"),
        ("ACHI", "liver", "B2", "Biopsy of liver"),
    ]
    got = rp.code_shortlist(
        spark.createDataFrame(terms, "encounter_id string, term string, category string"),
        spark.createDataFrame(codes, "system string, term string, code string, description string"),
    )
    found = sorted((r.encounter_id, r.term, r["rank"], r.code, round(r.score, 3)) for r in got.collect())
    heart = [("acute heart failure", 1, "I50", 1.0), ("acute heart failure", 2, "A00", 1.0), ("acute heart failure", 3, "I44", 0.333)]
    assert found == sorted([("e1", *row) for row in heart] + [("e2", *row) for row in heart] + [("e1", "biopsy", 1, "B2", 1.0)])
