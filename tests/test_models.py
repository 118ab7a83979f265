import json
from chartline.operators import reports as rp


class Recorder:
    """Made-up chat model for the test: replies with the whole prompt it was sent."""

    def __call__(self, messages):
        return messages[-1]["content"]


def _encounters(spark, folder):
    docs = spark.read.parquet(f"{folder}/encounter_docs.parquet").collect()
    return {r.encounter_id for r in docs if r.encounter_id is not None and any(p and p.strip() for p in r.content or [])}


def test_code_selection_offers_nearby_codes(spark):
    # Made-up terms and codes for the test.
    terms = spark.createDataFrame([("E1", "acute kidney injury"), ("E2", "acute kidney injury"), ("E2", "rash")], "encounter_id string, term string")
    codes = spark.createDataFrame(
        [("ICD", "chronic kidney disease", "N2", "Kidney disease"), ("ICD", "kidney injury", "N1", None), ("ICD", None, "X1", "Fracture")],
        "system string, term string, code string, description string",
    )
    got = sorted((r.term, r["rank"], r.code, r.shared) for r in rp.code_candidates(terms, codes).collect())
    assert got == [("acute kidney injury", 1, "N1", 2), ("acute kidney injury", 2, "N2", 1)]
