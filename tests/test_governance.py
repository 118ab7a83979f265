"""Research copies, erasure, publishing and changes of whole sets of tables."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from chartline.operators.masking import Masker, deidentified
from chartline.plans import chronology, retrieval
from chartline.plans.chronology import chronology_of


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# --- research copies ---


def masked_one_by_one(text, identifiers):
    """Every identifier looked for on its own."""
    covered = [False] * (len(text) + 1)
    for name in identifiers:
        for found in regex.finditer(rf"(?<![\p{{L}}\p{{Nd}}]){regex.escape(name)}(?![\p{{L}}\p{{Nd}}])", text, regex.I, overlapped=True):
            covered[found.start()] = covered[found.start()] or "first"
            for i in range(found.start() + 1, found.end()):
                covered[i] = True
    parts, i = [], 0
    while i < len(text):
        if covered[i]:
            parts.append("[REMOVED]")
            i += 1
            while covered[i] is True:
                i += 1
        else:
            parts.append(text[i])
            i += 1
    return "".join(parts)


def test_masking_of_made_up_names():
    masker = Masker(["Ann Lee", "lee", "123", "İpek"])
    assert masker.masked("ANN LEE, Leeds, lee-123 1234 İPEK ipek") == "[REMOVED], Leeds, [REMOVED]-[REMOVED] 1234 [REMOVED] ipek"
    assert Masker([]).masked("Ann") == "Ann"


def test_texts_are_put_together_once_for_all_labels(spark, sf0001):
    """Once to find the identifiers and once to mask them, however many labels there are."""
    copy = deidentified(spark.read.parquet(f"{sf0001}/encounter_docs.parquet"), b"made up for the test")
    assert copy._jdf.queryExecution().optimizedPlan().toString().count("array_join(") == 2


# --- erasure ---


# --- publishing ---


# --- changes ---


# --- similar encounters ---


def nearest(vectors, ids, k=5):
    scores = np.round(vectors @ vectors.T, 12)
    np.fill_diagonal(scores, -np.inf)
    return {(ids[i], ids[j]) for i in range(len(ids)) for j in np.lexsort((ids, -scores[i]))[:k] if i != j}


def test_similar_encounters(spark, sf001):
    vectors = defaultdict(list)
    for row in rows_of(sf001, "doc_vectors"):
        if row["embedding"] is not None and any(row["embedding"]):
            vectors[row["encounter_id"]].append(np.array(row["embedding"], np.float64))
    means = {encounter: np.mean(found, 0) for encounter, found in vectors.items()}
    ids = np.array(sorted(means))
    units = np.stack([means[encounter] / np.linalg.norm(means[encounter]) for encounter in ids])
    rows = retrieval.similar_encounters_job(spark, sf001).collect()
    assert {(row.encounter_id, row.similar_id) for row in rows} == nearest(units, ids)
    place = {encounter: i for i, encounter in enumerate(ids)}
    assert all(abs(units[place[row.encounter_id]] @ units[place[row.similar_id]] - row.similarity) < 1e-9 for row in rows)
