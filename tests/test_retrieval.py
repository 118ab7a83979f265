import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartline.operators import retrieval as rt
from chartline.plans import retrieval as qa


def _brute_force(spark, folder, k=3):
    questions = {}
    for r in spark.read.parquet(f"{folder}/questions.parquet").collect():
        questions.setdefault(r.request_id, r.encounter_id)
    index = spark.read.parquet(f"{folder}/doc_vectors.parquet").collect()
    expected = {}
    for r in spark.read.parquet(f"{folder}/question_vectors.parquet").collect():
        enc = questions.get(r.request_id)
        enc = enc.strip() if enc is not None else None
        q = np.array(r.embedding, dtype=np.float64)
        if enc is None or np.linalg.norm(q) == 0:
            continue
        cands = []
        for d in index:
            if d.encounter_id != enc or d.embedding is None:
                continue
            v = np.array(d.embedding, dtype=np.float64)
            if np.linalg.norm(v) == 0:
                continue
            dist = 1.0 - float(np.dot(q, v)) / (np.linalg.norm(q) * np.linalg.norm(v))
            cands.append((round(dist, 6), d.vec_id, dist))
        cands.sort()
        for rank, (_, vec_id, dist) in enumerate(cands[:k], start=1):
            expected[(r.request_id, rank)] = (vec_id, dist)
    return expected


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_nearest_chunks_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = _brute_force(spark, folder)
    got = {(r.request_id, r.rank): (r.vec_id, r.distance) for r in qa.nearest_chunks_job(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (vec_id, dist) in expected.items():
        assert got[key][0] == vec_id
        assert got[key][1] == pytest.approx(dist, abs=1e-9)


def test_nearest_uses_blocks_across_tasks(spark):
    # Made-up index: one large encounter split over many blocks, plus tied and zero vectors.
    rng = np.random.default_rng(3)
    vecs = [(i, "E1", [float(x) for x in rng.standard_normal(8)]) for i in range(1, 400)]
    vecs.append((1000, "E1", [0.0] * 8))
    vecs.append((1001, "E1", vecs[0][2]))
    vecs.append((2000, "E2", vecs[0][2]))
    index = spark.createDataFrame(vecs, "vec_id long, encounter_id string, embedding array<float>")
    reqs = spark.createDataFrame([(1, "E1", vecs[0][2]), (2, "E1", [0.0] * 8), (3, "E3", vecs[0][2])], "request_id long, encounter_id string, embedding array<float>")
    got = sorted((r.request_id, r.rank, r.vec_id) for r in rt.nearest(reqs, index, k=3, block_size=16).collect())
    assert [g[:2] for g in got] == [(1, 1), (1, 2), (1, 3)]
    assert [g[2] for g in got[:2]] == [1, 1001]


def test_approx_nearest_recall(spark, sf001):
    exact = {(r.request_id, r.vec_id) for r in qa.nearest_chunks_job(spark, sf001).collect()}
    approx = qa.approx_nearest_chunks_job(spark, sf001).collect()
    got = {(r.request_id, r.vec_id) for r in approx}
    assert len(got & exact) >= 0.9 * len(exact)
    largest = spark.read.parquet(f"{sf001}/doc_vectors.parquet").groupBy("encounter_id").count().orderBy("count", ascending=False).first()[0]
    asked = spark.read.parquet(f"{sf001}/questions.parquet").select("request_id", F.trim("encounter_id").alias("e")).where(F.col("e") == largest)
    ids = {r.request_id for r in asked.collect()}
    wanted = {pair for pair in exact if pair[0] in ids}
    assert wanted and len(got & wanted) >= 0.9 * len(wanted)
    per_request = {}
    for r in approx:
        per_request.setdefault(r.request_id, []).append(r.rank)
    exact_counts = {}
    for req, _ in exact:
        exact_counts[req] = exact_counts.get(req, 0) + 1
    for req, n in exact_counts.items():
        assert sorted(per_request[req]) == list(range(1, n + 1))


class FailingOnAllergies:
    """Made-up answer model for the test: fails on one kind of question, counts its calls."""

    def __init__(self, marker):
        self.marker = marker

    def __call__(self, messages):
        with open(self.marker, "a") as f:
            f.write("x")
        if "allerg" in messages[-1]["content"].lower():
            raise RuntimeError("model unavailable")
        return "answer"


def test_answer_questions_statuses(spark, sf001):
    marker = os.path.join(tempfile.mkdtemp(prefix="chartline-test-"), "calls")
    out = qa.answer_questions_job(spark, sf001, generator=FailingOnAllergies(marker)).collect()
    questions = spark.read.parquet(f"{sf001}/questions.parquet")
    assert len(out) == questions.count()
    statuses = {r.status for r in out}
    assert statuses <= {"blank_id", "unknown_id", "blank_question", "no_hit", "answered", "error"}
    for r in out:
        if r.status in ("blank_id", "unknown_id", "blank_question"):
            assert r.context is None and r.answer is None
        elif r.status == "no_hit":
            assert r.context is None and r.answer == f"No information found for encounter ID: {r.encounter_id}"
        elif r.status == "error":
            assert r.answer == "Error generating response: model unavailable"
        else:
            assert r.answer == "answer" and r.context
    called = len(open(marker).read()) if os.path.exists(marker) else 0
    distinct_sent = len({r.request_id for r in out if r.status in ("answered", "error")})
    assert called == distinct_sent
    validated = {r.request_id: r.status for r in qa.validate_requests_job(spark, sf001).collect()}
    for r in out:
        if validated[r.request_id] != "valid":
            assert r.status == validated[r.request_id]


def test_build_messages_shape(spark, sf001):
    msgs = qa.build_messages_job(spark, sf001).collect()
    ctx = {r.request_id: r for r in qa.build_context_job(spark, sf001).collect()}
    for m in msgs:
        c = ctx[m.request_id]
        system, user = m.messages
        assert system.role == "system" and user.role == "user"
        assert system.content == (
            "You are a medical assistant. Answer the user's question based on the following discharge "
            f"summary context for encounter ID {c.encounter_id}:\n\n{c.context}"
        )
    for c in ctx.values():
        assert (c.context is None) != (c.reply is None)


def test_wordless_question_still_gets_its_encounter_document(spark):
    # Made-up index and requests: the second question has no words, so a zero vector.
    index = spark.createDataFrame([("doc_E1", "E1", [0.6, 0.8])], "vec_id string, encounter_id string, embedding array<float>")
    reqs = spark.createDataFrame([(1, "E1", [1.0, 0.0]), (2, "E1", [0.0, 0.0])], "request_id long, encounter_id string, embedding array<float>")
    strict = {r.request_id for r in rt.nearest(reqs, index).collect()}
    lenient = {(r.request_id, r.vec_id) for r in rt.nearest(reqs, index, zero_matches=True).collect()}
    assert strict == {1}
    assert lenient == {(1, "doc_E1"), (2, "doc_E1")}


def test_search_segments_answers_from_own_encounter(spark, sf0001):
    out = qa.search_segments_job(spark, sf0001).collect()
    assert len(out) == spark.read.parquet(f"{sf0001}/questions.parquet").count()
    docs = spark.read.parquet(f"{sf0001}/encounter_docs.parquet").collect()
    text_by_enc = {}
    for d in docs:
        if d.encounter_id is not None and d.content is not None:
            text_by_enc.setdefault(d.encounter_id, []).append(" ".join(p for p in d.content if p is not None))
    for r in out:
        if r.status in ("answered", "error"):
            parts = r.context.split("\n")
            assert 1 <= len(parts) <= 3
            for part in parts:
                assert any(part in t for t in text_by_enc[r.encounter_id])


def test_a_document_without_words_is_context(spark, tmp_path):
    """Made-up notes: one holds signs only, so its vector is zero, as is that of the question about it."""
    notes = spark.createDataFrame([("a", "--- / ---"), ("b", "Fever since Monday.")], "filename_encounter_id string, note string")
    index = spark.createDataFrame([("doc_a", "a", "--- / ---"), ("doc_b", "b", "Fever since Monday.")], "doc_id string, encounter_id string, document string")
    questions = spark.createDataFrame([(1, "a", "Any fever?"), (2, "a", "?"), (3, "b", "Any fever?")], "request_id long, encounter_id string, question string")
    rows = qa.answer_questions(spark, questions, notes, rt.embed(index, "document"), str(tmp_path / "answers")).collect()
    assert {row.request_id: (row.status, row.context) for row in rows} == {
        1: ("answered", "--- / ---"),
        2: ("answered", "--- / ---"),
        3: ("answered", "Fever since Monday."),
    }


def test_requests_about_one_encounter_are_compared_together(spark, monkeypatch):
    """Made-up vectors: one encounter with many requests, many vectors and many ties."""
    monkeypatch.setattr(rt, "REQUESTS_TOGETHER", 100)
    rng = np.random.default_rng(5)
    vectors, asking = rng.integers(-2, 3, (700, 4)), rng.integers(-2, 3, (300, 4))
    index = spark.createDataFrame([(i, "E1", [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, encounter_id string, embedding array<float>")
    requests = spark.createDataFrame([(i, "E1", [float(x) for x in v]) for i, v in enumerate(asking)], "request_id long, encounter_id string, embedding array<float>")
    got = {(r.request_id, r.rank): r.vec_id for r in rt.nearest(requests, index, k=5, block_size=16).collect()}
    expected = {}
    for i, q in enumerate(asking):
        near = sorted(
            (round(1.0 - float(q @ v) / float(np.linalg.norm(q) * np.linalg.norm(v)), 6), j) for j, v in enumerate(vectors) if q.any() and v.any()
        )
        expected.update({(i, rank): j for rank, (_, j) in enumerate(near[:5], start=1)})
    assert got == expected


def test_questions_about_one_encounter_share_its_context(spark, tmp_path, monkeypatch):
    """Made-up note and questions: the context is stored once, however many questions need it."""
    monkeypatch.setattr(qa, "ASKED_TOGETHER", 7)
    notes = spark.createDataFrame([("a", "Fever since Monday.")], "filename_encounter_id string, note string")
    index = rt.embed(spark.createDataFrame([("doc_a", "a", "Fever since Monday. No cough.")], "doc_id string, encounter_id string, document string"), "document")
    questions = spark.createDataFrame([(i, "a", "Any cough?" if i % 2 else "Any fever?") for i in range(40)], "request_id long, encounter_id string, question string")
    results = qa.answer_requests(spark, questions, notes, index, str(tmp_path / "answers"), str(tmp_path / "contexts"))
    contexts = spark.read.parquet(str(tmp_path / "contexts"))
    assert "context" not in results.columns and contexts.count() == 1
    rows = qa.with_contexts(results, contexts).collect()
    assert {(r.request_id, r.context, r.answer) for r in rows} == {
        (i, "Fever since Monday. No cough.", "No cough." if i % 2 else "Fever since Monday.") for i in range(40)
    }


def test_vectors_are_measured_in_arrays(spark):
    """Made-up vectors, one with a null component. No expression walks through the components of each row."""
    schema = "encounter_id string, embedding array<float>"
    index = spark.createDataFrame([(1, "a", [1.0, 0.0]), (2, "a", [None, 1.0]), (3, "a", [0.0, 0.0]), (4, "b", [0.0, 0.0]), (5, "a", [])], f"vec_id long, {schema}")
    requests = spark.createDataFrame([(1, "a", [1.0, 1.0]), (2, "a", [1.0, None]), (3, "b", [1.0, 1.0])], f"request_id long, {schema}")
    found = rt.nearest(requests, index)
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(row.request_id, row.vec_id) for row in found.collect()] == [(1, 1)]
    lenient = rt.nearest(requests, index, zero_matches=True).collect()
    assert sorted((row.request_id, row.vec_id) for row in lenient) == [(1, 1), (1, 3), (3, 4)]
