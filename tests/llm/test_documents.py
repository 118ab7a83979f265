"""Operators on documents, against plain versions of the same rules on small made-up rows."""

import hashlib
import random

import pytest

from chartline.llm import near_duplicates, repeated_text, shards
from chartline.llm.components import components
from chartline.llm.decontaminate import contained_items
from chartline.llm.quality import judged_documents
from chartline.llm.suffixes import suffix_array

import numpy as np

SCHEMA = "doc_id bigint, text string, nodes string, hash string"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = [base.replace(base.split()[k], "changed", 1) for k in (3, 90, 200)]
    rest = [words(k, 80) for k in range(10, 20)]
    shared = [f"{words(30 + k, 9)} {words(2, 40)} {words(50 + k, 9)}" for k in range(12)]
    return [base, base, *near, *rest, *shared, None, "", " ", "one two", "é" * 120, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clashing", "names") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None)], SCHEMA)


def sets(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_suffix_array():
    pick = np.random.default_rng(0)
    for _ in range(200):
        a = pick.integers(1, 4, pick.integers(0, 40))
        assert suffix_array(a).tolist() == sorted(range(len(a)), key=lambda i: a.tolist()[i:])


@pytest.mark.parametrize("group", [2, 10_000])
def test_repeated_text(spark, texts, group, monkeypatch):
    monkeypatch.setattr(repeated_text, "GROUP_SEGMENTS", group)
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        out = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                out[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        runs = sum(1 for k in range(len(out)) if out[k] and not (k and out[k - 1]))
        wanted[i] = (len(data), sum(out), runs, hashlib.sha256(bytes(b for b, x in zip(data, out) if not x)).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeated_text.without_repeats(docs.repartition(3)).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == wanted


def test_repeated_text_of_odd_rows(docs):
    rows = repeated_text.without_repeats(docs).collect()
    assert len(rows) == docs.count()
    first = [r.n_removed for r in rows if r.doc_id == 0]
    assert len(first) == 2 and len(set(first)) == 1
    assert [r.n_removed for r in rows if r.doc_id is None] == [0]


@pytest.mark.parametrize("block", [3, 512])
def test_near_duplicates(docs, texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r for r in rows}
    groups = [sets(t) for t in texts]
    for i, a in enumerate(groups):
        near = {frozenset(b) for b in groups if a and b and a != b and len(a & b) / len(a | b) >= 0.8}
        assert found[i].n_links == len(near)
        assert found[i].class_id == (0 if i < 5 else i)
    assert found[0].n_copies == 4


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100, 103: 100}


def test_contained_items(spark, docs, texts):
    items = [(1, words(2, 40)), (2, texts[7]), (3, words(99, 30)), (4, None), (5, ""), (6, "one two"), (7, " ".join(texts[0].split()[50:70]))]
    found = {(r.doc_id, r.item_id) for r in contained_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    wanted = {(i, k) for i, t in enumerate(texts) for k, x in items if sets(x) and len(sets(t) & sets(x)) >= 0.8 * len(sets(x))}
    assert {x for x in found if x[0] is not None} == wanted


@pytest.mark.parametrize("limit", [700, 20_000, 1 << 30])
def test_shards_fit(docs, limit):
    rows = shards.assign_shards(docs, limit).collect()
    assert len(rows) == docs.count()
    held = {}
    for r in rows:
        held.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(sizes) <= limit or sum(s > 0 for s in sizes) == 1 for sizes in held.values())
    assert limit < 1 << 30 or len(held) == 1


def test_quality(spark):
    # Made-up texts: shouting stands for poor quality, one word for a toxic text.
    rows = []
    for i in range(600):
        text = words(i, 60)
        rows.append((i, text.upper() if i % 5 == 0 else text + " scoundrel" if i % 7 == 0 else text, f"s{i % 3}", "en"))
    schema = "doc_id bigint, text string, source string, lang string"
    table = spark.createDataFrame([*rows, (None, None, None, None), (700, "", "s1", None)], schema)
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 7 == 0 and i % 5 != 0)) for i in range(400)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id: r.keep for r in judged_documents(table, labels).collect()}
    assert len(kept) == 602 and not kept[700]
    right = [kept[i] == (i % 5 != 0 and i % 7 != 0) for i in range(400, 600)]
    assert sum(right) / len(right) > 0.95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id bigint, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert shards.assign_shards(none).count() == 0
    assert contained_items(none, items).count() == 0
    assert contained_items(docs, items.limit(0)).count() == 0
