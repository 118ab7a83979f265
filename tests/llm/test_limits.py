"""Rows at the limits of the corpus operators: full directories, few tokens, extreme numbers, short items."""

import random
from collections import Counter

import numpy as np

from chartline.llm import shards
from chartline.llm.decontaminate import contained_items
from chartline.llm.neighbours import nearest_vectors
from chartline.llm.secrets import find_secrets


def test_shards_below_the_directory(spark, monkeypatch):
    monkeypatch.setattr(shards, "MOST_BITS", 3)
    docs = spark.createDataFrame([(i, "x" * (20 + i % 30)) for i in range(100)] + [(7, "y" * 60)] * 4, "doc_id bigint, text string")
    rows = shards.assign_shards(docs, max_bytes=100).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row.doc_id for row in docs.collect())
    held = Counter()
    for row in rows:
        held[row.shard] += row.n_bytes
    assert max(held.values()) <= 100


def test_secrets_among_few_other_tokens(spark):
    # Made-up keys in made-up sentences, without any word that names them.
    chance = random.Random(3)
    keys = ["ghp_" + "".join(chance.choices("ABCDEFGHJKLMNPQRSTabcdefghijkmnpqrst23456789", k=36)) for _ in range(20)]
    texts = [f"We met at noon. {key} and then we left." for key in keys] + ["See docs/guide/first-steps/index.html for more.", "A plain text.", None]
    rows = {row.doc_id: row for row in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    found = [i for i, key in enumerate(keys) if rows[i].spans == f"learned:16:{16 + len(key)}"]
    assert len(found) >= 18 and not any(rows[i].spans for i in range(20, 23))


def test_neighbours_of_extreme_vectors(spark):
    chance = np.random.default_rng(2)
    for size in (1e-170, 1e-25, 1e20, 1e160):
        points = size * chance.normal(size=(30, 4))
        vectors = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "vec_id bigint, embedding array<double>")
        rows = nearest_vectors(vectors, vectors.where("vec_id < 5"), 3).collect()
        gaps = np.linalg.norm(points[:5, None] / size - points / size, axis=2)
        gaps[np.arange(5), np.arange(5)] = np.inf
        assert {(row.query_id, row["rank"]): row.vec_id for row in rows} == {(q, r + 1): v for q in range(5) for r, v in enumerate(gaps[q].argsort()[:3])}
        assert all(abs(row.score / size - gaps[row.query_id, row.vec_id]) < 1e-9 for row in rows)


def test_short_items_inside_long_texts(spark):
    items = ["Who is it", "yes", "one two three four", "", None, "a b c d e f", "!"]
    docs = ["so who IS it then", "yes", "zero one two three four five", "who is  it", "x a b c d e f y", "", None, "a b c d"]
    found = contained_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    )
    assert {tuple(row)[:3] for row in found.collect()} == {(0, 0, 3), (1, 1, 1), (2, 2, 4), (3, 0, 3), (4, 5, 6)}
