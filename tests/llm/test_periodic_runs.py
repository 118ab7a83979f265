"""Runs of repeated words against a comparison of every word at every lag."""

import hashlib
import random
from fractions import Fraction

import pytest

from chartline.llm.periodic_runs import collapsed_documents, run_digests


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng):
    words = []
    for _ in range(rng.randrange(4)):
        group = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        words += group * rng.randrange(1, 7) + [rng.choice("abcdefg") for _ in range(rng.randrange(6))]
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = [None, "", "  ", "a a a a a", "a a a a a a", "A a A a A a A a", "a\xa0a " * 6, "x " * 3000 + "y z " * 3000, "a b c d " * 4 + "a b"]
    return dict(enumerate([*odd, *(made_up(rng) for _ in range(1500)), *["b a a b " * 9] * 3]))


def test_all_runs_are_found(spark, texts):
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts.items()], "doc_id bigint, text string, runs int")
    for row in collapsed_documents(docs).collect():
        words = [word.decode() for word in (texts[row.doc_id] or "").encode().split()]
        runs = all_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in repeated)
        assert (row.n_words, [tuple(run) for run in row.runs], row.collapsed) == (len(words), runs, kept)


def test_digests(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for row in run_digests(docs).collect():
        runs = all_runs((texts[row.doc_id] or "").encode().split())
        most = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        expected = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
        assert tuple(row)[1:7] == (len(runs), *expected, hashlib.sha256(lines.encode()).hexdigest())
    assert run_digests(docs.limit(0)).count() == 0
