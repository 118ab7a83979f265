"""Byte-level BPE against the tokenizer library, over a small table of ranks."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from chartline.llm.byte_pairs import PATTERN, EncodedText, PairCoder, token_digests

#: Joined in this order; "he" and "in" compete with later pairs.
JOINS = ["in", " t", "th", "er", " a", "he", "ing", " th", " the", "aa", "aaaa", "ther", "\n\n", "  ", "é", "'s", "nn", "inn", "--", "----"]
PARTS = ["a", "aaaaa", "the", "ing", "inner", "'s", "'re", "'", "r", "e", " ", "  ", "\n", "\n\n", "\t", " ", "é", "漢", "12", "-----", "😀", "\x1c"]


@pytest.fixture(scope="module")
def ranks():
    return {token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *(join.encode() for join in JOINS)])}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("small", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up(rng, most):
    return "".join(rng.choice(PARTS) for _ in range(rng.randrange(most)))


def test_equals_the_library(ranks, library):
    rng, coder = random.Random(1), PairCoder(ranks)
    texts = ["", " ", "the thing", " the", "the  thing ", *(made_up(rng, 30) for _ in range(2000)), "ther" * 5000]
    coded = coder.encode_all([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coded] == [library.encode_ordinary(text) for text in texts]
    assert [coder.decode(ids).decode() for ids in coded] == texts


def test_edits_and_appends(ranks, library):
    rng, coder = random.Random(2), PairCoder(ranks)
    for _ in range(500):
        text = made_up(rng, 20)
        encoded = EncodedText(coder, text)
        for _ in range(5):
            start = rng.randrange(len(text) + 1)
            end, new = min(len(text), start + rng.randrange(6)), made_up(rng, 5)
            if rng.random() < 0.3:
                encoded.append(new)
                text += new
            else:
                encoded.replace(start, end, new)
                text = text[:start] + new + text[end:]
            assert (encoded.text, encoded.ids) == (text, library.encode_ordinary(text))


def test_an_edit_leaves_the_rest_of_a_long_word(ranks, library):
    rng, coder = random.Random(3), PairCoder(ranks)
    encoded = EncodedText(coder, "".join(rng.choice("aehinrt") for _ in range(5000)))
    found, extend = [], coder.extend
    coder.extend = lambda last, *rest: (found.append(len(last)), extend(last, *rest))[1]
    encoded.replace(2500, 2503, "th")
    assert encoded.ids == library.encode_ordinary(encoded.text)
    assert found == [2500]


def test_documents(spark, ranks, library, tmp_path):
    path = tmp_path / "small.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(token) + b" %d" % rank for token, rank in ranks.items()))
    texts = [None, "", "the inner thing's", "the inner thing's", "a  b \n c", "the\n\n\tend ", "\x00 0"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id bigint, text string, ids string")
    expected = set()
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), (text or "").encode())]
        expected.add((i, len(ids), *digests))
    assert set(map(tuple, token_digests(docs, str(path)).collect())) == expected
    assert token_digests(docs.limit(0), str(path)).count() == 0
