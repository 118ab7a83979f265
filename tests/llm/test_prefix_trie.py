"""The tree of shared turns against one built from whole sequences."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from chartline.llm import prefix_trie
from chartline.llm.prefix_trie import SlotTable, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def tree(conversations):
    members, children, rows = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [rows[child] for child in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(row[6] for row in below)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(row[5] for row in below) or 1
        rows[node] = (min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


# Made-up turns, many of which start several conversations; some have no role or text.
def made_up():
    rng = random.Random(4)
    turns = [("user", "héllo"), ("user", ""), ("assistant", "well"), (None, "well"), ("user", None), ("tool", "x" * 3000)]
    told = {conv_id: [rng.choice(turns[: rng.randrange(1, 7)]) for _ in range(rng.randrange(7))] for conv_id in range(-3, 90)}
    return told | {conv_id: told[1][:] for conv_id in range(200, 230)} | {500: [turns[0]] * 40}


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_the_tree_of_sequences(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    told = made_up()
    rows = [(conv_id, number or None, role, text, 1) for conv_id, turns in told.items() for number, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id bigint, turn bigint, role string, text string, depth int")
    conversations = spark.createDataFrame([(conv_id,) for conv_id in [*told, None, 1]], "conv_id bigint")
    found = conversation_trie(turns.repartition(5), conversations)
    assert found.columns == COLUMNS
    plain = {conv_id: [(role or "", text or "") for role, text in turns] for conv_id, turns in told.items()}
    assert sorted(map(tuple, found.collect()), key=str) == tree(plain)
    assert conversation_trie(turns.limit(0), conversations.limit(0)).count() == 0


def test_slots():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:100, 0] = 7
    table = SlotTable(keys[:3000])
    assert sorted(table.slots(keys[:3000])) == list(range(3000))
    assert (table.slots(keys[3000:]) == -1).all()
    assert (SlotTable(keys[:0]).slots(keys) == -1).all()
