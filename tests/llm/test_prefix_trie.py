"""The prefix trie against one built from nested dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[tuple(conversations[key][:depth])].append(key)
    below = lambda node: [m for m in members if m[: len(node)] == node]
    children = Counter(m[:-1] for m in members if m)
    rows = []
    for node, keys in members.items():
        ends = ",".join(str(k) for k in keys if len(conversations[k]) == len(node))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below(node) if m)
        rows.append((
            keys[0], len(node), members[node[:-1]][0] if node else None, len(keys), children[node],
            sum(m not in children for m in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def test_trie_of_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", 3)
    rng = random.Random(4)
    said = ["", "a b", "a  b c"]  # made up
    conversations = {k: [(rng.choice("ua"), rng.choice(said)) for _ in range(rng.randrange(6))] for k in range(-3, 150)}
    conversations |= {k: [("u", "hello there")] * 3 for k in range(200, 300)}  # a third are copies
    conversations[301] = [("u", "on and on")] * 500
    rows = [(k, None if i == 0 else i, r, t or None) for k, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "u", "nobody's"))
    table = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("x"))
    keys = spark.createDataFrame([(k,) for k in [*conversations, 5, None]], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie.build(table, keys).collect()), key=str) == by_hand(conversations)


def test_no_conversation_and_only_one_without_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefix_trie.build(turns, turns).count() == 0
    keys = spark.createDataFrame([(7,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie.build(turns, keys).collect()] == by_hand({7: []})


def test_slots_are_minimal_and_tell_strangers():
    rng = np.random.default_rng(3)
    digests = rng.integers(0, 2**64, (5000, 2), np.uint64)
    digests[::2, 0] = 7  # half of one word alike
    table = prefix_trie.SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
