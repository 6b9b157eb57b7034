"""The prefix trie against a plain one built from whole conversations.

All conversations here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from reelcount.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations):
    """The nodes of a trie built by brute force from ``id -> [(role, text)]``."""
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for k in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:k])].append((c, k == len(conversations[c])))
    for p in members:
        if p:
            children[p[:-1]].append(p)
    saved, leaves = {}, {}
    for p in sorted(members, key=len, reverse=True):
        own = len(p[-1][1].split()) if p else 0
        saved[p] = (len(members[p]) - 1) * own + sum(saved[k] for k in children[p])
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
    return Counter(
        (members[p][0][0], len(p), members[p[:-1]][0][0] if p else None, len(members[p]),
         len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c, end in members[p] if end).encode()).hexdigest())
        for p in members)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    out = {c: [(rng.choice(["user", "bot"]), rng.choice(["yes", "no it is", ""]))
               for _ in range(rng.randint(1, 7))] for c in range(100, 180)}
    out |= {c: [("user", "hello there"), ("bot", "hi")] for c in range(5, 60)}
    out[3] = [("user", f"line {i}") for i in range(9000)]
    out[2] = out[3][:8000] + [("user", "other end")]
    return out | {1: [], 900: []}


def nodes(spark, conversations):
    rows = [(c, i * 3 - 1 if i else None, r or None, t or None, "x")
            for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return Counter(tuple(r) for r in trie.conversation_trie(
        spark.createDataFrame(rows, SCHEMA), ids).collect())


def test_equals_plain_trie(spark, conversations):
    assert nodes(spark, conversations) == plain(conversations)


def test_a_full_sketch_changes_nothing(spark, conversations, monkeypatch):
    counted = trie.counted_once
    monkeypatch.setattr(trie, "counted_once", lambda rows: tuple(
        x * 0 if i == 0 else x for i, x in enumerate(counted(rows))))
    assert nodes(spark, conversations) == plain(conversations)


def test_conversations_without_turns_and_none_at_all(spark):
    assert nodes(spark, {4: [], 6: []}) == plain({4: [], 6: []})
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
