"""Prefix tries against a trie of Python dictionaries. Chat turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from parcelspark.llm import prefix_trie as T
from parcelspark.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^ \t-\r]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * words
    out = []
    for path, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        out.append((min(convs), len(path), parent, len(convs), len(children[path]), leaves[path], saved[path], digest))
    return sorted(out, key=str)


def report(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


def ordered(rows):
    turns = defaultdict(list)
    for r in rows:
        turns[r[0]].append((r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    return {c: [t[2:] for t in sorted(ts, key=lambda t: t[:2])] for c, ts in turns.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tables_match_a_plain_trie(spark, request, which):
    rows = read_table(spark, request.getfixturevalue(which), "conversations", ["conv_id", "turn", "role", "text"]).collect()
    # One row for each turn: equal turn numbers have no order that the plain trie knows.
    rows = list({(r.conv_id % 50 if (r.turn or 0) > 1 else r.conv_id, r.turn): tuple(r) for r in rows}.values())
    rows = list({(r[0], r[1]): r for r in rows}.values())
    assert report(T.node_report(spark.createDataFrame(rows, SCHEMA))) == brute(ordered(rows))


def test_copies_long_conversations_and_odd_turns(spark, monkeypatch):
    monkeypatch.setattr(T, "RUN_TURNS", 7)
    monkeypatch.setattr(T, "TRIE_TURNS", 40)
    rng = random.Random(2)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, "user", f"hello {rng.randrange(2)}" if turn else "hi all of you"))
    rows += [(conv, turn, "bot", "same  words\n") for conv in range(200, 260) for turn in range(3)]
    rows += [(conv, turn, "bot", f"long {turn % 5}" if turn < 30 * (conv - 298) else f"own {conv}") for conv in (300, 301) for turn in range(90)]
    rows += [(400, None, None, None), (400, 1, "", "x"), (401, None, "", ""), (402, 1, "a", "bc"), (403, 1, "ab", "c")]
    rng.shuffle(rows)
    everyone = spark.createDataFrame([(i,) for i in (5, 500, 501, None)], "conv_id long")
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost")], SCHEMA)
    assert report(T.node_report(df, everyone)) == brute({**ordered(rows), 500: [], 501: []})


def test_a_conversation_of_very_many_turns(spark):
    rows = [(conv, turn, "user", f"turn {turn}") for conv, length in ((1, 3000), (2, 1500)) for turn in range(length)]
    got = {(r.conv_id, r.depth): r for r in T.node_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 3001 and {r.n_leaves for r in got.values()} == {1}
    assert [got[1, d].saved_tokens for d in (0, 1, 1500, 1501)] == [3000, 3000, 2, 0]
    assert [got[1, d].n_convs for d in (1500, 1501, 3000)] == [2, 1, 1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert T.node_report(none).count() == 0
    only = spark.createDataFrame([(3,), (2,)], "conv_id long")
    assert report(T.node_report(none, only)) == brute({3: [], 2: []})


def test_double_array_keeps_children_apart():
    rng = np.random.default_rng(4)
    trie, level, total = T.DoubleArray(4), np.zeros(1, np.int64), 1
    for _ in range(5):
        pairs = np.unique(np.stack((rng.choice(level, 300), rng.integers(0, 1000, 300)), axis=1), axis=0)
        trie.add_children(pairs[:, 0], pairs[:, 1])
        level = trie.step(pairs[:, 0], pairs[:, 1])
        assert len(np.unique(level)) == len(pairs)
        total += len(pairs)
    assert (trie.check >= 0).sum() == total
