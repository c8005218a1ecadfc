"""SimHash groups against all pairs of fingerprints. Texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from parcelspark.llm import simhash
from parcelspark.sources.tables import read_table

SCHEMA = "doc_id long, text string, node string"


def plain_fingerprint(text, n=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lower)
    runs = [" ".join(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints, ids):
    """Smallest id reachable over fingerprints at most 4 bits apart, by comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    names = np.array(ids)
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 4) for v in values]
    while True:
        after = np.array([names[n].min() for n in near])
        if (after == names).all():
            return names.tolist()
        names = after


def grouped(df):
    return sorted((r.doc_id, r.fingerprint, r.component_id) for r in df.collect())


def expected(docs):
    prints = [plain_fingerprint(text) for _, text in docs]
    names = plain_components(prints, [i for i, _ in docs])
    return sorted((i, f"{p:016x}", name) for (i, _), p, name in zip(docs, prints, names))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_registered_columns_match_all_pairs(spark, request, which):
    tables = request.getfixturevalue(which)
    docs = [(r.doc_id, r.text) for r in read_table(spark, tables, "documents", ["doc_id", "text"]).collect()]
    assert grouped(simhash.documents_by_fingerprint(spark, tables)) == expected(docs)


def test_a_family_of_near_copies_and_odd_texts(spark):
    rng = random.Random(5)
    base = [f"word{rng.randrange(5000)}" for _ in range(300)]
    docs = [(i + 100, " ".join(w if rng.random() > 0.012 else f"x{rng.random()}" for w in base)) for i in range(700)]
    docs += [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one\n"), (6, "a b  C"), (6, "a b  C"), (7, "É   d e f"), (8, "w " * 200_000)]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA)
    got = simhash.group_by_fingerprint(df)
    rows = sorted((r.doc_id, f"{r.fingerprint & (1 << 64) - 1:016x}", r.component_id) for r in got.collect())
    assert rows == expected(docs)
    sizes = {}
    for _, _, name in rows:
        sizes[name] = sizes.get(name, 0) + 1
    assert max(sizes.values()) > 100


def test_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d e", "x"), (9, "a b c d e", "x"), (None, "z", "x")], SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.group_by_fingerprint(rows).collect())
    assert got == [(0, 0), (0, 9), (9, 9)]
    assert simhash.group_by_fingerprint(rows.limit(0)).count() == 0


def a_family_of_fingerprints(spark):
    rng = random.Random(7)
    values = {sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7))) for _ in range(400)}
    return spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "node long"), sorted(values)


@pytest.mark.parametrize("paired", [simhash.PAIRED, 5])
def test_links_of_a_family_connect_all_close_pairs(spark, paired):
    nodes, values = a_family_of_fingerprints(spark)
    links = simhash.close_links(nodes, paired=paired)
    names = {r.node: r.component for r in simhash.connected_components(links).collect()}
    groups = {}
    for v, name in zip(values, plain_components(values, range(len(values)))):
        node = v - (v >> 63 << 64)
        groups.setdefault(name, set()).add(names.get(node, node))
    assert all(len(found) == 1 for found in groups.values())
    assert len(set.union(*groups.values())) == len(groups) > 1


def test_a_family_is_linked_by_few_rows_for_each_member(spark):
    """Every two of these are close, so all pairs would be 60 links for each."""
    values = [0] + [1 << bit for bit in range(63)] + [3 << bit for bit in range(57)]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "node long"))
    assert links.count() <= 10 * len(values)
