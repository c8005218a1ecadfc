"""Near-duplicate groups against all pairs of shingle sets. Texts are made up for the tests."""

import random
import re

import pytest

from parcelspark.llm import near_duplicates as N
from parcelspark.sources.tables import read_table


def shingles(text, n):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set()


def all_pairs(docs, n):
    """Smallest linked id and set size of each document."""
    sets = [shingles(text, n) for _, text in docs]
    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    names = list(range(len(docs)))

    def find(x):
        while names[x] != x:
            names[x] = names[names[x]]
            x = names[x]
        return x

    for i, s in enumerate(sets):
        common = {}
        for x in s:
            for j in holders[x]:
                if j < i:
                    common[j] = common.get(j, 0) + 1
        for j, k in common.items():
            if 100 * k >= 80 * (len(s) + len(sets[j]) - k):
                names[find(i)] = find(j)
    first = {}
    for i, (doc, _) in enumerate(docs):
        first[find(i)] = min(first.get(find(i), doc), doc)
    return {doc: (len(sets[i]), first[find(i)]) for i, (doc, _) in enumerate(docs)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_registered_columns_match_all_pairs(spark, request, which):
    tables = request.getfixturevalue(which)
    docs = [(r.doc_id, r.text) for r in read_table(spark, tables, "documents", ["doc_id", "text"]).collect()]
    rows = N.near_duplicate_documents(spark, tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == all_pairs(docs, 4)
    assert len(rows) == len(docs) and all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_a_large_family_around_one_text_is_one_group(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    docs = [(0, " ".join(base))]
    for i in range(1, 1200):
        edits = rng.choice([0.002, 0.01, 0.02, 0.04])
        docs.append((i, " ".join(w if rng.random() > edits else f"x{rng.random()}" for w in base)))
    want = {doc: name for doc, (_, name) in all_pairs(docs, 4).items()}
    groups = N.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=4)
    got = {r.doc_id: r.component_id for r in groups.collect()}
    assert sum(name == 0 for name in want.values()) > 900
    assert got == want


def copies_without_an_original():
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    edits = [0.02, 0.025, 0.03, 0.035] * 125
    return [(i, " ".join(w if rng.random() > share else f"x{rng.random()}" for w in base)) for i, share in enumerate(edits)]


def test_near_copies_without_an_original_lose_no_link(spark):
    docs = copies_without_an_original()
    want = {doc: name for doc, (_, name) in all_pairs(docs, 4).items()}
    groups = N.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=4)
    assert {r.doc_id: r.component_id for r in groups.collect()} == want
    assert 100 < len(set(want.values())) < 250


def test_pairs_across_components_are_made_once(spark, monkeypatch):
    """Most of these pairs share a dozen lists."""
    made, pairs_of = [], N.pairs_of

    def counted(joined):
        pairs = pairs_of(joined)
        made.append((joined.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(N, "pairs_of", counted)
    N.group_near_duplicates(spark.createDataFrame(copies_without_an_original(), "doc_id long, text string"), shingle_words=4)
    rows, pairs = made[-1]
    assert rows == pairs > 0


def test_one_of_each_group_stays_when_near_copies_are_dropped(spark):
    docs = copies_without_an_original()
    want = {name for _, name in all_pairs(docs, N.SHINGLE_WORDS).values()}
    kept = N.drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)
