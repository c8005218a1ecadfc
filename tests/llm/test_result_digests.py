"""Whole results over the tables with odd rows, digests included, against plain Python."""

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import pytest
import tiktoken

from parcelspark.llm import bpe, decontaminate, host_trust, line_dedup, quality, warc

WHITE = " \t\n\x0b\x0c\r"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def lower(text: str) -> str:
    """``text`` with only A-Z changed."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def rows(tables: str, name: str, *columns: str) -> list[tuple]:
    df = pd.read_parquet(os.path.join(tables, f"{name}.parquet"), columns=list(columns)).astype(object)
    return list(df.where(df.notna(), None).itertuples(index=False, name=None))


def result(df, *columns: str) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def documents(odd):
    return [(doc, text or "") for doc, text in rows(odd, "documents", "doc_id", "text")]


def test_token_ids_are_those_of_a_public_tokenizer(spark, odd, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for doc, text in documents:
        ids = plain.encode_ordinary(text)
        want[doc, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text.encode())] += 1
    assert result(bpe.document_tokens(spark, odd), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_contamination_lists_every_item(spark, odd, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    holders = defaultdict(set)
    for item, text in rows(odd, "benchmark", "item_id", "text"):
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            holders[tuple(w[i : i + 10])].add(item)
    sizes = {len(w) for w in holders}
    want = Counter()
    for doc, text in documents:
        w = words(text)
        hit, items = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if found := holders.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        items = sorted(str(i) for i in items if i is not None)
        want[doc, len(w), len(hit), len(items), sha256(",".join(items).encode()), bool(hit)] += 1
    got = decontaminate.document_contamination(spark, odd)
    assert result(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_lines_are_dropped_from_all_but_the_last(spark, odd, documents):
    def key(line):
        return lower(line.strip(WHITE))

    holders = defaultdict(list)
    for doc, text in documents:
        for k in {key(line) for line in text.split("\n")}:
            if len(k) >= 40:
                holders[k].append(doc)
    last = {k: max(docs) for k, docs in holders.items() if len(docs) >= 5}
    want = Counter()
    for doc, text in documents:
        lines = text.split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        want[doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode())] += 1
    assert result(line_dedup.documents_without_repeated_lines(spark, odd), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want


def test_quality_figures(spark, odd, documents):
    want = Counter()
    for doc, text in documents:
        words = re.findall(f"[^{WHITE}]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if line.strip(WHITE))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[doc, len(words), sum(map(len, words)), symbols, sum(n - 1 for n in lines.values()), len(repeated), failed] += 1
    got = quality.document_quality(spark, odd)
    assert result(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert got.filter("base_failed and kept").count() == 0


def test_url_rules_decide_by_the_longest_that_fits(spark, odd):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

    @lru_cache(None)
    def judged(url):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups() if "://" in (url or "") else ("", "")
        host = lower(host)
        fits = []
        for rule in rules:
            at, below = rule.split("/", 1)
            if f".{host}".endswith(f".{at}") and path.startswith(f"/{below}"):
                fits.append(rule)
        rule = max(fits, key=len, default=None)
        return host, path, rule, rules.get(rule)

    got = host_trust.judged_pages(spark, odd).collect()
    want = Counter((page, *judged(url)) for page, url in rows(odd, "pages", "page_id", "url"))
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got) == want
    assert {r.verdict for r in got} <= {"allow", "block"}


def test_archived_pages_refer_to_the_first_of_equal_payloads(spark, odd):
    pages = [(page, (html or "").encode()) for page, html in rows(odd, "pages", "page_id", "html")]
    first = {}
    for page, payload in pages:
        first[payload] = min(page, first.get(payload, page))
    got = warc.archived_pages(spark, odd).collect()
    want = Counter((page, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), first[p]) for page, p in pages)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.page_id if r.refers_to is None else r.refers_to) for r in got) == want
    assert all((r.record_type == "response") == (r.refers_to is None) for r in got)
    assert {r.payload_digest for r in got if r.record_type == "response"} == {r.payload_digest for r in got}
