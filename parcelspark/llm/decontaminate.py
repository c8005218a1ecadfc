"""Benchmark passages in training documents, found by winnowing.

A benchmark passage is matched in windows of ten words. Each window is represented
by the smallest hash of the k-word runs inside it, so two texts that share a window
share its fingerprint. Documents post only windows whose fingerprint the benchmark
has; the join is on fingerprint and the window's words, so a hit is exact, and
neighbouring hits join into the whole shared span.

The benchmark's fingerprints are first drawn into a bit set of fixed size, which
every task gets. It only saves posting windows that cannot match: when a very large
benchmark fills it, more windows reach the join and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import written
from parcelspark.llm.words import ALNUM, Words, find_words, mix, text_slices
from parcelspark.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Size of the bit set of benchmark fingerprints: 2^25 bits, 4 MB.
FILTER_BITS = 25


def fingerprints(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of each window of ``n`` words: its smallest k-gram hash."""
    k = min(GRAM_WORDS, n)
    at, grams = words.windows(k)
    every = np.full(len(words.hashes), ~np.uint64(0))
    every[at] = mix(grams ^ np.uint64(n))
    m = len(words.hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = every[:m].copy()
    for j in range(1, n - k + 1):
        np.minimum(least, every[j : j + m], out=least)
    whole = np.flatnonzero(words.doc[:m] == words.doc[n - 1 :])
    return whole, mix(least[whole])


def _window_text(words: Words, at: int, n: int) -> bytes:
    return b" ".join(words.texts.data[s:e].tobytes() for s, e in zip(words.starts[at : at + n], words.ends[at : at + n]))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(fingerprint, n, words, items)``: each distinct window and the items that hold it."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                words = find_words(texts, ALNUM, lower=True)
                out: list[tuple] = []
                for n in range(1, window + 1):
                    at, prints = fingerprints(words, n)
                    fits = (words.counts[words.doc[at]] == n) | (n == window)
                    for a, p in zip(at[fits].tolist(), prints[fits].astype(np.int64).tolist()):
                        out.append((batch.column(0)[row + int(words.doc[a])].as_py(), p, n, _window_text(words, a, n)))
                if out:
                    item, prints, sizes, text = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item, pa.string()), pa.array(prints, pa.int64()), pa.array(sizes, pa.int32()), pa.array(text, pa.binary())],
                        ["item", "fingerprint", "n", "words"],
                    )

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    found = items.mapInArrow(windows, "item string, fingerprint bigint, n int, words binary")
    return found.groupBy("fingerprint", "n", "words").agg(F.collect_set("item").alias("items"))


def fingerprint_filter(windows: DataFrame) -> dict[int, np.ndarray]:
    """Per window size, a bit set of the fingerprints in ``windows``; bounded by ``FILTER_BITS``."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    bits = (
        windows.groupBy("n", F.floor(slot / 64).cast("int").alias("at"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))).alias("bits"))
        .toPandas()
    )
    filters = {}
    for n, part in bits.groupby("n"):
        filters[int(n)] = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        filters[int(n)][part["at"]] = part["bits"]
    return {n: f.view(np.uint64) for n, f in filters.items()}


def _candidates(filters) -> Callable:
    """UDF: number of words of each text, and its windows whose fingerprint ``filters`` holds."""
    hit = pa.struct([("fingerprint", pa.int64()), ("n", pa.int32()), ("words", pa.binary()), ("at", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<n_words: bigint, hits: array<struct<fingerprint: bigint, n: int, words: binary, at: array<int>>>>")
    def candidates(texts: pa.Array) -> pa.Array:
        counts, hits = [np.empty(0, np.int64)], []
        for _, part in text_slices(texts):
            words = find_words(part, ALNUM, lower=True)
            counts.append(words.counts)
            found: list[dict] = [{} for _ in range(len(part))]
            for n, bits in filters.value.items():
                at, prints = fingerprints(words, n)
                slot = prints >> np.uint64(64 - FILTER_BITS)
                maybe = (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                for a, p in zip(at[maybe].tolist(), prints[maybe].astype(np.int64).tolist()):
                    doc = int(words.doc[a])
                    found[doc].setdefault((p, n, _window_text(words, a, n)), []).append(a - int(words.first[doc]))
            hits += [[dict(fingerprint=p, n=n, words=w, at=at) for (p, n, w), at in f.items()] for f in found]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(hits, pa.list_(hit))], ["n_words", "hits"])

    return candidates


def join_spans(hits: pa.Array) -> pa.Array:
    """Hits of each document, ``(n, at)``, joined to word ranges that neither touch nor overlap."""
    out = []
    for doc in hits.to_pylist():
        spans: list[dict] = []
        for start, end in sorted((a, a + h["n"]) for h in doc or [] for a in h["at"]):
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(end, spans[-1]["end"])
            else:
                spans.append({"start": start, "end": end})
        out.append(spans)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """What each row of ``docs`` holds of the benchmark: ``(<id_col>, n_words, n_hit, spans, items)``.

    n_hit counts the words inside a window that some item has; spans are those words
    as ``[start, end)`` word ranges; items are the sorted ids of the items found.
    Words are runs of letters, digits and non-ASCII characters, compared with A-Z in
    lower case. An item shorter than ``window`` words counts as one window; an item
    or document without words never matches. Each row is judged by itself, repeated
    rows too, and gives one row. Items without an id are found, but not listed.
    """
    windows = written(benchmark_windows(benchmark, item_id_col, item_text_col, window), "benchmark-windows")
    filters = docs.sparkSession.sparkContext.broadcast(fingerprint_filter(windows))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _candidates(filters)(F.col(text_col).cast("string")).alias("f")
    )
    # Rows without a candidate get a key of their own, so they do not meet in one task.
    posted = found.select("row", "id", "f.n_words", F.explode_outer("f.hits").alias("hit")).select(
        "row",
        "id",
        "n_words",
        "hit",
        F.coalesce("hit.fingerprint", F.xxhash64("row")).alias("fingerprint"),
        F.coalesce("hit.n", F.lit(0)).alias("n"),
        F.coalesce("hit.words", F.lit(b"")).alias("words"),
    )
    matched = posted.join(windows, ["fingerprint", "n", "words"], "left")
    hit = F.when(F.col("items").isNotNull(), F.struct("hit.n", "hit.at"))
    per_doc = matched.groupBy("row").agg(
        F.first("id").alias(id_col),
        F.first("n_words").alias("n_words"),
        F.collect_list(hit).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    spans = F.arrow_udf(join_spans, "array<struct<start: int, end: int>>")(F.col("hits"))
    return per_doc.withColumn("spans", spans).select(id_col, "n_words", n_hit.alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged.

    Rows that share an id go together; rows without an id stay.
    """
    found = find_contamination(docs, benchmark, id_col, text_col).filter("n_hit > 0").select(F.col(id_col).alias("found_id"))
    return docs.join(found, docs[id_col] == found["found_id"], "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
