"""Near-duplicate documents by SimHash fingerprints.

Every bit of a fingerprint is the majority of that bit over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Fingerprints that differ
in at most ``DISTANCE`` bits are linked.

* A fingerprint is cut into ``BLOCKS`` blocks. Wherever at most ``DISTANCE`` bits differ,
  all but ``DISTANCE`` blocks are equal, so a close pair meets under one of the ways to
  choose these. Fingerprints are joined on them and the pairs' bits are counted.
* In each such list, sorted, neighbours that are close are linked first. That takes one row
  for each entry and joins most of a family of near-copies. Lists whose entries are all in
  one component by then need nothing more; in the others, pairs across components are compared.
* Entries of a mixed list of more than ``PAIRED`` aren't paired. Two fingerprints are at most
  ``DISTANCE`` bits apart exactly when some value is at most half as far from both; so each
  posts all values that near to it, and those that share a value are linked in a chain. There
  are ``PAIRED`` such values, so no fingerprint costs more than that many steps in a list.

With 7 blocks a key has 27 bits. Beyond a billion documents choose more blocks, or chance
alone fills the keys: 8 blocks give 32 bits under 70 keys, 10 blocks 38 bits under 210.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import written
from parcelspark.llm.words import VISIBLE, Texts, find_words, text_slices
from parcelspark.operators.components import connected_components
from parcelspark.sources.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
BITS = 64
DISTANCE = 4
BLOCKS = 7
# Values at most half of ``DISTANCE`` bits from a fingerprint.
PAIRED = sum(comb(BITS, n) for n in range(DISTANCE // 2 + 1))
# Shingles whose bits are counted at a time.
COUNTED = 1 << 15


def shingle_hashes(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``n`` words joined by single spaces, and how many each text has.

    A text of fewer words is one run; one without words has none.
    """
    words = find_words(texts, VISIBLE, lower=True)
    lengths = words.ends - words.starts
    # All words with one space after each: a run of words is then one slice.
    at = np.concatenate(([0], np.cumsum(lengths + 1)))
    joined = np.full(at[-1], ord(" "), np.uint8)
    source = np.arange(lengths.sum()) + np.repeat(words.starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) if len(lengths) else np.empty(0, int)
    joined[np.arange(len(source)) + np.repeat(np.arange(len(lengths)), lengths)] = words.texts.data[source]

    runs = np.where(words.counts >= n, words.counts - n + 1, np.minimum(words.counts, 1))
    first = np.arange(runs.sum()) + np.repeat(words.first[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs)
    last = np.minimum(first + n, np.repeat(words.first[1:], runs))
    buffer = joined.tobytes()
    ends = zip(at[first].tolist(), (at[last] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in ends), np.uint64, len(first))
    return hashes, runs


def majority_bits(hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each text the bits set in over half of its hashes, as one number."""
    ones = np.zeros((len(runs), BITS), np.int64)
    owner = np.repeat(np.arange(len(runs)), runs)
    for i in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[i : i + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, starts = np.unique(owner[i : i + COUNTED], return_index=True)
        ones[texts] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > runs[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of ``text`` as a bigint; 0 for a text without words."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [majority_bits(*shingle_hashes(part, shingle_words)) for _, part in text_slices(texts)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    return simhash(text)


def block_keys(value: Column, blocks: int = BLOCKS) -> Column:
    """``(way, bits)`` for each way to choose the blocks that a close fingerprint has as well."""
    cuts = [round(BITS * i / blocks) for i in range(blocks + 1)]
    keys = []
    for way, chosen in enumerate(combinations(range(blocks), blocks - DISTANCE)):
        mask = np.array([sum(1 << bit for block in chosen for bit in range(cuts[block], cuts[block + 1]))], np.uint64)
        keys.append(F.struct(F.lit(way).alias("way"), value.bitwiseAND(F.lit(int(mask.view(np.int64)[0]))).alias("bits")))
    return F.array(*keys)


def nearby_values(value: Column) -> Column:
    """All values that differ from ``value`` in at most half of ``DISTANCE`` bits."""
    flips = [sum(1 << bit for bit in bits) for n in range(DISTANCE // 2 + 1) for bits in combinations(range(BITS), n)]
    return F.transform(F.lit(np.array(flips, np.uint64).view(np.int64)), lambda flip: value.bitwiseXOR(flip))


def close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= DISTANCE


def close_links(fingerprints: DataFrame, blocks: int = BLOCKS, paired: int = PAIRED) -> DataFrame:
    """``(a, b)`` links between close ``fingerprints`` (node, all different).

    Not every close pair is listed, but every one is connected through links.
    """
    posted = fingerprints.select("node", F.inline(block_keys(F.col("node"), blocks)))
    key = ["way", "bits"]
    sizes = written(posted.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "block-sizes")
    posted = written(posted.join(sizes, key), "shared-blocks")

    before = F.lag("node").over(Window.partitionBy(*key).orderBy("node"))
    neighbours = written(posted.select(before.alias("a"), F.col("node").alias("b")).filter(close("a", "b")).distinct(), "close-neighbours")
    return neighbours.unionAll(links_across(posted, connected_components(neighbours), paired))


def links_across(posted: DataFrame, components: DataFrame, paired: int) -> DataFrame:
    """Links that connect all close entries of one list (way, bits) that are in different ``components``."""
    key = ["way", "bits"]
    entries = posted.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    entries = written(entries, "block-entries")
    mixed = entries.groupBy(*key).agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    entries = written(entries.join(mixed.select(*key), key), "mixed-blocks")

    few = entries.filter(F.col("n") <= paired)
    a, b = (few.select(*key, F.col("node").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    pairs = a.join(b, key).filter("a < b and in_a != in_b").filter(close("a", "b")).select("a", "b")

    many = entries.filter(F.col("n") > paired).select("node").distinct()
    near = many.select("node", F.explode(nearby_values(F.col("node"))).alias("value"))
    chain = near.select(F.lag("node").over(Window.partitionBy("value").orderBy("node")).alias("a"), F.col("node").alias("b"))
    return pairs.unionAll(chain.filter("a is not null")).distinct()


def group_by_fingerprint(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, blocks: int = BLOCKS
) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` is a bigint; ``component_id`` is the smallest id that links between
    close fingerprints lead to. Words are split at ASCII white space and compared with A-Z
    in lower case. Texts without words, null ones included, have fingerprint 0 and are
    linked like any others. Repeated rows are copies. Rows without an id are grouped but
    never name a component that has an id. Other columns of ``docs`` are ignored, and an
    empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col).cast("string"), shingle_words).alias("node"))
    docs = written(docs, "fingerprints")
    nodes = written(docs.groupBy("node").agg(F.min("id").alias("id")), "distinct-fingerprints")
    names = nodes.join(connected_components(close_links(nodes.select("node"), blocks)), "node", "left")
    names = written(names.select("node", "id", F.coalesce("component", "node").alias("component")), "fingerprint-groups")
    first = names.groupBy("component").agg(F.min("id").alias("component_id"))
    names = written(names.join(first, "component").select("node", "component_id"), "fingerprint-names")
    return docs.join(names, "node").select(F.col("id").alias(id_col), F.col("node").alias("fingerprint"), "component_id")


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, in hexadecimal, and the group of near-copies it is in."""
    groups = group_by_fingerprint(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
