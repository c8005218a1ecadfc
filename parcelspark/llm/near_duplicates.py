"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Documents are compared by their sets of word shingles. Equal sets are one class and
are joined at once; the rest works on one row for each class.

* A signature has ``COORDINATES`` MinHash values, and a class is posted under the first
  ``POSTED`` of them. Two sets with the similarity sought agree in each with a chance of
  four in five, so one pair in 10**11 shares no list. Lists with one entry are skipped.
* First each list's entries are compared with the class whose values are shared most, around
  which copies of one text lie, and with their neighbours in the order of two other values,
  which are likely to agree in more. That joins most of a large group with few rows for each member.
* Then every list that still has entries of several components is compared in full: all
  its pairs across components, so no link between two components is left out. A pair is made
  only in the first list that both classes are in.
* Two marks of each class rule pairs out inside the join. The parity of how many shingles
  fall on each of ``PARITY_BITS`` places differs in no more places than the sets have
  shingles apart, so it never rules out a link. ``PLANES`` bits of all coordinates tell
  unlike long texts apart: similar ones agree in about 51 of 64, and in fewer than
  ``MATCHES`` about once in 10**8 pairs.
* The pairs left are confirmed on the full sets of both texts, the best pair of each class
  first, and joined classes become one component.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import free_name, written
from parcelspark.llm.words import VISIBLE, Words, find_words, mix, text_slices
from parcelspark.operators.components import connected_components
from parcelspark.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
COORDINATES = 64
POSTED = 16
MATCHES = 32
PLANES = 4
PARITY_BITS = 512
NEIGHBOURS = 3

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than ``n`` words is one shingle."""
    at, h = words.windows(n)
    cuts = np.searchsorted(words.doc[at], np.arange(len(words.texts) + 1))
    sets = [np.unique(h[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for doc in np.flatnonzero((words.counts > 0) & (words.counts < n)):
        own = words.hashes[words.first[doc] : words.first[doc + 1]]
        h1 = np.uint64(len(own))
        for x in own:
            h1 = mix(np.array([h1 ^ x]))[0]
        sets[doc] = np.array([h1])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of one set, in blocks so that memory doesn't follow long texts."""
    low = np.full(COORDINATES, ~np.uint64(0))
    for i in range(0, len(shingles), 1 << 14):
        h = shingles[i : i + (1 << 14), None] * _SEEDS
        low = np.minimum(low, (h ^ (h >> np.uint64(31))).min(axis=0))
    return mix(low) >> np.uint64(32)


def posting_keys(signature: np.ndarray) -> np.ndarray:
    """The posted coordinates with their values, each as one number."""
    return (np.arange(POSTED, dtype=np.uint64) << np.uint64(32) | signature[:POSTED]).view(np.int64)


def marks(shingles: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """The lowest ``PLANES`` bits of all coordinates, one number for each bit, then the parity of the set."""
    planes = signature >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
    parity = np.bincount((mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(np.concatenate((planes.ravel(), parity)).astype(np.uint8)).view(np.int64)


def _sketch(n: int):
    @F.arrow_udf("struct<n_shingles: bigint, set_hash: binary, keys: array<bigint>, marks: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, hashes, keys, marked = [], [], [], []
        for _, part in text_slices(texts):
            for s in shingle_sets(find_words(part, VISIBLE, lower=True), n):
                sizes.append(len(s))
                hashes.append(np.array([mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(s * _SEEDS[0])]).tobytes() if len(s) else None)
                coordinates = signature(s)
                keys.append(posting_keys(coordinates) if len(s) else None)
                marked.append(marks(s, coordinates) if len(s) else None)
        numbers = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(keys, numbers), pa.array(marked, numbers)],
            ["n_shingles", "set_hash", "keys", "marks"],
        )

    return sketch


def _similar(n: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = []
        for side in (left, right):
            sets.append([s for _, part in text_slices(side) for s in shingle_sets(find_words(part, VISIBLE, lower=True), n)])
        both = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
        return pa.array([100 * k >= percent * (len(a) + len(b) - k) for k, a, b in zip(both, *sets)], pa.bool_())

    return similar


MARKS = [f"m{i}" for i in range(PLANES + PARITY_BITS // 64)]


def agreeing(x: str, y: str) -> Column:
    """In how many coordinates the bits that postings ``x`` and ``y`` carry are equal."""
    differ = [F.col(f"{x}.{m}").bitwiseXOR(F.col(f"{y}.{m}")) for m in MARKS[:PLANES]]
    return COORDINATES - F.bit_count(reduce(Column.bitwiseOR, differ))


def may_be_similar(x: str, y: str, percent: int) -> Column:
    """False where the marks of postings ``x`` and ``y`` rule out that their sets are similar enough."""
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    parity = reduce(Column.__add__, [F.bit_count(F.col(f"{x}.{m}").bitwiseXOR(F.col(f"{y}.{m}"))) for m in MARKS[PLANES:]])
    apart = F.greatest(parity, F.abs(sizes[0] - sizes[1]))
    return (agreeing(x, y) >= MATCHES) & (apart * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def shared_postings(classes: DataFrame) -> DataFrame:
    """``(node, key, turn, n, n_shingles, m0..)``: entries of all lists with more than one, with the length of their list.

    ``turn`` holds the values of the next two coordinates; entries that agree there are neighbours in its order.
    """
    posted = classes.select("node", "keys", F.posexplode("keys").alias("i", "key"))
    after = [F.col("keys")[(F.col("i") + k) % POSTED].bitwiseAND(F.lit((1 << 32) - 1)) for k in (1, 2)]
    posted = posted.select("node", "key", F.shiftleft(after[0], 32).bitwiseOR(after[1]).alias("turn"))
    lists = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = classes.select("node", "n_shingles", *[F.col("marks")[i].alias(m) for i, m in enumerate(MARKS)])
    return written(posted.join(lists, "key").join(marked, "node"), "postings")


def pairs_of(joined: DataFrame) -> DataFrame:
    """``(a, b, matches)``: each pair of nodes of ``joined`` (x, y) once."""
    pair = joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"), agreeing("x", "y").alias("matches"))
    return pair.distinct()


def leader_pairs(posted: DataFrame, percent: int) -> DataFrame:
    """Pairs of each entry with the leader of its list."""
    shared = posted.groupBy("node").agg(F.sum("n").alias("shared"))
    leaders = posted.select("key", "node").join(shared, "node").groupBy("key").agg(F.max(F.struct("shared", "node"))["node"].alias("node"))
    leaders = leaders.join(posted, ["key", "node"])
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") != F.col("y.node"))
    return pairs_of(posted.alias("x").join(leaders.alias("y"), near & may_be_similar("x", "y", percent)))


def neighbour_pairs(posted: DataFrame, percent: int) -> DataFrame:
    """Pairs of each entry with the ``NEIGHBOURS`` before it in its list."""
    entry = F.struct("node", "n_shingles", *MARKS)
    order = Window.partitionBy("key").orderBy("turn", "node")
    before = F.array(*[F.lag(entry, k).over(order) for k in range(1, NEIGHBOURS + 1)])
    return pairs_of(posted.select(entry.alias("x"), before.alias("before")).select("x", F.explode("before").alias("y")).filter(may_be_similar("x", "y", percent)))


def remaining_pairs(posted: DataFrame, classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs of entries of one list that are in different ``components``, each from the first list that has both.

    Entries of the component that most of a list is in are only compared with the others.
    """
    entries = posted.drop("turn", "n").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    entries = written(entries, "entries")
    held = entries.groupBy("key", "component").agg(F.count(F.lit(1)).alias("held"))
    lists = held.groupBy("key").agg(F.max(F.struct("held", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("several"))
    keys = [f"k{i}" for i in range(POSTED - 1)]
    all_keys = classes.select("node", *[F.col("keys")[i].alias(k) for i, k in enumerate(keys)])
    entries = written(entries.join(lists.filter("several > 1").drop("several"), "key").join(all_keys, "node"), "mixed-lists")
    # Nothing is null here. Where Spark knows that, it compares a pair in half the time.
    entries = entries.select(*[F.coalesce(c, F.lit(-1)).alias(c) for c in entries.columns])
    # Keys ascend with their coordinate. Those of this list and later ones become a value that no key has.
    others = entries.filter("component != main").withColumns({k: F.when(F.col(k) < F.col("key"), F.col(k)).otherwise(-1) for k in keys})
    apart = F.expr("x.key = y.key and x.component != y.component and (y.component = y.main or x.node < y.node)")
    met = reduce(Column.__or__, [F.col(f"x.{k}") == F.col(f"y.{k}") for k in keys])
    return pairs_of(others.alias("x").join(entries.alias("y"), apart & may_be_similar("x", "y", percent) & ~met))


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for each row of ``docs``.

    Two texts are linked when their shingle sets have at least ``percent`` per cent
    of their union in common; component_id is the smallest id that links lead to.
    Words are split at ASCII white space and compared with A-Z in lower case. A text
    of fewer words than a shingle is one shingle. A text without words is linked
    with nothing and is its own component. Repeated rows are copies like any others.
    Rows without an id are grouped, but never name a component that has an id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sketches = docs.select("id", "text_hash", _sketch(shingle_words)(F.col("text")).alias("s")).select("id", "text_hash", "s.*")
    sketches = written(sketches, "sketches")
    classes = sketches.filter("set_hash is not null").groupBy("set_hash").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("of"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "marks")]
    )
    numbered = F.monotonically_increasing_id().alias("node")
    classes = written(classes.select(numbered, "set_hash", "of.id", "of.text_hash", "n_shingles", "keys", "marks"), "classes")
    names = classes.select("set_hash", "node").join(linked_classes(classes, docs, shingle_words, percent), "node", "left")
    names = names.select("set_hash", F.coalesce("component", "node").alias("component"))

    members = sketches.select("id", "n_shingles", "set_hash").join(names, "set_hash", "left")
    members = written(members.select("id", "n_shingles", "component"), "members")
    first = written(members.groupBy("component").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1 and component is not null"), "components")
    # Documents in no group keep a key of their own, so they do not meet in one task.
    return members.join(first, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("first", "id").alias("component_id")
    )


def linked_classes(classes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(node, component)`` for those of ``classes`` that are like another."""
    posted = shared_postings(classes)
    tried = written(leader_pairs(posted, percent).unionAll(neighbour_pairs(posted, percent)).distinct(), "candidates")
    links = links_among(tried, classes, docs, shingle_words, percent)
    components = connected_components(links)
    rest = remaining_pairs(posted, classes, components, percent).join(tried.select("a", "b"), ["a", "b"], "left_anti")
    rest = written(rest, "candidates")
    if rest.isEmpty():
        return components
    return connected_components(links.unionAll(links_among(rest, classes, docs, shingle_words, percent)))


def links_among(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(a, b)`` links that connect whatever the similar ones of ``pairs`` connect."""
    texts = written(_texts_of(pairs, classes, docs), "candidate-texts")
    # Most pairs of a large group are needless once the best of each class are joined.
    links = confirmed(best_of_each(pairs), texts, shingle_words, percent)
    return links.unionAll(confirmed(pairs_apart(pairs, connected_components(links)), texts, shingle_words, percent))


def best_of_each(pairs: DataFrame) -> DataFrame:
    """The pair of each node that agrees in most coordinates."""
    ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("near"), "matches").unionAll(pairs.select("b", "a", "matches"))
    best = ends.groupBy("node").agg(F.max(F.struct("matches", "near"))["near"].alias("near"))
    return best.select(F.least("node", "near").alias("a"), F.greatest("node", "near").alias("b")).distinct()


def pairs_apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The ``pairs`` whose ends are not in one component yet."""
    a, b = (components.select(F.col("node").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    both = pairs.join(a, "a", "left").join(b, "b", "left")
    return both.filter("in_a is null or in_b is null or in_a != in_b").select("a", "b", "matches")


def _texts_of(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(node, text)``: one text of each class in ``pairs``."""
    nodes = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
    wanted = classes.join(nodes, "node").select("node", F.col("id").alias("of"), F.col("text_hash").alias("of_hash"))
    same = docs["id"].eqNullSafe(wanted["of"]) & (docs["text_hash"] == wanted["of_hash"])
    return docs.join(wanted, same).select("node", "text").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(a, "a").join(b, "b")
    return written(both.filter(_similar(shingle_words, percent)(F.col("text_a"), F.col("text_b"))).select("a", "b"), "similar-pairs")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, unchanged.

    Of rows that share this id one is kept for each text. Rows without an id stay.
    """
    groups = group_near_duplicates(docs, id_col, text_col)
    copies = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy")).distinct()
    kept = docs.join(copies, docs[id_col] == copies["copy"], "left_anti")
    text_hash = F.xxhash64(F.col(text_col).cast("string"))
    rows = kept.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"), text_hash.alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    repeated = written(rows.filter("n > 1").select("id", "hash"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    # Only repeated rows are grouped; the others stay where they are.
    same = (kept[id_col] == repeated["id"]) & (text_hash == repeated["hash"])
    once = free_name(docs, "text_hash")
    one_each = kept.join(repeated, same, "left_semi").withColumn(once, text_hash).dropDuplicates([id_col, once]).drop(once)
    return kept.join(repeated, same, "left_anti").unionAll(one_each)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, by sets of four-word shingles."""
    groups = group_near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
