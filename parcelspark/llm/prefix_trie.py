"""Conversations as a trie of their shared beginnings, to see what prefix caching saves.

A node stands for the conversations that begin with the same turns. Conversations are cut
into runs of turns and sorted by how they begin; each shard of them is packed into a
double-array trie: from node ``s`` the turn with number ``c`` leads to node ``BASE[s] + c``
if ``CHECK`` has ``s`` there. Turns are numbered densely within a shard. Nodes near the top
lie in many shards, so the counts of equal nodes are added up over all of them.

A node's name, the same in all shards, combines hashes of its turns with their places. Sums
over all nodes below another need no walk through the tree: of the conversations through a
node, the one with the smallest id owns it, and along a conversation all turns after the
first owned one are owned as well. So each conversation adds what it owns, or repeats, from
a node on, and every turn is counted once for each conversation that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import written
from parcelspark.operators.positions import row_number_within

# Turns of one conversation that are handled together.
RUN_TURNS = 1024
# Turns in one double array, at most one run more.
TRIE_TURNS = 1 << 19
# First turns that conversations are sorted by.
SORTED_TURNS = 4

NODE = ["name1", "name2"]
PARENT = ["parent1", "parent2"]
SHARD_SCHEMA = "name1 bigint, name2 bigint, parent1 bigint, parent2 bigint, depth bigint, words bigint, conv_id bigint, n_convs bigint, n_ends bigint"


def named_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place, and the name and words of the beginning that each completes.

    Running values are taken within runs of ``RUN_TURNS`` and then over whole runs, so a
    conversation that holds most turns is still worked on by many tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.xxhash64(role, text).alias("turn1"), F.xxhash64(text, F.lit(1), role).alias("turn2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("turn1").asc(), F.col("turn2").asc()]
    placed = row_number_within(turns, ["conv_id"], order, out="depth").withColumns(
        {
            "run": F.expr(f"(depth - 1) div {RUN_TURNS}"),
            "name1": F.xxhash64("depth", "turn1", "turn2"),
            "name2": F.xxhash64("turn2", "depth", "turn1"),
        }
    )
    placed = written(placed.drop("turn"), "placed-turns")

    def totals(window: Window) -> dict:
        return {c: how(c).over(window) for c, how in (("name1", F.bit_xor), ("name2", F.bit_xor), ("read", F.sum))}

    within = Window.partitionBy("conv_id", "run").orderBy("depth")
    placed = placed.withColumn("read", F.col("words")).withColumns(totals(within))
    runs = placed.filter(F.col("depth") % RUN_TURNS == 0).select("conv_id", (F.col("run") + 1).alias("run"), *NODE, "read")
    before = runs.withColumns(totals(Window.partitionBy("conv_id").orderBy("run")))
    before = written(before.select("conv_id", "run", *[F.col(c).alias(f"{c}_before") for c in (*NODE, "read")]), "run-totals")
    joined = placed.join(before, ["conv_id", "run"], "left")
    zero = {c: F.coalesce(f"{c}_before", F.lit(0)) for c in (*NODE, "read")}
    return written(
        joined.select(
            "conv_id", "depth", "run", "turn1", "turn2", "words", (F.col("read") + zero["read"]).alias("read"),
            *[F.col(c).bitwiseXOR(zero[c]).alias(c) for c in NODE],
            *[zero[c].alias(f"start{i}") for i, c in enumerate(NODE, 1)],
        ),
        "named-turns",
    )


class DoubleArray:
    """BASE and CHECK arrays of a trie whose nodes are added level by level; node 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self.free = 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size - len(self.check), len(self.check))
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add the different pairs of a parent and a turn number, sorted. All children of a
        node come in one call."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(starts, append=len(parents))
        for start, count in zip(starts[counts > 1], counts[counts > 1]):
            self._place(parents[start], codes[start : start + count])
        only = starts[counts == 1]
        slots = self._free_places(len(only))
        self.base[parents[only]] = slots - codes[only]
        self.check[slots] = parents[only]
        if len(slots):
            self.free = slots[-1] + 1

    def _free_places(self, n: int) -> np.ndarray:
        """The first ``n`` free places."""
        width = 2 * n
        while True:
            self._reach(self.free + width)
            slots = np.flatnonzero(self.check[self.free : self.free + width] < 0)
            if len(slots) >= n:
                return self.free + slots[:n]
            width *= 2

    def _place(self, parent: int, codes: np.ndarray) -> None:
        """Put all children where every one of them finds a free place, the first such."""
        steps = codes - codes[0]
        at, width = self.free, 64
        while True:
            self._reach(at + width + steps[-1] + 1)
            fits = (self.check[at + np.arange(width)] < 0).nonzero()[0] + at
            for step in steps[1:]:
                fits = fits[self.check[fits + step] < 0]
                if not len(fits):
                    break
            if len(fits):
                self.base[parent] = fits[0] - codes[0]
                self.check[fits[0] + steps] = parent
                return
            at, width = at + width, 2 * width

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The nodes that the turns lead to."""
        after = self.base[nodes] + codes
        assert (self.check[after] == nodes).all()
        return after


def shard_nodes(runs: pa.Table) -> pa.RecordBatch:
    """Nodes of a trie over ``runs`` (conv_id, start1, start2, depth, turns, last), with their counts."""
    turns = runs["turns"].combine_chunks()
    lengths = np.diff(turns.offsets.to_numpy())
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    field = {f.name: column.to_numpy() for f, column in zip(turns.type.value_type, turns.flatten().flatten())}
    conv, depth, last, *starts = (runs[c].to_numpy() for c in ("conv_id", "depth", "last", "start1", "start2"))
    # Dense numbers: of turns, and of the beginnings that runs continue, which hang from the root.
    begins = np.unique(np.stack(starts, axis=1), axis=0, return_inverse=True)[1].ravel()
    codes = np.unique(np.stack((field["turn1"], field["turn2"]), axis=1), axis=0, return_inverse=True)[1].ravel()

    trie = DoubleArray(2 * (len(codes) + len(begins)) + 2)
    trie.add_children(np.zeros(begins.max() + 1, np.int64), np.arange(begins.max() + 1))
    nodes = trie.step(np.zeros(len(begins), np.int64), begins)
    levels = []
    live = np.arange(len(lengths))
    for level in range(lengths.max()):
        going = lengths[live] > level
        live, nodes = live[going], nodes[going]
        at = first[live] + level
        pairs = np.unique(np.stack((nodes, codes[at]), axis=1), axis=0)
        trie.add_children(pairs[:, 0], pairs[:, 1])
        nodes = trie.step(nodes, codes[at])
        found, one, of, n_convs = np.unique(nodes, return_index=True, return_inverse=True, return_counts=True)
        smallest = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(smallest, of, conv[live])
        ends = np.bincount(of, last[live] & (lengths[live] == level + 1), len(found)).astype(np.int64)
        source = at[one]
        parents = [field[n][source - 1] if level else start[live[one]] for n, start in zip(NODE, starts)]
        levels.append([field["name1"][source], field["name2"][source], *parents, depth[live[one]] + level, field["words"][source], smallest, n_convs, ends])
    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*levels)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SHARD_SCHEMA.split(", ")])


def packed_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the runs in ``batches``, in tries of about ``TRIE_TURNS`` turns."""
    held, size = [], 0
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.slice(i, 256)
            held.append(part)
            size += len(part.column("turns").flatten())
            if size >= TRIE_TURNS:
                yield shard_nodes(pa.Table.from_batches(held))
                held, size = [], 0
    if size:
        yield shard_nodes(pa.Table.from_batches(held))


def trie_nodes(turns: DataFrame) -> DataFrame:
    """Nodes below the root, from double-array tries over shards of ``turns`` (see :func:`named_turns`)."""
    parts = ["depth", "turn1", "turn2", *NODE, "words"]
    length = turns.groupBy("conv_id").agg(F.max("depth").alias("length"))
    runs = turns.groupBy("conv_id", "run", "start1", "start2").agg(F.sort_array(F.collect_list(F.struct(*parts))).alias("turns"))
    runs = runs.join(length, "conv_id")
    runs = runs.withColumns({"depth": F.col("turns")[0]["depth"], "last": F.element_at("turns", -1)["depth"] == F.col("length")})
    begins = [F.get("turns", F.lit(i))["turn1"] for i in range(SORTED_TURNS)]
    # The id comes last, so that even copies of one conversation are spread over shards.
    order = ["start1", *begins, "conv_id"]
    shards = runs.repartitionByRange(*order).sortWithinPartitions(*order)
    shards = shards.select("conv_id", "start1", "start2", "depth", "turns", "last").mapInArrow(packed_shards, SHARD_SCHEMA)
    same = [F.min(c).alias(c) for c in (*PARENT, "depth", "words", "conv_id")]
    return shards.groupBy(*NODE).agg(*same, *[F.sum(c).alias(c) for c in ("n_convs", "n_ends")])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie over ``turns`` (conv_id, turn, role, text), and where conversations end.

    Turns are in the order of ``turn``, null first; equal ones by their content. A null role
    or text reads as empty. ``conversations`` (conv_id) adds conversations that may have no
    turns: they belong to the root only. Rows without ``conv_id`` and other columns are
    ignored. Repeated rows are turns of their own. Without conversations there are no nodes.

    The first table has a row per node, the root among them: ``name1, name2``; ``conv_id``,
    the smallest id of its conversations; ``depth``; ``parent_conv_id``, null for the root;
    ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children from it on, itself
    included; and ``saved_tokens``, the words that needn't be read again from it on if each
    node is read once. The second has ``name1, name2, conv_id`` for each conversation.
    """
    turns = named_turns(turns)
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(
        conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint"))
    )
    everyone = written(everyone.distinct(), "conversations")
    zero = F.lit(0).cast("bigint")
    last = turns.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{c}", zero).alias(c) for c in NODE])
    ends = written(ends, "conversation-ends")

    at_root = F.count_if((F.col("name1") == 0) & (F.col("name2") == 0))
    root = everyone.join(ends, "conv_id").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), at_root.alias("n_ends"))
    root = root.filter("n_convs > 0").select(
        *[zero.alias(c) for c in NODE], *[F.lit(None).cast("bigint").alias(c) for c in PARENT],
        zero.alias("depth"), zero.alias("words"), "conv_id", "n_convs", "n_ends",
    )
    nodes = written(trie_nodes(turns).unionByName(root), "trie-nodes")

    # Every step of every conversation, with the owner of the node it reaches.
    steps = turns.select("conv_id", "depth", "words", "read", *NODE).unionAll(everyone.select("conv_id", *[zero] * 5))
    owners = nodes.select(*NODE, F.col("conv_id").alias("owner"), (F.col("n_ends") == F.col("n_convs")).alias("childless"))
    steps = written(steps.join(owners, NODE), "conversation-steps")
    owned = F.col("owner") == F.col("conv_id")
    shares = steps.groupBy("conv_id").agg(
        F.max(F.when(~owned, F.col("depth"))).alias("shared_depth"),
        F.max(F.when(~owned, F.col("read"))).alias("shared_read"),
        F.max((owned & F.col("childless")).cast("bigint")).alias("leaf"),
        F.max("depth").alias("length"),
    )
    steps = steps.join(written(shares, "shared-beginnings"), "conv_id")
    next_owned = (F.col("depth") >= F.coalesce("shared_depth", F.lit(-1))) & (F.col("depth") < F.col("length"))
    repeated = F.greatest(F.coalesce("shared_read", zero) - F.col("read") + F.col("words"), zero)
    repeated = F.when(F.col("depth") <= F.col("shared_depth"), repeated).otherwise(zero)
    below = steps.groupBy(*NODE).agg(
        F.count_if(next_owned).alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum(repeated).alias("saved_tokens")
    )
    parents = nodes.select(F.col("name1").alias("parent1"), F.col("name2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, NODE).join(parents, PARENT, "left")
    return found.select(*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``(name1, name2, ends_sha256)``: digest of the ids that end in a node, ascending, with commas between.

    The ids of a node are read in order and never gathered.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"name1": node[0], "name2": node[1], "ends_sha256": sha.hexdigest()}])

        for batch in batches:
            done = []
            for *name, conv in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
                if name != node:
                    if node is not None:
                        done.append(row())
                    node, sha = name, hashlib.sha256(str(conv).encode())
                else:
                    sha.update(f",{conv}".encode())
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if node is not None:
            yield row()

    ordered = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").select(*NODE, "conv_id")
    return ordered.mapInArrow(digest, "name1 bigint, name2 bigint, ends_sha256 string")


def node_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of :func:`prefix_nodes` with the digest of the conversations that end in each."""
    nodes, ends = prefix_nodes(turns, conversations)
    report = nodes.join(end_digests(ends), NODE, "left").drop(*NODE)
    return report.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
