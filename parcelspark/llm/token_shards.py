"""Training shards: documents in a keyed random order, as fixed-size records of token ids.

A keyed permutation of 0..n-1 gives every document its place in the training order.
It is a Feistel network on the next power of four; a value outside the range goes
through it again until it is inside, so no place is used twice or left out. The order
needs no sort of random numbers, and any document's place can be worked out again.

Each range of places is one shard. Its task encodes its documents in order into one
stream and cuts that into records of ``record_tokens`` ids, two bytes each. Record
``i`` of a shard lies at ``i`` times the record's size, so reading can resume anywhere.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.bpe import PIECES, parse_ranks, read_vocabulary, vocabulary_path
from parcelspark.llm.tables import new_folder, open_folder, written
from parcelspark.llm.words import mix
from parcelspark.sources.tables import read_table

RECORD_TOKENS = 2048
SHARD_BYTES = 256 << 20
ROUNDS = 6


def permute(x: np.ndarray, n: int, key: int) -> np.ndarray:
    """Keyed permutation of 0..n-1, applied to each value of ``x``."""
    half = np.uint64(max(1, math.ceil(max(n - 1, 1).bit_length() / 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    x = x.astype(np.uint64)
    walking = np.arange(len(x))
    while walking.size:
        left, right = x[walking] >> half, x[walking] & low
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(mix(right + np.uint64(key & (2**64 - 1))) + np.uint64(i)) & low)
        x[walking] = left << half | right
        walking = walking[x[walking] >= n]
    return x.astype(np.int64)


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=parse_ranks(vocabulary), special_tokens={})


def in_training_order(docs: DataFrame, key: int) -> tuple[DataFrame, int]:
    """``docs`` with their place in the order, ``slot``, and their number. ``docs`` must
    read files or a written table, so that its partitions are the same each time."""
    rows = docs.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
    counts = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    total, before = 0, {}
    for part in sorted(counts):
        before[part] = total
        total += counts[part]

    @F.arrow_udf("bigint")
    def slot(row: pa.Array) -> pa.Array:
        r = row.to_numpy(zero_copy_only=False)
        first = np.array([before[p] for p in (r >> 33).tolist()], np.int64)
        return pa.array(permute(first + (r & ((1 << 33) - 1)), total, key))

    return rows.withColumn("slot", slot(F.col("row"))).drop("row", "part"), total


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: bytes,
    key: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    record_tokens: int = RECORD_TOKENS,
    shards: int | None = None,
) -> DataFrame:
    """Write ``docs`` as shards below ``folder``; returns where each row is:
    ``(<id_col>, slot, shard, file, at, n_tokens)``, ``at`` being its first token in the shard.

    Each document ends with the id after the vocabulary's last, which also fills a
    shard's last record. A null or empty text is that id alone. Repeated rows each
    have a place. A task that runs again writes a new file, and the returned table
    names only the file that counts.
    """
    end = len(parse_ranks(vocabulary))
    if end >= 1 << 16:
        raise ValueError("ids of this vocabulary don't fit in two bytes")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if shards is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / SHARD_BYTES))
    ordered, total = in_training_order(docs, key)
    shard = F.floor(F.col("slot") * shards / max(total, 1)).cast("int")
    ordered = ordered.withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, at, out = "", 0, None
        for batch in batches:
            if out is None:
                name = f"{batch.column('shard')[0].as_py():06d}-{uuid.uuid4().hex}.tokens"
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            sizes = []
            for text in batch.column("text"):
                ids = np.array([*_encoding(vocabulary).encode_ordinary(text.as_py() or ""), end], "<u2")
                out.write(ids.tobytes())
                sizes.append(len(ids))
            starts = at + np.cumsum([0, *sizes])
            at = int(starts[-1])
            columns = [batch.column(c) for c in ("id", "slot", "shard")] + [pa.array([name] * len(sizes)), pa.array(starts[:-1], pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "slot", "shard", "file", "at", "n_tokens"])
        if out is not None:
            out.write(np.full(-at % record_tokens, end, "<u2").tobytes())
            out.close()

    id_type = docs.schema["id"].dataType.simpleString()
    return written(ordered.mapInArrow(write, f"`{id_col}` {id_type}, slot bigint, shard int, file string, at bigint, n_tokens bigint"), "shard-places")


def read_records(folder: str, file: str, first: int = 0, record_tokens: int = RECORD_TOKENS) -> Iterator[np.ndarray]:
    """Records of one shard from number ``first`` on."""
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{file}") as f:
        f.seek(first * record_tokens * 2)
        while data := f.read(record_tokens * 2):
            yield np.frombuffer(data, "<u2")


def training_shards(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Where each document stands in the training shards written of all documents."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return write_shards(docs, new_folder(spark, "shards"), read_vocabulary(path or vocabulary_path()))
