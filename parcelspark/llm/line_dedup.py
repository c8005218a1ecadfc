"""Removal of lines that many documents share.

The corpus is read as postings: one row for each document and distinct long line,
holding only a hash of the line. They are range-partitioned by hash with a
secondary sort by document, newest first, so the first posting of a hash is the one
that stays. A line found in a third of all documents spans many partitions, and
each of them adds one partial count for it. What comes back for a document is a
bitmap of its lines to keep, not its text; a document that keeps all has none.

All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import free_name, written
from parcelspark.sources.tables import read_table

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case.

    ``lower`` is much faster than ``translate`` and equals it on ASCII lines; an
    ASCII line never equals another one.
    """
    line = F.trim(line, F.lit(WHITE))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def key_hashes(text: Column, min_length: int) -> Column:
    """128-bit hash of each line's key; null for keys shorter than ``min_length`` code points."""
    keys = F.transform(lines_of(text), lambda x: F.when(F.char_length(F.trim(x, F.lit(WHITE))) >= min_length, line_key(x)))
    return F.transform(
        keys, lambda k: F.when(k.isNotNull(), F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(k, F.lit(1)).alias("h2")))
    )


def pack_bits(keep: Column) -> Column:
    """Booleans packed 64 to a bigint, the first in the lowest bit."""
    words = F.sequence(F.lit(0), F.floor((F.size(keep) - 1) / 64).cast("int"))
    return F.transform(
        words,
        lambda w: F.aggregate(
            F.reverse(F.slice(keep, w * 64 + 1, F.lit(64))),
            F.lit(0).cast("bigint"),
            lambda bits, k: F.shiftleft(bits, 1).bitwiseOR(k.cast("bigint")),
        ),
    )


def is_kept(bits: Column, i: Column) -> Column:
    """Whether line ``i`` (from 0) stays; with no bitmap all lines stay."""
    word = F.get(bits, F.floor(i / 64).cast("int"))
    return bits.isNull() | (F.call_function("shiftright", word, i % 64).bitwiseAND(F.lit(1)) == 1)


def kept_text(text: Column, bits: Column) -> Column:
    """The lines that ``bits`` keeps, joined again."""
    return F.when(bits.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(lines_of(text), lambda x, i: is_kept(bits, i)), "\n")
    )


def mark_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``docs`` with ``keep_lines``, a bitmap of the lines to keep (``pack_bits``).

    A line whose key has ``min_length`` code points or more and is found in
    ``min_documents`` documents or more is dropped from all of them but the one
    with the largest id, which keeps each of its copies. Null when every line
    stays. A null or empty text is one empty line, which stays. Each row counts as
    a document; rows that share the largest id all keep the line, and rows without
    an id keep all their lines. Every row comes back once.
    """
    hashes = key_hashes(F.col(text_col), min_length)
    postings = docs.select(
        F.col(id_col).alias("doc"), F.explode(F.array_distinct(F.filter(hashes, lambda h: h.isNotNull()))).alias("line")
    )
    order = [F.col("line"), F.col("doc").desc_nulls_last()]
    postings = written(postings.repartitionByRange(*order).sortWithinPartitions(*order), "line-postings")
    repeated = (
        postings.groupBy("line")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc").alias("last"))
        .filter(F.col("documents") >= min_documents)
        .select("line", "last")
    )
    # Written, so that a line found in very many documents can be joined by several tasks.
    repeated = written(repeated, "repeated-lines")
    dropped = (
        postings.join(repeated, "line").filter(F.col("doc") < F.col("last")).groupBy("doc").agg(F.collect_set("line").alias("lines"))
    )
    doc, lines = free_name(docs, "doc_with_drops"), free_name(docs, "dropped")
    marked = docs.join(
        dropped.select(F.col("doc").alias(doc), F.col("lines").alias(lines)).hint("shuffle_hash"), F.col(id_col) == F.col(doc), "left"
    )
    keep = F.transform(hashes, lambda h: h.isNull() | ~F.array_contains(F.col(lines), h))
    return marked.withColumn(free_name(docs, "keep_lines"), F.when(F.col(lines).isNotNull(), pack_bits(keep))).drop(doc, lines)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text (see ``mark_repeated_lines``)."""
    bits = free_name(docs, "keep_lines")
    marked = mark_repeated_lines(docs, id_col, text_col)
    return marked.withColumn(text_col, F.when(F.col(bits).isNull(), F.col(text_col)).otherwise(kept_text(F.col(text_col), F.col(bits)))).drop(bits)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document, and a digest of what is left of it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    marked = mark_repeated_lines(docs)
    n_lines = F.size(lines_of(F.col("text")))
    n_kept = F.when(F.col("keep_lines").isNull(), n_lines).otherwise(F.aggregate("keep_lines", F.lit(0), lambda n, w: n + F.bit_count(w)))
    return marked.select(
        "doc_id",
        n_lines.cast("bigint").alias("n_lines"),
        (n_lines - n_kept).cast("bigint").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("keep_lines")), 256).alias("kept_sha256"),
    )
