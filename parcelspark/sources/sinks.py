"""Delivery sinks: JSON payload lines, CSV snapshots, header-ordered appends.

Blank values become ``'0'`` only here, at the edge; inside the library a missing
value is a real NULL.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.functions.text import blank_to_null
from parcelspark.schema import ITEM_COLUMNS
from parcelspark.session import run_path

# Floor on the input of one merged write task while a partitioned table is written
# (Spark's own default is 1MB). See write_partitioned.
WRITE_MIN_PARTITION_SIZE = "64KB"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# CSV dialect of snapshots: RFC 4180 quoting, so commas, quotes and line breaks
# inside values survive a round trip.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def delivery_value(c: str) -> Column:
    """Trimmed text; NULL, empty or ``nan`` (any case) delivered as ``'0'``."""
    return F.coalesce(blank_to_null(F.col(c).cast("string")), F.lit("0"))


def payload(columns: tuple[str, ...] = ITEM_COLUMNS) -> Column:
    """One JSON object with every key present, in ``columns`` order, all values strings."""
    return F.to_json(
        F.struct(*[delivery_value(c).alias(c) for c in columns]), {"ignoreNullFields": "false"}
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work folder and read back."""
    path = run_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_payload_lines(df: DataFrame, path: str) -> None:
    """Write one JSON text line per record."""
    df.select(F.col("payload").alias("value")).write.mode("errorifexists").text(path)


def write_csv_snapshot(df: DataFrame, path: str, columns: tuple[str, ...] = ITEM_COLUMNS) -> None:
    """Write ``df`` as a CSV snapshot at the new folder ``path`` (delivery values,
    header per file)."""
    out = df.select(*[delivery_value(c).alias(c) for c in columns])
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Make the complete folder ``new`` the folder ``path``.

    What stood there before is set aside as ``<path>-replaced-<milliseconds>-<id>``, so
    ``path`` only ever holds one complete version. Versions set aside are kept until their
    owner deletes them: this library deletes nothing that an earlier run wrote.
    """
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (new, path))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if fs.exists(target):
        aside = jvm.org.apache.hadoop.fs.Path(f"{path}-replaced-{int(time.time() * 1000)}-{uuid.uuid4().hex[:12]}")
        if not fs.rename(target, aside):
            raise OSError(f"cannot set {path} aside")
    if not fs.rename(source, target):
        raise OSError(f"cannot move {new} to {path}")


def read_string_csv(spark: SparkSession, path: str, columns: tuple[str, ...] = ITEM_COLUMNS) -> DataFrame:
    """Read CSV files of one layout as text, by the names in their header.

    Columns may come in any order and others beside them. A missing one is an error
    that names it, raised before any row is read.
    """
    return select_header(spark.read.options(**CSV_OPTIONS, inferSchema="false").csv(path), columns)


def union_records(*frames: DataFrame) -> DataFrame:
    """Bag union of record sets whose columns differ: columns are matched by name
    and a column a set lacks is NULL in its rows. Repeats are kept."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def select_header(df: DataFrame, header: tuple[str, ...]) -> DataFrame:
    """``df`` with exactly the header columns in header order.

    A missing header column is an error raised while the plan is built, before
    anything is written.
    """
    missing = [c for c in header if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks header columns: {', '.join(missing)}")
    return df.select(*header)


def append_in_header_order(df: DataFrame, table_path: str, header: tuple[str, ...] = ITEM_COLUMNS) -> DataFrame:
    """Append ``df`` to the Parquet table at ``table_path`` in header order; returns the rows appended."""
    out = select_header(df, header)
    out.write.mode("append").parquet(table_path)
    return out


@contextmanager
def _small_write_floor(spark: SparkSession):
    """Lower the floor of merged shuffle partitions for the duration of one write."""
    old = spark.conf.get(_MIN_PARTITION_SIZE_CONF, None)
    spark.conf.set(_MIN_PARTITION_SIZE_CONF, WRITE_MIN_PARTITION_SIZE)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_MIN_PARTITION_SIZE_CONF)
        else:
            spark.conf.set(_MIN_PARTITION_SIZE_CONF, old)


def write_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet partitioned by ``columns``, few files per folder.

    Rows are rebalanced on the partition columns first. Adaptive execution then
    sizes the write tasks from the data: a partition value that holds a large share
    of the rows is split over several tasks (no single task writes a hot host or
    day alone), and small values are merged so each folder gets one or a few files.
    When the output is many folders of a few rows each, per-file costs dominate,
    so the floor on a merged task's input is lowered for this write and the files
    are still written by all cores; at scale write tasks are sized by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` and the floor has no effect.
    """
    balanced = df.hint("rebalance", *columns)
    with _small_write_floor(df.sparkSession):
        balanced.write.mode(mode).partitionBy(*columns).parquet(path)
