"""Incremental jobs over handed-off records: county-partitioned append and
stream de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.schema import ITEM_COLUMNS
from parcelspark.streaming.runner import job_location, read_stream, run_until_caught_up


# Files that one batch may write for one county.
FILES_PER_COUNTY = 4


def append_by_county(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Append the records at ``source`` batch by batch to a county-partitioned table.

    The Parquet file sink commits each micro-batch in its own metadata log, and the
    checkpoint records which input files were taken: a stop at any point followed
    by a restart neither loses nor repeats a batch. Each batch writes at most
    ``FILES_PER_COUNTY`` files for a county, so a county with most of the rows is still
    written by several tasks. Returns the table path.
    """
    target, checkpoint = job_location(spark, "items_by_county", source)
    stream = read_stream(spark, source, files_per_batch) if files_per_batch else read_stream(spark, source)
    part = F.pmod(F.xxhash64("auction_link", "case_number"), F.lit(FILES_PER_COUNTY))
    rows = stream.withColumn("county_text", F.col("county")).repartition("county", part)
    writer = rows.writeStream.format("parquet").partitionBy("county").outputMode("append")
    run_until_caught_up(writer, checkpoint, target)
    return target


def read_by_county(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The county-partitioned table, read through its commit log with the input schema.

    Folder names can't tell an empty county from a missing one, so the text itself is
    kept beside them.
    """
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("county_text", T.StringType())])).parquet(target)
    county = F.coalesce("county_text", "county").alias("county")
    return rows.select(*[county if c == "county" else c for c in schema.names])


def row_hash(columns: tuple[str, ...] = ITEM_COLUMNS) -> F.Column:
    """Exact, null-aware identity of a record: SHA-256 of its values as a JSON array."""
    return F.sha2(F.to_json(F.array(*[F.col(c) for c in columns])), 256)


def distinct_items(spark: SparkSession, source: str) -> tuple[str, str]:
    """De-duplicate the records at ``source`` incrementally; returns two table paths.

    The first table holds every distinct record, appended when it is first seen; the
    second the earliest ``appended_at`` of each. Streaming state is a hash, and a hash
    with a time, per distinct record, never the record. There is no watermark, so a
    record arriving months late still meets its earlier copies. Each micro-batch
    appends the times it changed under ``batch=<id>``. A batch replayed after a restart
    appends the same rows again, which changes nothing: readers take the earliest.
    """
    records, checkpoint = job_location(spark, "distinct_items", source)
    stream = read_stream(spark, source).withColumn("row_hash", row_hash())
    new = stream.select("row_hash", *ITEM_COLUMNS).dropDuplicates(["row_hash"])
    run_until_caught_up(new.writeStream.format("parquet").outputMode("append"), checkpoint, records)

    times, checkpoint = job_location(spark, "distinct_item_times", source)
    earliest = stream.groupBy("row_hash").agg(F.min("appended_at").alias("first_appended_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{times}/batch={batch_id}")

    run_until_caught_up(earliest.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return records, times


def read_distinct(spark: SparkSession, tables: tuple[str, str]) -> DataFrame:
    """Distinct records with the earliest ``first_appended_at`` of each."""
    records, times = (spark.read.parquet(path) for path in tables)
    earliest = times.groupBy("row_hash").agg(F.min("first_appended_at").alias("first_appended_at"))
    return records.join(earliest, "row_hash").select("row_hash", "first_appended_at", *ITEM_COLUMNS)
