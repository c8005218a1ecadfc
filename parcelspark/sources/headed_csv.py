"""CSV files whose column layouts differ, read as one text table by column name."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.sources.sinks import CSV_OPTIONS

# Headers read at a time.
HEADER_READERS = 16


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """Every data file at ``path`` (a file, a folder or a pattern), by name."""
    jvm = spark.sparkContext._jvm
    found = spark.read.text(path).inputFiles()
    return sorted(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in found)


def header_of(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of ``file``, without its byte order mark."""
    first = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).csv(file).first()
    return tuple(name or "" for name in first) if first else ()


def read_by_header(spark: SparkSession, path: str, columns: tuple[str, ...], line: str | None = None) -> DataFrame:
    """``columns`` of the CSV files at ``path`` as text, each file read by its own header.

    Names are compared exactly; columns may come in any order and others beside them.
    A file that lacks a column, or has it twice, is an error that names both, raised
    before a row of any file is read. Files with equal headers are scanned together.
    Values come back exactly as written; unquoted empty ones are NULL. ``line`` names a
    column to add whose values sort as the lines do: by file name, then place in the file.
    """
    files = csv_files(spark, path)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: header_of(spark, f), files))
    layouts = defaultdict(list)
    for file, header in zip(files, headers):
        for problem, wrong in (
            ("lacks", [c for c in columns if c not in header]),
            ("repeats", [c for c in columns if header.count(c) > 1]),
        ):
            if wrong:
                raise ValueError(f"{file} {problem} columns: {', '.join(wrong)}")
        layouts[header].append(file)

    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    rows = None
    for header, same in layouts.items():
        # Columns are told apart by position: headers may hold names that Spark takes for equal.
        schema = ", ".join(f"c{i} string" for i in range(len(header)))
        df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(same)
        df = df.select(*[F.col(f"c{header.index(c)}").alias(c) for c in columns], *([place.alias(line)] if line else []))
        rows = df if rows is None else rows.unionAll(df)
    if rows is None:
        raise FileNotFoundError(f"no CSV files at {path}")
    return rows
