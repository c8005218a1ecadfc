"""Readers for the input tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
