"""Seed-list jobs: required-column check, last row per url, calendar urls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark import sql as S
from parcelspark.functions.text import strip_ws
from parcelspark.functions.urls import calendar_url, host_slug, url_host
from parcelspark.schema import SEED_CSV_COLUMNS, SEED_REQUIRED_COLUMNS
from parcelspark.session import run_path
from parcelspark.sources.headed_csv import read_by_header
from parcelspark.sources.tables import read_table, table_path


def read_seeds(spark: SparkSession, path: str, required: tuple[str, ...] = SEED_REQUIRED_COLUMNS) -> DataFrame:
    """Scan a seed table; a missing required column fails before any row is read.

    Only the file footer is consulted for the check (``DataFrame.columns`` reads the
    schema, not the data).
    """
    df = spark.read.parquet(path)
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"seed table {path} lacks required columns: {', '.join(missing)}")
    return df


def url_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar url of every raw seed url."""
    df = read_table(spark, tables_dir, "auction_seeds", ["seed_pos", "url"])
    return df.select("seed_pos", calendar_url("url").alias("calendar_url"))


_KEY = S.strip_ws("url")
URL_NORMALIZE_SQL = f"""
SELECT seed_pos,
       split_part(regexp_replace({_KEY}, '/+$', ''), '?', 1) || '?zaction=USER&zmethod=CALENDAR' AS calendar_url
FROM auction_seeds
"""


def last_seed_per_url(seeds: DataFrame) -> DataFrame:
    """One row per trimmed url: the row with the largest ``seed_pos`` wins."""
    keyed = seeds.withColumn("url", strip_ws("url")).filter(F.col("url").isNotNull() & (F.col("url") != ""))
    return keyed.groupBy("url").agg(
        F.max_by(F.struct("seed_pos", "mapwise"), "seed_pos").alias("w"),
        F.count(F.lit(1)).alias("n_seen"),
    ).select("url", "w.seed_pos", "w.mapwise", "n_seen")


def seed_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last occurrence of every repeated seed url, with how often it was seen."""
    return last_seed_per_url(read_table(spark, tables_dir, "auction_seeds", ["seed_pos", "url", "mapwise"]))


SEED_LAST_WINS_SQL = f"""
SELECT url, max_by(seed_pos, seed_pos) AS seed_pos, max_by(mapwise, seed_pos) AS mapwise, count(*) AS n_seen
FROM (SELECT {_KEY} AS url, seed_pos, mapwise FROM auction_seeds)
WHERE url IS NOT NULL AND url <> '' GROUP BY url
"""


def seed_table(seeds: DataFrame) -> DataFrame:
    """Normalised seeds: url key, winning row, calendar url, host and county slug."""
    last = last_seed_per_url(seeds).withColumn("calendar_url", calendar_url("url"))
    last = last.withColumn("host", url_host("calendar_url"))
    return last.select("url", "seed_pos", "calendar_url", "host", host_slug("host").alias("county"), "mapwise")


def ingest_seed_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the seed list, keep the last row per url and write the seed table."""
    seeds = read_seeds(spark, table_path(tables_dir, "auction_seeds"))
    out = run_path(spark, "seeds")
    seed_table(seeds).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def import_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Seed table from CSV files with columns ``URL`` and ``mapwise``; the last line of a url wins.

    Lines rank by file name and place in the file, however Spark splits the files.
    """
    lines = read_by_header(spark, path, SEED_CSV_COLUMNS, line="seed_pos")
    flag = F.lower(strip_ws("mapwise"))
    flag = F.when(flag == "true", True).when(flag == "false", False)
    return seed_table(lines.select(F.col("URL").alias("url"), "seed_pos", flag.alias("mapwise"))).drop("seed_pos")


_CAL = f"split_part(regexp_replace(url, '/+$', ''), '?', 1) || '?zaction=USER&zmethod=CALENDAR'"
INGEST_SEED_LIST_SQL = f"""
WITH s AS ({SEED_LAST_WINS_SQL}),
     c AS (SELECT url, seed_pos, {_CAL} AS calendar_url, mapwise FROM s)
SELECT url, seed_pos, calendar_url, {S.url_host('calendar_url')} AS host,
       split_part({S.url_host('calendar_url')}, '.', 1) AS county, mapwise
FROM c
"""
