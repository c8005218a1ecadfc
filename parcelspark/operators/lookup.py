"""Small lookup tables: county aliases, owner rules, skip list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.text import strip_ws
from parcelspark.functions.urls import host_slug

def alias_map(county_alias: DataFrame, target: str) -> DataFrame:
    """``(county_key, alias)`` for one target; key is the lower-cased slug."""
    return (
        county_alias.filter(F.col("target") == target)
        .select(F.lower(F.col("county")).alias("county_key"), F.col("alias"))
        .groupBy("county_key")
        .agg(F.min("alias").alias("alias"))
    )


def with_alias(df: DataFrame, county_col: str, county_alias: DataFrame, target: str, out: str) -> DataFrame:
    """Add ``out`` = alias of the trimmed ``county_col`` for ``target`` (slug compared
    ignoring case), else the trimmed county unchanged."""
    amap = alias_map(county_alias, target)
    county = strip_ws(county_col)
    return (
        df.join(amap, F.lower(county) == amap["county_key"], "left")
        .withColumn(out, F.coalesce(F.col("alias"), county))
        .drop("county_key", "alias")
    )


def county_rules(owner_rules: DataFrame) -> DataFrame:
    """One owner rule per county slug (both hosts of a county share one layout)."""
    cols = [c for c in owner_rules.columns if c != "host"]
    return (
        owner_rules.withColumn("county_slug", host_slug("host"))
        .groupBy("county_slug")
        .agg(F.min(F.struct(F.col("host"), *[F.col(c) for c in cols])).alias("r"))
        .select("county_slug", *[F.col("r")[c].alias(c) for c in cols])
    )


def skip_keys(skip_urls: DataFrame) -> DataFrame:
    return skip_urls.select(F.col("host").alias("skip_host"), F.col("url").alias("skip_url")).distinct()


def drop_skipped(blocks: DataFrame, skip_urls: DataFrame, host_col: str = "host", url_col: str = "parcel_url") -> DataFrame:
    """Left-anti join: drop rows whose (host, url) is on the skip list."""
    skip = skip_keys(skip_urls)
    cond = (F.col(host_col) == skip["skip_host"]) & (F.col(url_col) == skip["skip_url"])
    return blocks.join(skip, cond, "left_anti")


def spread_key(key: F.Column, *row_id: str) -> F.Column:
    """Join key that is ``key`` where set, else a per-row text no real key can equal.

    Rows without a key never match in a left join; giving each its own key keeps
    them spread over the shuffle instead of piling into the one partition that
    NULL hashes to.
    """
    fallback = F.concat(F.lit("\u0000no-key:"), *[F.col(c).cast("string") for c in row_id])
    return F.coalesce(key, fallback)
