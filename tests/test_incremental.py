"""Incremental jobs: restarts neither lose nor repeat rows; stream equals batch."""

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from parcelspark.sources.tables import read_table
from parcelspark.streaming import items as stream_items


def split_into_files(src: str, dest: str, n: int) -> list[str]:
    """Copy the table at ``src`` as ``n`` part files below ``dest``; returns the parts."""
    table = pq.read_table(src)
    step = -(-table.num_rows // n)
    staged = os.path.join(dest, "_staged")
    os.makedirs(staged, exist_ok=True)
    parts = []
    for i in range(n):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        parts.append(path)
    return parts


def arrive(part: str, folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, os.path.basename(part)))


def multiset(df, cols):
    return df.select(*cols).groupBy(*cols).count()


def test_county_append_survives_restarts(spark, sf001, tmp_path):
    parts = split_into_files(os.path.join(sf001, "auction_items.parquet"), str(tmp_path), 3)
    source = str(tmp_path / "arriving")
    arrive(parts[0], source)
    stream_items.append_by_county(spark, source, files_per_batch=1)
    arrive(parts[1], source)
    arrive(parts[2], source)
    stream_items.append_by_county(spark, source, files_per_batch=1)
    target = stream_items.append_by_county(spark, source, files_per_batch=1)
    expected = spark.read.parquet(os.path.join(sf001, "auction_items.parquet"))
    got = stream_items.read_by_county(spark, target, expected.schema)
    cols = expected.columns
    assert got.count() == expected.count()
    assert multiset(got, cols).exceptAll(multiset(expected, cols)).count() == 0
    assert {p.name.split("=")[0] for p in os.scandir(target) if p.is_dir() and "=" in p.name} == {"county"}


def test_stream_distinct_keeps_earliest_across_restarts(spark, sf001, tmp_path):
    parts = split_into_files(os.path.join(sf001, "auction_items.parquet"), str(tmp_path), 2)
    source = str(tmp_path / "arriving")
    arrive(parts[1], source)
    stream_items.distinct_items(spark, source)
    arrive(parts[0], source)
    target = stream_items.distinct_items(spark, source)
    got = stream_items.read_distinct(spark, target)
    items = pd.read_parquet(os.path.join(sf001, "auction_items.parquet"))
    cols = [c for c in items.columns if c != "appended_at"]
    want = items.groupby(cols, dropna=False)["appended_at"].min()
    assert got.count() == len(want)
    g = got.toPandas().set_index(cols)["first_appended_at"].sort_index()
    assert sorted(g.tolist()) == sorted(want.tolist())


def test_county_append_keeps_empty_counties_and_writes_few_files(spark, tmp_path):
    # Made-up records: one county holds most of them, two have no county text.
    rows = [("link", f"C-{i}", "" if i == 0 else None if i == 1 else "hot") for i in range(4000)]
    df = spark.createDataFrame(rows, "auction_link string, case_number string, county string")
    source = str(tmp_path / "records")
    df.repartition(16).write.parquet(source)
    # So few rows would be merged into one task.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        target = stream_items.append_by_county(spark, source)
    finally:
        spark.conf.unset(merge)
    got = stream_items.read_by_county(spark, target, df.schema)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted(rows, key=lambda r: r[1])
    files = [f for f in os.listdir(os.path.join(target, "county=hot")) if f.endswith(".parquet")]
    assert 1 < len(files) <= stream_items.FILES_PER_COUNTY
