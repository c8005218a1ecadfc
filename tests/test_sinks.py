"""Delivery sinks: exact round trips, key order, zero fill, header checks."""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from parcelspark.schema import ITEM_COLUMNS
from parcelspark.sources import sinks


def test_snapshot_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up values with commas, quotes, line breaks and blanks.
    values = ['A, "B"', "line1\nline2", "  padded ", None, "nan", "", "plain"]
    rows = [tuple(values[(i + j) % len(values)] for j in range(len(ITEM_COLUMNS))) for i in range(7)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ITEM_COLUMNS))
    snapshot = str(tmp_path / "snap")
    want = df.select(*[sinks.delivery_value(c).alias(c) for c in ITEM_COLUMNS])
    for new, rows in ((str(tmp_path / "new1"), want), (str(tmp_path / "new2"), want.limit(2))):
        sinks.write_csv_snapshot(rows, new)
        sinks.put_in_place(spark, new, snapshot)
        back = sinks.read_string_csv(spark, snapshot)
        assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("\ufeffextra,b,a\n1,two,0012E3\n", encoding="utf-8")
    assert sinks.read_string_csv(spark, str(path), ("a", "b")).collect() == [("0012E3", "two")]
    with pytest.raises(ValueError, match="c"):
        sinks.read_string_csv(spark, str(path), ("a", "c"))


def test_header_append_fails_before_writing(spark, tmp_path):
    df = spark.createDataFrame([("x",)], "case_number string")
    with pytest.raises(ValueError):
        sinks.append_in_header_order(df, str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()


def test_header_append_writes_header_order(spark, odd, tmp_path):
    df = spark.read.parquet(f"{odd}/auction_items.parquet").withColumn("extra", F.lit(1))
    for n in (1, 2):
        assert sinks.append_in_header_order(df, str(tmp_path / "t")).count() == df.count()
        back = spark.read.parquet(str(tmp_path / "t"))
        assert back.columns == list(ITEM_COLUMNS)
        assert back.count() == n * df.count()


def test_union_of_unlike_record_sets_fills_missing_columns(spark):
    a = spark.createDataFrame([("x", "1")], "case_number string, county string")
    b = spark.createDataFrame([("y", "addr"), ("y", "addr")], "case_number string, current_address string")
    rows = sorted(sinks.union_records(a, b).collect(), key=lambda r: (r.case_number, r.current_address or ""))
    assert [tuple(r) for r in rows] == [("x", "1", None), ("y", None, "addr"), ("y", None, "addr")]


def test_partitioned_write_splits_a_hot_value_and_keeps_every_row(spark, tmp_path):
    # Made-up rows: one host-day holds 9 of every 10 rows.
    pad = [hashlib.sha256(str(i).encode()).hexdigest() * 4 for i in range(20000)]
    rows = [("hot" if i % 10 else f"h{i % 7}", "d", i, pad[i]) for i in range(20000)]
    df = spark.createDataFrame(rows, "host string, day string, n int, pad string")
    path = str(tmp_path / "parts")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "256KB")
    try:
        sinks.write_partitioned(df, path, ["host", "day"])
    finally:
        spark.conf.set(key, old)
    back = spark.read.parquet(path)
    assert back.count() == len(rows)
    assert back.select("n").distinct().count() == len(rows)
    hot_files = [f for f in os.listdir(os.path.join(path, "host=hot", "day=d")) if f.endswith(".parquet")]
    assert len(hot_files) > 1
