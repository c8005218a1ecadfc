"""Row numbers within groups, including a group that holds most rows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelspark.operators import listing as L
from parcelspark.operators.positions import row_number_within
from parcelspark.plans import listing


def pandas_positions(pdf, group_cols, order_cols):
    pdf = pdf.sort_values(order_cols, na_position="last", kind="mergesort")
    pdf["want"] = pdf.groupby(group_cols, dropna=False, sort=False).cumcount() + 1
    return pdf


def test_hot_group_is_numbered_like_a_window(spark):
    # Made-up rows: group "hot" holds 9 of every 10 rows, one group key is null.
    rows = [("hot" if i % 10 else ("cold%d" % (i % 7) if i % 3 else None), i % 13, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o int, uid int")
    got = row_number_within(df, ["g"], [F.col("o").asc(), F.col("uid").asc()], num_partitions=8)
    got = got.toPandas()
    want = pandas_positions(pd.DataFrame(rows, columns=["g", "o", "uid"]), ["g"], ["g", "o", "uid"])
    merged = got.merge(want, on="uid")
    assert len(merged) == len(rows)
    assert (merged["position"] == merged["want"]).all()
    slices = df.repartitionByRange(8, "g", "o", "uid").groupBy(F.spark_partition_id().alias("p"), "g").count()
    assert slices.filter(F.col("g") == "hot").count() > 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_running_position_matches_pandas(spark, request, which):
    tables = request.getfixturevalue(which)
    pages = L.with_pager(listing.preview_blocks(spark, tables))
    blocks = L.explode_blocks(pages, ["page_id", "host", "auction_date", "page_no"]).filter(
        F.col("reason").isNull()
    ).select("page_id", "block_pos", "host", "auction_date", "page_no").toPandas()
    want = pandas_positions(blocks, ["host", "auction_date"], ["page_no", "page_id", "block_pos"])
    got = listing.running_position(spark, tables).toPandas()
    merged = got.merge(want, on=["page_id", "block_pos"])
    assert len(merged) == len(got) == len(want)
    assert (merged["position"] == merged["want"]).all()


def test_positions_hold_with_other_columns_in_the_input(spark):
    df = spark.range(1_000_000).selectExpr("id % 3 as g", "id as n", "sha1(string(id)) as other")
    got = row_number_within(df, ["g"], [F.col("n")], "position", 16)
    assert got.filter("position != cast((n - g) / 3 as bigint) + 1").count() == 0
    assert got.count() == 1_000_000
