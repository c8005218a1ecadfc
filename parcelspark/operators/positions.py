"""Row numbers within groups that stay balanced when one group holds most rows.

``row_number() over (partition by g order by o)`` sends each group to one task,
so a group with a third of the rows is sorted by one task. Here the rows are
range-partitioned on ``(g, o)`` instead: a big group spans several partitions,
each sorted in its own task. Each row is numbered within its (partition, group)
slice, and the slice gets the count of the group's rows in earlier partitions
as an offset. The offsets come from a table of one row per (partition, group)
slice, whose size is bounded by the number of groups plus the number of
partitions, never by the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import run_path


def row_number_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out: str = "position",
    num_partitions: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """``df`` with ``out`` = 1-based row number within ``group_cols`` in ``order``.

    With ``weight``, a column of whole numbers, a row counts that many times, and ``out``
    is the number of its last one.

    ``order`` must make rows of one group distinct (include a unique key), so the
    numbering is deterministic. ``df`` is read twice, once to sample it.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    # Written once: slices and offsets must come from the same cuts, and range
    # partitioning draws new ones each time it runs.
    path = run_path(spark, "ranged_rows")
    df.repartitionByRange(n, *sort).withColumn("_slice", F.spark_partition_id()).write.mode("errorifexists").parquet(path)
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    numbered = ranged.withColumn("_local", (F.sum(weight) if weight else F.row_number()).over(local))
    slices = numbered.groupBy("_slice", *group_cols).agg(F.sum(weight or F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col("_slice") == F.col("_o_slice")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group_cols]
    joined = numbered.join(offsets, cond)
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out))
