"""Reading inputs and keeping intermediate tables."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from parcelspark.session import run_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared work folder and read back.

    Cuts the lineage: a lost executor costs a re-read and not a new computation,
    and a join on the table may split a hot key over several tasks.
    """
    path = run_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def new_folder(spark: SparkSession, name: str) -> str:
    """Full address of a new folder for ``name`` in the shared work folder, wherever Spark resolves that."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_path(spark, name))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().toString()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for files that Spark has no writer for."""
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")
