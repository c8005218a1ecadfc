"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, which is then recorded in the
    session so every later job of the session uses the same one. On a cluster an
    unset folder is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None) or ""
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
        )
    path = tempfile.mkdtemp(prefix="parcelspark-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_path(spark: SparkSession, name: str) -> str:
    """Stable location of the table ``name`` below the work folder."""
    return os.path.join(work_dir(spark), "tables", name)


def run_path(spark: SparkSession, name: str) -> str:
    """A location for ``name`` that no earlier run has used."""
    return os.path.join(work_dir(spark), "runs", name, uuid.uuid4().hex)
