"""Where jobs keep their outputs and intermediate tables.

Jobs that write (staging folders, reports, managed tables, stream
checkpoints) need a folder every executor can reach. That is the cluster's
checkpoint folder, ``spark.checkpoint.dir``. Only a local-mode session with no
such folder gets a fresh temporary one; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared work folder (its checkpoint folder)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the work folder."""
    return f"{work_dir(spark)}/loglens/{name}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, name: str) -> str:
    """Create a fresh catalog database stored under the work folder, so that
    managed tables of one run never collide with leftovers of another."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    location = new_path(spark, f"warehouse-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return it read back.

    Cuts the lineage at a shared folder, so later actions reuse the result
    instead of recomputing it, and a lost executor does not force a rerun of
    everything before it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
