"""Locating inputs and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wxlake.sources.fs import Files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their staged tables, stream checkpoints and commit logs
    below it, so every executor sees them and lineage can be cut. A
    local-mode session without the setting gets a fresh private folder;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="wxlake-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    Files(spark).mkdirs(path)
    return path


def staged(df: DataFrame, purpose: str, by: tuple = ()) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back.

    Later steps start from these files, and the planner knows their size, so it
    can send a small table to a large one instead of shuffling both. ``by`` names
    columns to lay the files out by, for later filters on them.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
