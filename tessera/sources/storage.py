"""Where jobs keep the tables, checkpoints and models they write.

Written state goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor or a restarted driver can read
it back. Each run takes a fresh sub-folder; nothing is ever overwritten or
removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """Neither a checkpoint directory nor an explicit location was given."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolder(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder, "
            "or pass an explicit location"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh, unique folder for one run of the job ``name``."""
    root = base.rstrip("/") if base else shared_root(spark) + "/tessera"
    return f"{root}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet to a location no run has used yet."""
    df.write.mode("errorifexists").parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return a DataFrame that reads the written copy.

    This cuts the lineage: later stages read the files and survive lost
    executors without recomputing the upstream plan.
    """
    write_table(df, path)
    return spark.read.parquet(path)
