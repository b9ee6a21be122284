"""Shared scratch space for stored intermediate tables and streaming state.

Jobs that cut lineage, land extracts or keep streaming checkpoints write under
the folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a cluster). The session setting is read, never overridden here.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder. Only a session that runs in one
    process may do without: it gets a temporary folder. Elsewhere a missing
    setting is an error, since executors could not share a local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="varzea-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for "
            "stored intermediate tables and streaming checkpoints"
        )
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "varzea", f"{job}-{uuid.uuid4().hex[:12]}")


def in_parts(df: DataFrame) -> DataFrame:
    """``df`` dealt by its values into parts of bounded size, before a write that
    sorts each task's rows in memory, such as one partitioned by a column. A scan
    gives a task as much as a row group of the file holds."""
    return df.hint("rebalance", *[F.col(f"`{c}`") for c in df.columns])


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read again: its lineage ends
    there, and lost executors cost no recomputation."""
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
