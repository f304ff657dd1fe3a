"""Lineage cuts that survive lost executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _require_checkpoint_dir(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder.  On a cluster
    the setting is required, as executors share no temporary folder.
    """
    _require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below ``spark.checkpoint.dir`` that the driver and all executors see."""
    _require_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def sized_for_join(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, a checkpointed table of narrow rows, sent to every executor only if it has few rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
