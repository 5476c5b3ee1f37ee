"""Intermediate results that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payline.config import require_shared_checkpoint_dir


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder that all executors share, and read it from there.

    The folder is the session's ``spark.checkpoint.dir``; without one this fails.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(require_shared_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
