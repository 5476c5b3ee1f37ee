"""Session settings the jobs are designed for.

The jobs leave physical choices to Spark; these settings let Adaptive Query
Execution make them at run time: coalesce small shuffle partitions, split
skewed join partitions, and turn a shuffle join into a broadcast once the
real size of one side is known. ``spark.checkpoint.dir`` must name a folder
on shared storage; jobs write their outputs and checkpoints there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a cluster run; each can be overridden by the caller.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_SETTINGS` (and ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def require_shared_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; jobs refuse to run without one."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root
