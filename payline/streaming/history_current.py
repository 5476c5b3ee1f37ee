"""Current version of every form cell, maintained from change history read as a stream.

Each micro-batch writes, per cell, its version with the greatest (input_date,
id_histo) to its own folder of the output (overwritten if the batch is
replayed), and the current table is the newest version per cell over those
folders. So a late version never replaces a newer one, none is dropped, and
the stream keeps no state in memory. Every few batches the folders are folded
into a snapshot. Progress lives in the checkpoint, so a restart resumes where
the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payline.schemas import FORM_HISTORY_COLUMNS, FORM_HISTORY_SCHEMA, FORM_KEY

VALUE_COLUMNS = [c for c in FORM_HISTORY_COLUMNS if c not in FORM_KEY]


def _version():
    rest = [c for c in VALUE_COLUMNS if c not in ("input_date", "id_histo")]
    return F.struct("input_date", "id_histo", *rest)


def _newest(df: DataFrame) -> DataFrame:
    """The newest version of every cell."""
    newest = df.groupBy(*FORM_KEY).agg(F.max(_version()).alias("v"))
    return newest.select(*[F.col(f"v.{c}").alias(c) if c not in FORM_KEY else F.col(c) for c in FORM_HISTORY_COLUMNS])


def start(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the landed files are read.

    Every ``compact_every`` batches it writes a snapshot of the current state.
    """
    reader = spark.readStream.schema(FORM_HISTORY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _newest(batch).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id:09d}")
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, output_dir)

    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _folders(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of finished sub-folders named ``<prefix>=<number>``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(out)


def current(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current version per cell: the latest snapshot plus every batch written after it."""
    snapshots = _folders(spark, output_dir, "snapshot")
    start = snapshots[-1][0] if snapshots else -1
    paths = [p for n, p in _folders(spark, output_dir, "batch") if n > start]
    if snapshots:
        paths.append(snapshots[-1][1])
    if not paths:
        return spark.createDataFrame([], FORM_HISTORY_SCHEMA)
    updates = spark.read.schema(FORM_HISTORY_SCHEMA).parquet(*paths)
    return _newest(updates)


def compact(spark: SparkSession, output_dir: str) -> int | None:
    """Write the current state as a snapshot after the newest batch; return its batch number.

    Later reads start from the snapshot, so they no longer scan older batch
    folders. Old folders are kept; a snapshot only shortens what is read.
    """
    batches = _folders(spark, output_dir, "batch")
    if not batches:
        return None
    last = batches[-1][0]
    if any(number >= last for number, _ in _folders(spark, output_dir, "snapshot")):
        return last
    current(spark, output_dir).write.mode("overwrite").parquet(f"{output_dir}/snapshot={last:09d}")
    return last
