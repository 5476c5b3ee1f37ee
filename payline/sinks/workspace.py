"""A folder of job outputs on shared storage.

Parquet tables cannot be updated in place, so a job writes a table's next
state as a new version folder (``<root>/<table>/v<NNNNNN>``) and readers take
the highest version. Backups are written under a stamped name and refuse to
overwrite; an archive keeps each slice as a versioned table of its own; logs
are appends.
A version is first written under a unique name and only then takes the next
number, so it appears whole or not at all and two writers can't meet. Nothing
here deletes data except folders that the same call created.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import require_shared_checkpoint_dir
from payline.functions.dates import timestamp_suffix
from payline.schemas import AUDIT_LOG_SCHEMA, RELEASE_LOG_SCHEMA


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    return require_shared_checkpoint_dir(spark).rstrip("/")


class Workspace:
    """Job outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def new_run(cls, spark: SparkSession, prefix: str = "payline") -> "Workspace":
        """A fresh folder under the shared checkpoint root for one run."""
        return cls(spark, f"{shared_root(spark)}/{prefix}/{uuid.uuid4().hex}")

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _remove_own(self, path: str) -> None:
        fs, p = self._fs_path(path)
        if fs.exists(p):
            fs.delete(p, True)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- versioned tables --------------------------------------------------
    def versions(self, table: str) -> list[str]:
        return sorted(v for v in self.children(self.path(table)) if v.startswith("v") and v[1:].isdigit())

    def latest_path(self, table: str) -> str | None:
        done = [v for v in self.versions(table) if self.exists(f"{self.path(table)}/{v}/_SUCCESS")]
        return f"{self.path(table)}/{done[-1]}" if done else None

    def current(self, table: str, fallback: DataFrame | None = None) -> DataFrame:
        """The latest written version of ``table``, else ``fallback``."""
        latest = self.latest_path(table)
        if latest is None:
            if fallback is None:
                raise FileNotFoundError(f"no version of {table} in {self.root}")
            return fallback
        return self.spark.read.parquet(latest)

    def write_version(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it read back."""
        return self.release(table, self.prepare(table, df), df)

    def prepare(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a folder of its own that readers of ``table`` don't see yet."""
        pending = f"{self.path(table)}/_pending-{uuid.uuid4().hex}"
        try:
            df.write.parquet(pending)
        except Exception:
            self._remove_own(pending)
            raise
        return pending

    def discard(self, pending: str) -> None:
        """Remove a prepared folder that won't be released."""
        self._remove_own(pending)

    def release(self, table: str, pending: str, df: DataFrame) -> DataFrame:
        """Make a prepared folder the next version of ``table`` and return it read back."""
        target = self.next_version(table)
        self.release_together([(pending, target)])
        return self.spark.read.schema(df.schema).parquet(target)

    def next_version(self, table: str) -> str:
        """The folder of the next version of ``table``, which no other writer gets."""
        existing = self.versions(table)
        number = int(existing[-1][1:]) + 1 if existing else 1
        while not self._claim(f"{self.path(table)}/_claim-v{number:06d}"):
            number += 1
        return f"{self.path(table)}/v{number:06d}"

    def release_together(self, moves: list[tuple[str, str]]) -> None:
        """Rename prepared folders to their targets; if one fails, those already renamed are withdrawn."""
        done: list[str] = []
        try:
            for pending, target in moves:
                fs, source = self._fs_path(pending)
                if not fs.rename(source, self._fs_path(target)[1]):
                    raise OSError(f"{pending} could not become {target}")
                done.append(target)
        except Exception:
            for target in done:
                self._remove_own(target)
            raise

    def _claim(self, path: str) -> bool:
        """Create an empty file; False if it exists, so only one writer gets a number."""
        fs, p = self._fs_path(path)
        if fs.exists(p):
            return False
        try:
            fs.create(p, False).close()
        except Exception:
            if fs.exists(p):
                return False
            raise
        return True

    def write_at(self, table: str, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write ``df`` to ``<table>/<name>`` (used for per-batch versions) and read it back."""
        target = f"{self.path(table)}/{name}"
        df.write.mode(mode).parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    # -- backups, archives, logs -------------------------------------------
    def backup(self, table: str, df: DataFrame, now: dt.datetime) -> DataFrame:
        """Copy ``df`` as ``<table>_<yyyyMMddHHmmss>``; fail if that copy exists."""
        name = f"{table}_{timestamp_suffix(now)}"
        target = self.path(name)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    @staticmethod
    def slice_name(table: str, column: str, value) -> str:
        """The versioned table that holds the rows of ``table`` with one value of ``column``."""
        return f"{table}/{column}={value}"

    def replace_slice(self, table: str, df: DataFrame, column: str, value) -> DataFrame:
        """Make ``df`` the rows of ``table`` with that value; a failure leaves the old ones, an empty ``df`` clears them."""
        return self.write_version(self.slice_name(table, column, value), df.drop(column)).withColumn(column, F.lit(value))

    def read_slices(self, table: str, column: str) -> DataFrame:
        """All current slices of ``table``, with ``column`` as text."""
        found = None
        for name in sorted(c for c in self.children(self.path(table)) if c.startswith(f"{column}=")):
            if self.latest_path(f"{table}/{name}"):
                rows = self.current(f"{table}/{name}").withColumn(column, F.lit(name.split("=", 1)[1]))
                found = rows if found is None else found.unionByName(rows)
        if found is None:
            raise FileNotFoundError(f"no slice of {table} in {self.root}")
        return found

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def log_failure(self, process: str, step: str, error: BaseException, start: dt.datetime, user_id: int = -1) -> None:
        """Append one error row to the audit log."""
        row = [("compensation", process, step, f"{process} failed", str(error), start, None, user_id, True, None)]
        self.append("audit_log", self.spark.createDataFrame(row, AUDIT_LOG_SCHEMA))

    def release_log(self) -> DataFrame:
        if self.exists(self.path("release_log")):
            return self.read("release_log")
        return self.spark.createDataFrame([], RELEASE_LOG_SCHEMA)

    def log_release(self, script_name: str, now: dt.datetime) -> None:
        self.append("release_log", self.spark.createDataFrame([(script_name, now)], RELEASE_LOG_SCHEMA))

    def is_released(self, script_name: str) -> bool:
        return self.release_log().where(F.col("script_name") == script_name).limit(1).count() > 0
