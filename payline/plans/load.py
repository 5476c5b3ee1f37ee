"""Loading a staged pay upload into the effective-dated pay table.

Order of work: quality gate, resolution of payee and pay type, upsert on
(payee, pay type, award date), recomputation of every active timeline's end
dates, then precedence of professional over legacy bonus. The merged and the
closed table are each computed once, as later steps read them several times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.operators import overlaps, staging, timelines, upsert
from payline.operators.common import dry_run_diff, materialize
from payline.schemas import COMPENSATION_COLUMNS
from payline.sinks.workspace import Workspace
from payline.sources.tables import Tables

# Run time of the standard load.
LOAD_RUN = dt.datetime(2026, 5, 4, 10, 0, 0)


def load_next_state(
    staged: DataFrame, payees: DataFrame, payroll_types: DataFrame, compensation: DataFrame, now: dt.datetime, last_id: int | None = None
) -> DataFrame:
    """The pay table after loading ``staged``: gate, resolve, upsert, close ends, resolve overlaps.

    ``last_id`` is the highest id in use, by default that of ``compensation``.
    """
    return merge_lines(staging.resolve_staging(staged, payees, payroll_types), payroll_types, compensation, now, last_id)


def merge_lines(source: DataFrame, payroll_types: DataFrame, compensation: DataFrame, now: dt.datetime, last_id: int | None = None) -> DataFrame:
    """What :func:`load_next_state` does after resolving the upload to ``source``."""
    merged = materialize(upsert.upsert_compensation(compensation, source, now, last_id))
    closed = materialize(timelines.close_end_dates(merged, payroll_types))
    return overlaps.resolve_overlaps(closed)


def run_load(tables: Tables, ws: Workspace, now: dt.datetime, staged: DataFrame | None = None) -> DataFrame:
    """Load ``staged`` (default: the store's staging table) and write the next pay table.

    On failure one error row is appended to the workspace audit log and the
    previous state stays the current version.
    """
    staged = tables.staging() if staged is None else staged
    current = ws.current("compensation", tables.compensation)
    try:
        nxt = load_next_state(staged, tables.payees, tables.payroll_types, current, now)
        return ws.write_version("compensation", nxt)
    except Exception as exc:
        ws.log_failure("load_compensation", "write compensation", exc, now)
        raise


def preview_load(tables: Tables, now: dt.datetime) -> DataFrame:
    """What a load would change, without writing: inserted, deleted and updated rows."""
    before = tables.compensation
    after = load_next_state(tables.staging(), tables.payees, tables.payroll_types, before, now)
    diff = dry_run_diff(before, after, "compensation_id", COMPENSATION_COLUMNS)
    return diff.where(F.col("change").isNotNull()).select(
        "change",
        F.when(F.col("change") == "inserted", F.lit(None).cast("bigint"))
        .otherwise(F.col("b.compensation_id"))
        .alias("compensation_id"),
        F.coalesce("a.id_payee", "b.id_payee").alias("id_payee"),
        F.coalesce("a.payroll_type", "b.payroll_type").alias("payroll_type"),
        F.col("b.award_date").alias("award_date_before"),
        F.col("a.award_date").alias("award_date_after"),
        F.col("b.end_date").alias("end_date_before"),
        F.col("a.end_date").alias("end_date_after"),
        F.col("a.target_value").alias("target_value_after"),
        F.col("a.paid_value").alias("paid_value_after"),
    )


def changes_by_file(tables: Tables, now: dt.datetime) -> DataFrame:
    """Per upload file, how many pay rows a load would insert, update and delete.

    Inserted and updated rows are counted under the file id they carry after
    the load (a matched row takes its line's file id); deleted rows, and rows
    changed only by end-date or overlap rules, under the file id they had.
    """
    before = tables.compensation
    after = load_next_state(tables.staging(), tables.payees, tables.payroll_types, before, now)
    diff = dry_run_diff(before, after, "compensation_id", COMPENSATION_COLUMNS).where(F.col("change").isNotNull())
    file_id = F.when(F.col("change") == "deleted", F.col("b.file_processing_id")).otherwise(F.col("a.file_processing_id"))
    return diff.groupBy(file_id.alias("file_processing_id")).agg(
        F.count(F.when(F.col("change") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("change") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("change") == "deleted", 1)).alias("deleted"),
    )


# -- registered queries -------------------------------------------------------


def load_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Load the staged upload into compensation with the standard run time; writes the next version."""
    return run_load(Tables(spark, base), Workspace.new_run(spark), LOAD_RUN)


def staging_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Gate every staged line; rejected lines go to the workspace quarantine."""
    ws = Workspace.new_run(spark)
    gated = ws.write_version("staging_gate", staging.quality_gate(Tables(spark, base).staging()))
    gated.where(F.col("verdict") != "kept").write.mode("append").parquet(ws.path("quarantine/staging_rejected"))
    return gated


def resolve_staging(spark: SparkSession, base: str) -> DataFrame:
    """Typed source rows of the staged upload, resolved to payees and active pay types."""
    t = Tables(spark, base)
    return staging.resolve_staging(t.staging(), t.payees, t.payroll_types)


def upsert_compensation(spark: SparkSession, base: str) -> DataFrame:
    """Compensation after merging the resolved upload, before end dates and overlaps."""
    t = Tables(spark, base)
    source = staging.resolve_staging(t.staging(), t.payees, t.payroll_types)
    return upsert.upsert_compensation(t.compensation, source, LOAD_RUN)


def upload_insert_ids(spark: SparkSession, base: str) -> DataFrame:
    """The pay rows that the staged upload inserts, with ids that every run repeats."""
    t = Tables(spark, base)
    source = staging.resolve_staging(t.staging(), t.payees, t.payroll_types)
    return upsert.inserted_lines(t.compensation, source).select(
        "compensation_id", "id_payee", "personnel_number", "payroll_type", "award_date",
        "target_value", "paid_value", "currency", "pipeline_processing_id", "file_processing_id",
    )


def next_end_dates(spark: SparkSession, base: str) -> DataFrame:
    """Proposed end date of every active pay row: the day before the next award in its timeline."""
    t = Tables(spark, base)
    return timelines.next_end_dates(t.compensation, t.payroll_types)


def close_end_dates(spark: SparkSession, base: str) -> DataFrame:
    """Compensation with every active timeline's end dates recomputed."""
    t = Tables(spark, base)
    return timelines.close_end_dates(t.compensation, t.payroll_types)


def overlap_candidates(spark: SparkSession, base: str) -> DataFrame:
    """For each legacy-bonus row, the professional periods covering its start or starting inside it."""
    return overlaps.overlap_candidates(Tables(spark, base).compensation)


def resolve_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Compensation after giving professional bonus precedence over overlapping legacy periods."""
    return overlaps.resolve_overlaps(Tables(spark, base).compensation)


def load_preview(spark: SparkSession, base: str) -> DataFrame:
    """What the standard load would insert, update and delete, without writing."""
    return preview_load(Tables(spark, base), LOAD_RUN)


def load_changes_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per upload file, the rows the standard load would insert, update and delete."""
    return changes_by_file(Tables(spark, base), LOAD_RUN)


def staging_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Upload keys given by several kept lines, and whether they would hit a stored row."""
    t = Tables(spark, base)
    source = staging.resolve_staging(t.staging(), t.payees, t.payroll_types)
    return staging.key_conflicts(source, t.compensation)


def unresolved_staging_lines(spark: SparkSession, base: str) -> DataFrame:
    """Kept lines the load would drop; they are also written to the workspace quarantine."""
    t = Tables(spark, base)
    ws = Workspace.new_run(spark)
    out = ws.write_version("quarantine/unresolved_staging", staging.unresolved_lines(t.staging(), t.payees, t.payroll_types))
    return out


def compensation_backup(spark: SparkSession, base: str) -> DataFrame:
    """A stamped copy of compensation in a fresh workspace; refuses to overwrite a copy."""
    return Workspace.new_run(spark).backup("compensation", Tables(spark, base).compensation, LOAD_RUN)


def interval_overlap_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every legacy/professional pair of one payee sharing at least one day, with its kind."""
    return overlaps.overlap_pairs(Tables(spark, base).compensation)


def trim_overlaps_merge(spark: SparkSession, base: str) -> DataFrame:
    """Compensation after the trial rule for legacy periods that overlap professional ones."""
    return overlaps.trim_overlaps_merge(Tables(spark, base).compensation)


def overlap_trim_trial(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of the trial overlap rule on payees whose legacy periods meet at most one professional one each."""
    return overlaps.trim_trial(Tables(spark, base).compensation)
