"""Rolling review-form values back to a cutoff, and views of the change history.

A rollback restores every cell changed after the cutoff to its last earlier
version (or deletes it when it had none) and purges the later history. Both
outputs are computed from the same input history and written as new table
versions; :func:`preview_rollback` shows the changes without writing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payline.operators import history, periods
from payline.sinks.workspace import Workspace
from payline.sources.tables import Tables

# Cutoff of the standard rollback, and the moment of the standard as-of view.
ROLLBACK_CUTOFF = dt.datetime(2026, 4, 1, 0, 0, 0)
AS_OF = dt.datetime(2026, 2, 15, 0, 0, 0)

AS_OF_COLUMNS = ["id_histo", "id_value", "input_value", "input_value_numeric", "input_date", "date_histo"]


def run_rollback(tables: Tables, ws: Workspace, cutoff: dt.datetime) -> DataFrame:
    """Write restored form values, then the purged history; return the restored values."""
    hist = ws.current("form_history", tables.form_history)
    values = ws.current("form_values", tables.form_values)
    restored = history.restore_to_cutoff(values, hist, cutoff)
    purged = history.purge_history(hist, cutoff)
    written = ws.write_version("form_values", restored)
    ws.write_version("form_history", purged)
    return written


def preview_rollback(tables: Tables, cutoff: dt.datetime) -> DataFrame:
    return history.rollback_preview(tables.form_values, tables.form_history, cutoff)


# -- registered queries -------------------------------------------------------


def rollback_form_values(spark: SparkSession, base: str) -> DataFrame:
    """Roll form values back to the standard cutoff; writes values and purged history."""
    return run_rollback(Tables(spark, base), Workspace.new_run(spark), ROLLBACK_CUTOFF)


def rollback_preview(spark: SparkSession, base: str) -> DataFrame:
    """Which live form cells a rollback to the standard cutoff would restore or delete."""
    return preview_rollback(Tables(spark, base), ROLLBACK_CUTOFF)


def changed_form_keys(spark: SparkSession, base: str) -> DataFrame:
    """Form cells with history recorded after the standard cutoff."""
    return history.changed_keys(Tables(spark, base).form_history, ROLLBACK_CUTOFF)


def latest_form_version(spark: SparkSession, base: str) -> DataFrame:
    """Each form cell's newest history version."""
    return history.latest_version(Tables(spark, base).form_history)


def form_values_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each form cell's value as it stood before the standard as-of moment."""
    return history.version_as_of(Tables(spark, base).form_history, AS_OF, AS_OF_COLUMNS)


def restore_to_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Live form values after restoring cells changed after the standard cutoff."""
    t = Tables(spark, base)
    return history.restore_to_cutoff(t.form_values, t.form_history, ROLLBACK_CUTOFF)


def purge_history(spark: SparkSession, base: str) -> DataFrame:
    """Form history without versions recorded after the standard cutoff."""
    return history.purge_history(Tables(spark, base).form_history, ROLLBACK_CUTOFF)


def form_values_drift(spark: SparkSession, base: str) -> DataFrame:
    """Live form cells that disagree with their newest history version or lack one side."""
    t = Tables(spark, base)
    return history.drift(t.form_values, t.form_history)


def form_edit_activity(spark: SparkSession, base: str) -> DataFrame:
    """History volume per form field and recording day."""
    t = Tables(spark, base)
    return history.edit_activity(t.form_history, t.form_fields)


def form_change_trail(spark: SparkSession, base: str) -> DataFrame:
    """Who changed which form value, when, and from what to what, over the whole history."""
    return history.change_trail(Tables(spark, base).form_history)


def form_value_periods(spark: SparkSession, base: str) -> DataFrame:
    """Which value each form cell held from when until when."""
    return periods.value_periods(Tables(spark, base).form_history)


def late_form_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Form values that arrived after a newer input and replaced it, and how long they stood."""
    return periods.late_corrections(Tables(spark, base).form_history)
