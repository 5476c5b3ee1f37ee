"""Form-value change history: latest versions, point-in-time views and rollback.

History has two clocks: ``date_histo`` (when a version was recorded) decides
which versions fall before a cutoff, and ``input_date`` then ``id_histo``
decide which of those is the newest. Every "newest version per cell" is an
aggregate over a struct ordered by those two columns, not a window, so one
cell holding a large share of all versions is combined on the map side
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions.dates import timestamp
from payline.operators.common import small_side
from payline.operators.ordering import neighbours
from payline.schemas import FORM_HISTORY_COLUMNS, FORM_KEY, FORM_VALUE_COLUMNS, RESTORED_COLUMNS


def _version(columns: list[str]) -> Column:
    """A struct whose ordering is (input_date, id_histo), carrying ``columns``."""
    rest = [c for c in columns if c not in ("input_date", "id_histo")]
    return F.struct("input_date", "id_histo", *rest)


def _before(cutoff: dt.datetime) -> Column:
    return F.col("date_histo") < timestamp(cutoff)


def _after(cutoff: dt.datetime) -> Column:
    return F.coalesce(F.col("date_histo") > timestamp(cutoff), F.lit(False))


def changed_keys(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Cells with versions recorded strictly after the cutoff, with their count and last date."""
    return (
        history.where(F.col("date_histo") > timestamp(cutoff))
        .groupBy(*FORM_KEY)
        .agg(F.count(F.lit(1)).alias("versions_after"), F.max("date_histo").alias("last_date_histo"))
    )


def latest_version(history: DataFrame) -> DataFrame:
    """Each cell's whole newest history row (greatest input_date, then id_histo)."""
    cols = [c for c in FORM_HISTORY_COLUMNS if c not in FORM_KEY]
    best = history.groupBy(*FORM_KEY).agg(F.max(_version(cols)).alias("v"))
    return best.select(*[F.col(f"v.{c}").alias(c) if c not in FORM_KEY else F.col(c) for c in FORM_HISTORY_COLUMNS])


def version_as_of(history: DataFrame, as_of: dt.datetime, columns: list[str]) -> DataFrame:
    """Per cell in history, the newest version recorded strictly before ``as_of`` (NULLs if none)."""
    best = history.groupBy(*FORM_KEY).agg(F.max(F.when(_before(as_of), _version(columns))).alias("v"))
    return best.select(*FORM_KEY, *[F.col(f"v.{c}").alias(c) for c in columns])


def restore_plan(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Changed cells with their restore version; only their history is aggregated.

    ``restore`` is NULL when the cell has no version recorded before the
    cutoff; versions exactly at the cutoff neither mark a change nor restore.
    """
    changed = history.where(_after(cutoff)).select(*FORM_KEY).distinct()
    earlier = history.where(_before(cutoff)).join(changed, FORM_KEY, "left_semi")
    newest = earlier.groupBy(*FORM_KEY).agg(F.max(_version(RESTORED_COLUMNS + ["id_histo"])).alias("restore"))
    return changed.join(newest, FORM_KEY, "left").select(*FORM_KEY, "restore")


def restore_to_cutoff(values: DataFrame, history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Live cells after restoring changed cells to their last version before the cutoff.

    A changed cell with a restore version takes its ten value columns, NULLs
    included; one without is deleted. Unchanged cells stay; nothing is inserted.
    """
    plan = restore_plan(history, cutoff)
    keyed = values.join(plan.withColumn("is_changed", F.lit(True)), FORM_KEY, "left")
    kept = keyed.where(~(F.coalesce(F.col("is_changed"), F.lit(False)) & F.col("restore").isNull()))
    restored = F.coalesce(F.col("is_changed"), F.lit(False))
    return kept.select(
        *[
            F.when(restored, F.col(f"restore.{c}")).otherwise(F.col(c)).alias(c) if c in RESTORED_COLUMNS else F.col(c)
            for c in FORM_VALUE_COLUMNS
        ]
    )


def purge_history(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """History without versions recorded strictly after the cutoff (NULL dates stay). Idempotent."""
    return history.where(~_after(cutoff))


def rollback_preview(values: DataFrame, history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """For each live row of a changed cell: restore or delete, with before and after values."""
    plan = restore_plan(history, cutoff)
    rows = values.join(plan, FORM_KEY, "inner")
    has_restore = F.col("restore").isNotNull()
    differs = F.lit(False)
    for c in RESTORED_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"restore.{c}"))
    return rows.select(
        "id_value",
        *FORM_KEY,
        F.when(has_restore, F.lit("restore")).otherwise(F.lit("delete")).alias("action"),
        F.col("input_value").alias("input_value_before"),
        F.col("restore.input_value").alias("input_value_after"),
        F.col("input_date").alias("input_date_before"),
        F.col("restore.input_date").alias("input_date_after"),
        F.col("restore.id_histo").alias("restored_from"),
        F.when(has_restore, differs).otherwise(F.lit(True)).alias("differs"),
    )


def drift(values: DataFrame, history: DataFrame) -> DataFrame:
    """Live cells that disagree with their newest history version, or lack one side."""
    newest = latest_version(history).select(
        *FORM_KEY,
        F.col("id_value").alias("h_id_value"),
        F.col("input_value").alias("history_value"),
        F.col("input_date").alias("history_input_date"),
        F.lit(True).alias("in_history"),
    )
    live = values.select(
        *FORM_KEY,
        "id_value",
        F.col("input_value").alias("live_value"),
        F.col("input_date").alias("live_input_date"),
        F.lit(True).alias("in_live"),
    )
    both = live.join(newest, FORM_KEY, "full_outer")
    status = (
        F.when(F.col("in_history").isNull(), F.lit("no_history"))
        .when(F.col("in_live").isNull(), F.lit("no_live_row"))
        .when(
            ~F.col("live_value").eqNullSafe(F.col("history_value"))
            | ~F.col("live_input_date").eqNullSafe(F.col("history_input_date")),
            F.lit("differs"),
        )
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *FORM_KEY,
        F.coalesce("id_value", "h_id_value").alias("id_value"),
        "status",
        "live_value",
        "history_value",
        "live_input_date",
        "history_input_date",
    )


def edit_activity(history: DataFrame, fields: DataFrame) -> DataFrame:
    """Versions, distinct cells and distinct editors per field and recording day."""
    per_day = history.groupBy("id_field", F.to_date("date_histo").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("id_ind", "id_step").alias("cells"),
        F.count_distinct("user_histo").alias("editors"),
    )
    names = small_side(fields.select("id_field", "code_field"))
    return per_day.join(names, "id_field", "left").select("id_field", "code_field", "day", "versions", "cells", "editors")


def change_trail(history: DataFrame) -> DataFrame:
    """Versions that changed a cell's text, with the text before and after.

    Versions follow each other by input date, then history id. A cell's first
    version counts as a change; NULL equals NULL.
    """
    rows = history.select("id_histo", *FORM_KEY, "input_value", "input_date", "user_histo", "date_histo")
    before = {"old_value": ("input_value", "prev"), "before": ("id_histo", "prev")}
    rows = neighbours(rows.withColumn("day", F.to_date("input_date")), FORM_KEY, ["day", "input_date", "id_histo"], before)
    change = (
        F.when(F.col("before").isNull(), "first")
        .when(F.col("old_value").isNull(), "set")
        .when(F.col("input_value").isNull(), "cleared")
        .otherwise("changed")
    )
    changed = rows.where(F.col("before").isNull() | ~F.col("old_value").eqNullSafe(F.col("input_value")))
    return changed.select(
        "id_histo", *FORM_KEY, change.alias("change"), "old_value", F.col("input_value").alias("new_value"), "user_histo", "date_histo"
    )
