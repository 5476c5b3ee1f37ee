"""What the two clocks of the form history tell: periods of equal value, and values that came too late.

A version has the time of its input (``input_date``) and that of its arrival
(``date_histo``). Cells with more versions than one task should order are
spread over their days: a window orders the versions within each day, and one
row a day those across days. Late values are found that way in all cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.operators.ordering import by_group_size
from payline.schemas import FORM_KEY

DAY_KEY = [*FORM_KEY, "day"]


def value_periods(history: DataFrame) -> DataFrame:
    """Which value each cell held from when until when, by the time of input.

    Of versions with one input time the highest ``id_histo`` counts. Neighbours
    with the same text, NULL included, form one period; the last stays open.
    Versions without a whole key are left out.
    """
    return by_group_size(history, FORM_KEY, _periods_by_cell, _periods_by_day)


def _periods_by_cell(history: DataFrame) -> DataFrame:
    """Periods from windows over whole cells, which share one shuffle and one sort."""
    cell = Window.partitionBy(*FORM_KEY)
    in_time = cell.orderBy("input_date")
    rows = history.select(*FORM_KEY, "id_histo", "input_date", "input_value").dropna(subset=FORM_KEY)
    rows = rows.withColumn("next_time", F.lead("input_date").over(cell.orderBy("input_date", "id_histo", "input_value")))
    rows = rows.where(~F.col("next_time").eqNullSafe(F.col("input_date")))
    every_row = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = F.struct("input_value")  # tells a NULL in the version before from no such version
    rows = rows.withColumns(
        {"before": F.lag(held).over(in_time), "place": F.row_number().over(in_time), "total": F.count(F.lit(1)).over(every_row)}
    )
    starts = rows.where(F.col("before").isNull() | (F.col("before") != held))
    starts = starts.withColumns({"valid_to": F.lead("input_date").over(in_time), "next_place": F.lead("place").over(in_time)})
    return starts.where(F.col("input_date").isNotNull()).select(
        *FORM_KEY,
        F.col("input_date").alias("valid_from"),
        "valid_to",
        F.col("input_value").alias("value"),
        (F.coalesce("next_place", F.col("total") + 1) - F.col("place")).alias("versions"),
    )


def _periods_by_day(history: DataFrame) -> DataFrame:
    """The same periods from windows over each cell's days."""
    newest = history.groupBy(*FORM_KEY, "input_date").agg(F.max(F.struct("id_histo", F.struct("input_value").alias("held"))).alias("v"))
    rows = newest.select(*FORM_KEY, "input_date", F.to_date("input_date").alias("day"), "v.held")
    in_day = Window.partitionBy(*DAY_KEY).orderBy("input_date")
    rows = rows.withColumns({"place": F.row_number().over(in_day), "before": F.lag("held").over(in_day)})

    # A day's first version starts a period only if the day before it ended on another value.
    inner_start = F.col("before").isNotNull() & (F.col("before") != F.col("held"))
    start = F.struct(F.col("input_date").alias("at"), F.col("place").cast("bigint").alias("place"))
    days = rows.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("size"),
        F.min(F.struct("place", "input_date", "held")).alias("first"),
        F.max(F.struct("place", "held")).alias("last"),
        F.min(F.when(inner_start, start)).alias("inner"),
    )
    by_day = Window.partitionBy(*FORM_KEY).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns(
        {
            "day_before": F.lag("last.held").over(by_day),
            "offset": F.sum("size").over(so_far) - F.col("size"),
            "total": F.sum("size").over(Window.partitionBy(*FORM_KEY)),
        }
    )
    starts_new = F.col("day_before").isNull() | (F.col("day_before") != F.col("first.held"))
    first_start = F.when(starts_new, F.struct(F.col("first.input_date").alias("at"), F.lit(1).cast("bigint").alias("place"))).otherwise(F.col("inner"))
    days = days.withColumn("starts_new", starts_new).withColumn(
        "opening", F.when(first_start.isNotNull(), F.struct(first_start["at"].alias("at"), (first_start["place"] + F.col("offset")).alias("place")))
    )
    later_days = by_day.rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("next_opening", F.first("opening", ignorenulls=True).over(later_days))

    joined = rows.join(days.select(*DAY_KEY, "starts_new", "offset", "total", "next_opening"), DAY_KEY)
    starts = joined.where((F.col("before").isNull() & F.col("starts_new")) | inner_start)
    starts = starts.withColumn("at", F.struct(F.col("input_date").alias("at"), (F.col("place") + F.col("offset")).alias("place")))
    following = F.coalesce(F.lead("at").over(in_day), F.col("next_opening"))
    return starts.withColumn("following", following).select(
        *FORM_KEY,
        F.col("input_date").alias("valid_from"),
        F.col("following.at").alias("valid_to"),
        F.col("held.input_value").alias("value"),
        (F.coalesce("following.place", F.col("total") + 1) - F.col("at.place")).alias("versions"),
    )


def late_corrections(history: DataFrame) -> DataFrame:
    """Versions that replaced a newer input with another value, and until when the wrong value stood.

    Versions arrive by ``date_histo``, then ``id_histo``; those without it never
    arrive. The newest input has the greatest ``input_date``, then ``id_histo``.
    """
    arrived = history.where(F.col("date_histo").isNotNull()).select(*FORM_KEY, "id_histo", "input_date", "input_value", "date_histo", F.to_date("date_histo").alias("day"))
    version = F.struct("input_date", "id_histo", "input_value")
    days = arrived.groupBy(*DAY_KEY).agg(F.max(version).alias("newest"), F.min("date_histo").alias("opens"))
    by_day = Window.partitionBy(*FORM_KEY).orderBy("day")
    earlier_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*DAY_KEY, F.max("newest").over(earlier_days).alias("known"), F.lead("opens").over(by_day).alias("next_day"))

    in_day = Window.partitionBy(*DAY_KEY).orderBy("date_histo", "id_histo")
    rows = arrived.withColumns(
        {
            "version": version,
            "known_today": F.max(version).over(in_day.rowsBetween(Window.unboundedPreceding, -1)),
            "next_today": F.lead("date_histo").over(in_day),
        }
    )
    rows = rows.join(days, DAY_KEY).withColumn("newest", F.greatest("known", "known_today"))
    late = rows.where((F.col("newest") > F.col("version")) & ~F.col("newest.input_value").eqNullSafe(F.col("input_value")))
    return late.select(
        "id_histo",
        *FORM_KEY,
        F.col("newest.id_histo").alias("newest_id_histo"),
        F.col("input_value").alias("wrong_value"),
        F.col("newest.input_value").alias("right_value"),
        F.col("date_histo").alias("wrong_from"),
        F.coalesce("next_today", "next_day").alias("wrong_until"),
    )
