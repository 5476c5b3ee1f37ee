"""Job titles: new open-ended titles taken from a review form, and titles beside salaries on one timeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.functions.dates import day_before, open_end, timestamp
from payline.operators.common import assign_ids, next_id_base, small_side
from payline.operators.timelines import title_end_dates
from payline.schemas import TITLE_COLUMNS

# Pay type of the base salary.
BASE_SALARY = "2200"


def new_titles(
    titles: DataFrame,
    dataset: DataFrame,
    steps: DataFrame,
    values: DataFrame,
    fields: DataFrame,
    plan: int,
    field_code: str,
    effective: dt.date,
    user_id: int,
    now: dt.datetime,
) -> DataFrame:
    """Titles after adding one from each non-blank form value of ``field_code``.

    Candidates are (dataset row, plan step, form value) triples of the plan;
    repeats insert repeats. Payees that already have a title effective that
    day are skipped. End dates are then recomputed for every employee.
    """
    field = small_side(fields.where(F.col("code_field") == field_code).select("id_field"))
    vals = values.where(F.col("input_value").isNotNull() & (F.col("input_value") != "")).join(field, "id_field", "left_semi")
    plan_steps = steps.where(F.col("id_plan") == plan).select("id_step", "id_payee")
    people = dataset.where(F.col("id_plan") == plan).select("id_payee", "personnel_number")
    candidates = people.join(plan_steps, "id_payee", "inner").join(vals.select("id_step", "input_value"), "id_step", "inner")
    taken = titles.where(F.col("effective_date") == F.lit(effective)).select("id_payee")
    fresh = candidates.join(taken, "id_payee", "left_anti")
    stamp = timestamp(now)
    added = assign_ids(
        fresh.select(
            "id_payee",
            "personnel_number",
            F.col("input_value").alias("title_code"),
            F.lit(effective).alias("effective_date"),
            open_end().alias("end_date"),
            F.lit(user_id).cast("bigint").alias("id_user"),
            F.lit(1).cast("bigint").alias("parent_id"),
            stamp.alias("created_date"),
            F.lit(None).cast("timestamp_ntz").alias("modification_date"),
        ),
        "title_id",
        next_id_base(titles, "title_id"),
    )
    return title_end_dates(titles.select(*TITLE_COLUMNS).unionByName(added.select(*TITLE_COLUMNS)))


def title_and_pay(titles: DataFrame, compensation: DataFrame, pay_type: str = BASE_SALARY) -> DataFrame:
    """Each employee's job title and salary on one timeline without gaps.

    Every date on which a title or a pay row of ``pay_type`` starts begins a
    new row, which lasts until the day before the next. It holds the latest
    title and pay row up to then (the highest id of a day), as stored. Rows
    shrink to one a day before the window, so an employee with very many rows
    weighs on no task.
    """
    title = F.struct("title_id", "title_code")
    pay = F.struct("compensation_id", F.col("paid_value").alias("salary"), "currency")
    starts = titles.select("id_payee", F.col("effective_date").alias("start_date"), title.alias("title")).unionByName(
        compensation.where(F.col("payroll_type") == pay_type).select("id_payee", F.col("award_date").alias("start_date"), pay.alias("pay")),
        allowMissingColumns=True,
    )
    days = starts.groupBy("id_payee", "start_date").agg(F.max("title").alias("title"), F.max("pay").alias("pay"))
    order = Window.partitionBy("id_payee").orderBy("start_date")
    held = days.select(
        "id_payee",
        "start_date",
        F.coalesce(day_before(F.lead("start_date").over(order)), open_end()).alias("end_date"),
        F.last("title", ignorenulls=True).over(order).alias("title"),
        F.last("pay", ignorenulls=True).over(order).alias("pay"),
    )
    return held.select("id_payee", "start_date", "end_date", "title.*", "pay.*")
