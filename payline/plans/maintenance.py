"""Maintenance jobs: job titles, mapping corrections and seeds, enabling a pay type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.operators import mapping as mp
from payline.operators.timelines import title_end_dates as close_titles
from payline.operators.titles import new_titles
from payline.plans.publish import PUBLISH_RUN, run_publish
from payline.sinks.workspace import Workspace
from payline.sources.tables import Tables

MAINTENANCE_RUN = dt.datetime(2026, 5, 4, 10, 0, 0)

# New titles come from this plan's form field, effective on this day.
TITLE_PLAN = 31
TITLE_FIELD = "NEW_TITLE_2025"
TITLE_EFFECTIVE = dt.date(2025, 4, 1)
TITLE_USER = 7

# A mapping correction: rows of the year whose paid code is the old code get these codes.
CORRECTION_YEAR = 2024
CORRECTION_OLD_PAID = "PAID_PSP_POINTS_2024"
CORRECTION_CODES = {
    "target_field_code": "PAID_PSP_POINTS_2024",
    "paid_field_code": "PAID_PSP_VALUE_2024",
    "target_min_field_code": "TGT_PSP_MIN_2025",
    "target_max_field_code": "TGT_PSP_MAX_2025",
}

SEED_SCRIPT = "seed_mapping_plan_33"
SEED_FROM_PLAN = 31
SEED_TO_PLAN = 33

ENABLE_DESCRIPTION = "LTIS"
ENABLE_PLAN_NAME = "Pay Review 2024"
ENABLE_YEAR = 2025
ENABLE_FIELD = "LTI_UNITS_2025"


def run_insert_titles(tables: Tables, ws: Workspace, now: dt.datetime) -> DataFrame:
    """Back up job titles, add titles from the form and write the next state."""
    titles = ws.current("job_titles", tables.job_titles)
    ws.backup("job_titles", titles, now)
    nxt = new_titles(
        titles,
        tables.review_dataset,
        tables.plan_steps,
        tables.form_values,
        tables.form_fields,
        TITLE_PLAN,
        TITLE_FIELD,
        TITLE_EFFECTIVE,
        TITLE_USER,
        now,
    )
    return ws.write_version("job_titles", nxt)


def run_seed(tables: Tables, ws: Workspace, script: str, from_plan: int, to_plan: int, now: dt.datetime) -> DataFrame:
    """Seed ``to_plan``'s mapping from ``from_plan`` once; a logged script adds nothing."""
    mapping = ws.current("pay_mapping", tables.pay_mapping)
    if ws.is_released(script):
        return mapping
    nxt = ws.write_version("pay_mapping", mp.append_mapping_rows(mapping, mp.seed_rows(mapping, from_plan, to_plan)))
    ws.log_release(script, now)
    return nxt


def run_enable_payroll_type(
    tables: Tables,
    ws: Workspace,
    description: str,
    plan_name: str,
    year: int,
    field: str,
    now: dt.datetime,
) -> DataFrame:
    """Activate the pay type described as ``description``, map ``field`` to it and republish the plan."""
    spark = tables.spark
    types = ws.current("payroll_types", tables.payroll_types)
    code = mp.lowest(types, "payroll_type_code", F.col("description") == description)
    plan = mp.lowest(tables.review_plans, "id_plan", F.col("name_plan") == plan_name)
    if code is None or plan is None:
        raise ValueError(f"no pay type described {description!r} or no plan named {plan_name!r}")
    compensation = ws.current("compensation", tables.compensation)
    ws.backup("compensation", compensation, now)
    ws.write_version("payroll_types", mp.update_where(types, F.col("payroll_type_code") == code, {"is_active": F.lit(True)}))
    row = spark.createDataFrame(
        [(year, code, field, plan)], "year int, payroll_type_code string, paid_field_code string, plan_id bigint"
    )
    mapping = ws.write_version("pay_mapping", mp.append_mapping_rows(ws.current("pay_mapping", tables.pay_mapping), row))
    return run_publish(tables, ws, plan, now, mapping=mapping, backup=False)


# -- registered queries -------------------------------------------------------


def title_end_dates(spark: SparkSession, base: str) -> DataFrame:
    """Job titles with end dates recomputed per employee."""
    return close_titles(Tables(spark, base).job_titles)


def insert_new_titles(spark: SparkSession, base: str) -> DataFrame:
    """Job titles after adding the standard plan's new-title form values; writes a version."""
    return run_insert_titles(Tables(spark, base), Workspace.new_run(spark), MAINTENANCE_RUN)


def correct_mapping(spark: SparkSession, base: str) -> DataFrame:
    """The mapping after correcting the codes of the rows with the old paid code."""
    m = Tables(spark, base).pay_mapping
    cond = (F.col("year") == CORRECTION_YEAR) & (F.col("paid_field_code") == CORRECTION_OLD_PAID)
    return mp.update_where(m, cond, CORRECTION_CODES)


def seed_mapping_once(spark: SparkSession, base: str) -> DataFrame:
    """The mapping after seeding the next plan's rows once, logged in the release log."""
    return run_seed(Tables(spark, base), Workspace.new_run(spark), SEED_SCRIPT, SEED_FROM_PLAN, SEED_TO_PLAN, MAINTENANCE_RUN)


def mapping_code_check(spark: SparkSession, base: str) -> DataFrame:
    """Every mapping code with its exact, loose and numeric form-field matches."""
    t = Tables(spark, base)
    return mp.code_check(t.pay_mapping, t.form_fields)


def enable_payroll_type(spark: SparkSession, base: str) -> DataFrame:
    """Activate the long-term incentive type, map its field and republish the plan."""
    return run_enable_payroll_type(
        Tables(spark, base), Workspace.new_run(spark), ENABLE_DESCRIPTION, ENABLE_PLAN_NAME, ENABLE_YEAR, ENABLE_FIELD, PUBLISH_RUN
    )
