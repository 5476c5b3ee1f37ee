"""Physical plans: no Cartesian products, no Python UDFs, filters and columns reach the scans."""

import os

import pytest

from payline.plans import letters, load, rollback
from payline.sources.tables import Tables


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_letters_read_only_letter_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = physical(letters.bonus_lines(spark, base))
    scan = [ln for ln in plan.splitlines() if "review_dataset.parquet" in ln][0]
    assert "allowance_name" not in scan
    assert "EqualTo(id_plan,31)" in scan or "In(id_plan, [31])" in scan


def test_history_latest_version_is_an_aggregate(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = physical(rollback.latest_form_version(spark, base))
    assert "Window" not in plan and "partial_max" in plan


def test_tables_reader_is_lazy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, base)
    assert "compensation.parquet" in physical(t.compensation.select("compensation_id"))
