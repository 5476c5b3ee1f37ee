"""Read-only reports over the pay table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payline.operators import fair_pay, letter_review, summaries, timelines, titles
from payline.sources.tables import Tables

# Day of the standard as-of read.
AS_OF_DAY = dt.date(2025, 12, 31)
# Plan whose letters are totalled and checked.
LETTER_PLAN = 31


def compensation_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Pay rows in effect on the standard as-of day, flagging pairs with several."""
    return timelines.in_effect(Tables(spark, base).compensation, AS_OF_DAY)


def timeline_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per active timeline: open, missing and inverted ends, overlaps and gaps."""
    t = Tables(spark, base)
    return timelines.timeline_integrity(t.compensation, t.payroll_types)


def timeline_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Each consecutive pair of an active timeline that overlaps or leaves a gap."""
    t = Tables(spark, base)
    return timelines.timeline_breaks(t.compensation, t.payroll_types)


def payees_by_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Payees ranked by their legacy and professional bonus rows."""
    return summaries.payees_by_row_count(Tables(spark, base).compensation)


def fiscal_year_pay_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, payees and target and paid totals per fiscal year, pay type and currency."""
    return summaries.fiscal_year_pay_summary(Tables(spark, base).compensation)


def paid_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of paid values per fiscal year and type."""
    return summaries.paid_value_quantiles(Tables(spark, base).compensation)


def duplicate_compensation_keys(spark: SparkSession, base: str) -> DataFrame:
    """Merge keys held by several compensation rows."""
    return summaries.duplicate_keys(Tables(spark, base).compensation)


def bonus_budget_by_unit(spark: SparkSession, base: str) -> DataFrame:
    """The standard plan's bonuses in Swiss francs by organisation unit, with subtotals."""
    letters = letter_review.plan_letters(Tables(spark, base).review_dataset, LETTER_PLAN, letter_review.BUDGET_COLUMNS)
    return letter_review.bonus_budget(letters)


def letter_pay_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Amounts that the standard plan's letters promise and the pay table does not hold."""
    t = Tables(spark, base)
    letters = letter_review.plan_letters(t.review_dataset, LETTER_PLAN, letter_review.PROMISE_COLUMNS)
    return letter_review.pay_mismatches(letters, t.compensation)


def title_pay_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's job title and base salary on any day, as one timeline."""
    t = Tables(spark, base)
    return titles.title_and_pay(t.job_titles, t.compensation)


def bonus_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Each letter's bonus among those of its peers, and whether it lies far outside."""
    letters = letter_review.plan_letters(Tables(spark, base).review_dataset, LETTER_PLAN, letter_review.BUDGET_COLUMNS)
    return fair_pay.outliers(letters)


def equal_pay_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The pay gap between women and men in the standard plan, raw and for comparable employees."""
    letters = letter_review.plan_letters(Tables(spark, base).review_dataset, LETTER_PLAN, fair_pay.GAP_COLUMNS)
    return fair_pay.pay_gap(letters)
