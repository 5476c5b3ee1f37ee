"""Summaries of the pay table: budgets by fiscal year, percentiles, row counts, merge-key clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.dates import fiscal_year

LEGACY_AND_PROFESSIONAL = ("2020", "1600")


def fiscal_year_pay_summary(compensation: DataFrame) -> DataFrame:
    """Rows, payees and target and paid totals per (fiscal year, pay type, currency)."""
    return compensation.groupBy(
        fiscal_year("award_date").alias("fiscal_year"), "payroll_type", "currency"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_payee").alias("payees"),
        F.sum("target_value").alias("target_total"),
        F.sum("paid_value").alias("paid_total"),
        F.count("paid_value").alias("paid_rows"),
    )


def paid_value_quantiles(compensation: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of paid values per fiscal year and pay type.

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    summarises its rows before the shuffle; rank error is about 1/accuracy.
    """
    q = F.percentile_approx("paid_value", [0.1, 0.5, 0.9], accuracy)
    out = (
        compensation.where(F.col("paid_value").isNotNull())
        .groupBy(fiscal_year("award_date").alias("fiscal_year"), "payroll_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return out.select(
        "fiscal_year",
        "payroll_type",
        "n",
        *[F.col("q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
    )


def payees_by_row_count(compensation: DataFrame, types=LEGACY_AND_PROFESSIONAL) -> DataFrame:
    """Payees by their number of rows of ``types``, most first; the order is part of the result."""
    return (
        compensation.where(F.col("payroll_type").isin(list(types)))
        .groupBy("id_payee")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("id_payee").asc())
    )


def duplicate_keys(compensation: DataFrame) -> DataFrame:
    """Merge keys held by two or more rows, with their ids and whether their values agree."""
    key = ["id_payee", "payroll_type", "award_date"]
    values = F.struct("target_value", "paid_value", "currency", "end_date")
    groups = (
        compensation.where(
            F.col("id_payee").isNotNull() & F.col("payroll_type").isNotNull() & F.col("award_date").isNotNull()
        )
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list("compensation_id")).alias("ids"),
            F.min(values).alias("lo"),
            F.max(values).alias("hi"),
        )
        .where(F.col("rows") >= 2)
    )
    return groups.select(*key, "rows", "ids", F.col("lo").eqNullSafe(F.col("hi")).alias("identical_values"))
