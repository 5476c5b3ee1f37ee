"""Checks and totals over a plan's letters before they go out. Each function takes the letters, one row per employee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions.dates import fiscal_year

BUDGET_COLUMNS = ["org_legal_entity_code", "org_department_code", "org_cost_center_code", "total_bonus_ccy", "fxrate_ccy_chf"]

# Letter column, column of the year it is for, pay type, and the pay column that must hold the same amount.
PROMISED_AMOUNTS = [
    ("rev_tb_prof_staff", "bonus_year", "2020", "paid_value"),
    ("rev_bonus_admin_staff", "bonus_year", "2030", "paid_value"),
    ("rev_discr_bonus", "bonus_year", "2070", "paid_value"),
    ("rev_target_exi_bonus", "bonus_year", "2071", "paid_value"),
    ("rev_sales_comm", "bonus_year", "2080", "paid_value"),
    ("rev_pep", "bonus_year", "2100", "paid_value"),
    ("rev_new_base_salary", "target_bonus_year", "2200", "paid_value"),
    ("rev_ltis_y1", "target_bonus_year", "2300", "paid_value"),
    ("rev_target_tb_prof_staff", "target_bonus_year", "2020", "target_value"),
    ("rev_target_pe_min", "target_bonus_year", "2100", "target_value_min"),
    ("rev_target_pe_max", "target_bonus_year", "2100", "target_value_max"),
]
PROMISE_COLUMNS = ["bonus_year", "target_bonus_year", "rev_perf_bonus", *[item for item, *_ in PROMISED_AMOUNTS]]
PAY_VALUES = ["paid_value", "target_value", "target_value_min", "target_value_max"]


def plan_letters(dataset: DataFrame, plan: int, columns: list[str]) -> DataFrame:
    """One row per employee of the plan: the dataset row with the lowest ``id_histo``, with only ``columns``."""
    first = dataset.where(F.col("id_plan") == plan).groupBy("id_payee").agg(F.min(F.struct("id_histo", *columns)).alias("first"))
    return first.select("id_payee", *[f"first.{c}" for c in columns])


def latest_pay(compensation: DataFrame) -> DataFrame:
    """Amounts of each payee's latest row per pay type and fiscal year (by award date, then id)."""
    newest = F.max(F.struct("award_date", "compensation_id", *PAY_VALUES)).alias("pay")
    keys = ["id_payee", F.col("payroll_type"), fiscal_year("award_date").cast("int").alias("fiscal_year")]
    return compensation.groupBy(*keys).agg(newest).select("id_payee", "payroll_type", "fiscal_year", *[f"pay.{v}" for v in PAY_VALUES])


def bonus_in_francs() -> Column:
    """A letter's bonus in Swiss francs; NULL without a total or a usable exchange rate."""
    return F.round(F.col("total_bonus_ccy") / F.nullif("fxrate_ccy_chf", F.lit(0)), 2)


def bonus_budget(letters: DataFrame) -> DataFrame:
    """Bonuses in Swiss francs by legal entity, department and cost centre, with subtotals on every level.

    A bonus without a usable exchange rate has no amount and counts as unconverted.
    """
    amounts = letters.select(
        F.col("org_legal_entity_code").alias("entity_code"),
        F.col("org_department_code").alias("department_code"),
        F.col("org_cost_center_code").alias("cost_centre_code"),
        bonus_in_francs().alias("chf"),
        F.col("total_bonus_ccy").isNotNull().alias("has_total"),
    )
    codes = ["entity_code", "department_code", "cost_centre_code"]
    units = amounts.rollup(*codes).agg(
        F.grouping_id().alias("rolled"),
        F.count(F.lit(1)).alias("employees"),
        F.sum("chf").cast("decimal(28,2)").alias("bonus_chf"),
        F.count_if(F.col("has_total") & F.col("chf").isNull()).alias("unconverted"),
    )
    # Each code rolled up sets one more low bit of the grouping id.
    level = F.when(F.col("rolled") == 0, "cost_centre").when(F.col("rolled") == 1, "department").when(F.col("rolled") == 3, "entity")
    return units.select(level.otherwise("total").alias("level"), *codes, "employees", "bonus_chf", "unconverted")


def pay_mismatches(letters: DataFrame, compensation: DataFrame) -> DataFrame:
    """Amounts that letters promise and the pay table does not hold; NULL and 0 promise nothing."""

    def amount(item: str) -> Column:
        if item == "rev_discr_bonus":
            return F.coalesce("rev_discr_bonus", F.lit(0)) + F.coalesce("rev_perf_bonus", F.lit(0))
        return F.col(item)

    promised = F.array(
        *[
            F.struct(
                F.lit(item).alias("item"),
                F.col(year).cast("int").alias("fiscal_year"),
                F.lit(pay_type).alias("payroll_type"),
                F.lit(column).alias("column"),
                amount(item).cast("decimal(19,2)").alias("letter_value"),
            )
            for item, year, pay_type, column in PROMISED_AMOUNTS
        ]
    )
    items = letters.select("id_payee", F.inline(promised)).where("letter_value <> 0")
    pay_types = sorted({pay_type for _, _, pay_type, _ in PROMISED_AMOUNTS})
    pay = latest_pay(compensation.where(F.col("payroll_type").isin(pay_types))).withColumn("found", F.lit(True))
    pay_value = F.coalesce(*[F.when(F.col("column") == v, F.col(v)) for v in PAY_VALUES])
    status = F.when(F.col("found").isNull(), "no_pay_row").when(F.col("pay_value").isNull(), "no_value").otherwise("differs")
    compared = items.join(pay, ["id_payee", "payroll_type", "fiscal_year"], "left").withColumn("pay_value", pay_value)
    return compared.where(~F.col("letter_value").eqNullSafe(F.col("pay_value"))).select(
        "id_payee", "item", "fiscal_year", "payroll_type", status.alias("status"), "letter_value", "pay_value"
    )
