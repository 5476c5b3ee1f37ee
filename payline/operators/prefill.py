"""Default values for the empty form cells of a review plan, taken from the pay table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.dates import timestamp
from payline.operators.common import assign_ids, next_id_base, small_side
from payline.operators.letter_review import latest_pay

# Mapping column naming a field and the pay column that fills it; the first wins where several reach one cell.
DEFAULT_SOURCES = [
    ("paid_field_code", "paid_value"),
    ("target_field_code", "target_value"),
    ("target_min_field_code", "target_value_min"),
    ("target_max_field_code", "target_value_max"),
]
NUMERIC_FIELD = 2


def form_defaults(
    steps: DataFrame, mapping: DataFrame, fields: DataFrame, compensation: DataFrame, form_values: DataFrame, plan: int
) -> DataFrame:
    """One row per empty cell of the plan's steps that the pay table has a value for.

    The latest mapping year wins, then the highest mapping id, then the order
    of ``DEFAULT_SOURCES``. Cells that exist, even with NULL, are left out.
    """
    sources = F.array(
        *[F.struct(F.col(code).alias("code_field"), F.lit(-i).alias("rank"), F.lit(v).alias("column")) for i, (code, v) in enumerate(DEFAULT_SOURCES)]
    )
    named = mapping.where(F.col("plan_id") == plan).select("id", F.col("year").alias("fiscal_year"), F.col("payroll_type_code").alias("payroll_type"), F.inline(sources))
    numeric = fields.where(F.col("type_value") == NUMERIC_FIELD).select("code_field", "id_field")
    wanted = small_side(named.join(numeric, "code_field"))
    value = F.coalesce(*[F.when(F.col("column") == v, F.col(v)) for _, v in DEFAULT_SOURCES])
    found = latest_pay(compensation).join(wanted, ["payroll_type", "fiscal_year"]).withColumn("value", value).where("value IS NOT NULL")
    best = found.groupBy("id_payee", "id_field").agg(F.max(F.struct("fiscal_year", "id", "rank", "value")).alias("best"))
    own = steps.where((F.col("id_plan") == plan) & F.col("id_payee").isNotNull()).select("id_step", "id_payee").distinct()
    taken = form_values.where("id_ind = 0").select("id_step", "id_field")
    return own.join(best, "id_payee").join(taken, ["id_step", "id_field"], "left_anti").select(
        "id_step",
        "id_field",
        F.lit(0).cast("bigint").alias("id_ind"),
        "id_payee",
        F.col("best.value").cast("string").alias("input_value"),
        F.col("best.value").alias("input_value_numeric"),
    )


def with_defaults(form_values: DataFrame, defaults: DataFrame, now: dt.datetime) -> DataFrame:
    """The form values as they are, and a new row for every default."""
    given = {
        "input_date": timestamp(now),
        "id_user": F.lit(-1).cast("bigint"),
        "source_value": F.lit("prefill"),
        "value_type": F.lit(NUMERIC_FIELD),
    }
    new = assign_ids(defaults.drop("id_payee").withColumns(given), "id_value", next_id_base(form_values, "id_value"))
    return form_values.unionByName(new, allowMissingColumns=True)
