"""Maintenance of the pay-type mapping and the pay-type list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.operators.common import assign_ids, next_id_base, small_side
from payline.schemas import MAPPING_COLUMNS, MAPPING_ROLES


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column | str]) -> DataFrame:
    """Set columns on rows meeting ``condition``, all in one pass that sees only old values."""
    cond = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {name: F.when(cond, F.lit(v) if isinstance(v, str) else v).otherwise(F.col(name)) for name, v in assignments.items()}
    )


def seed_rows(mapping: DataFrame, from_plan: int, to_plan: int) -> DataFrame:
    """Distinct mapping rows of ``from_plan`` (NULL equal to NULL), re-targeted at ``to_plan``."""
    cols = [c for c in MAPPING_COLUMNS if c not in ("id", "plan_id")]
    return (
        mapping.where(F.col("plan_id") == from_plan)
        .select(*cols)
        .distinct()
        .withColumn("plan_id", F.lit(to_plan).cast("bigint"))
    )


def append_mapping_rows(mapping: DataFrame, rows: DataFrame) -> DataFrame:
    """``mapping`` plus ``rows`` with new ids above every existing id (unlisted columns NULL)."""
    added = assign_ids(rows, "id", next_id_base(mapping, "id"))
    return mapping.select(*MAPPING_COLUMNS).unionByName(added, allowMissingColumns=True).select(*MAPPING_COLUMNS)


def _loose(c: Column) -> Column:
    return F.lower(F.rtrim(c))


def code_check(mapping: DataFrame, fields: DataFrame) -> DataFrame:
    """Each non-null mapping code with its exact, loose (case and trailing spaces) and numeric matches."""
    codes = mapping.select(
        F.col("id").alias("mapping_id"),
        "plan_id",
        F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("code")) for r, c in MAPPING_ROLES])).alias("rc"),
    ).select("mapping_id", "rc.role", "rc.code", "plan_id").where(F.col("code").isNotNull())
    f = small_side(fields.select("code_field", "type_value", _loose(F.col("code_field")).alias("loose")))
    joined = codes.join(f, _loose(F.col("code")) == F.col("loose"), "left")
    exact = F.col("code_field") == F.col("code")
    return joined.groupBy("mapping_id", "role", "code", "plan_id").agg(
        F.count(F.when(exact, 1)).alias("exact_fields"),
        F.count("code_field").alias("loose_fields"),
        F.count(F.when(exact & (F.col("type_value") == 2), 1)).alias("numeric_fields"),
    )


def lowest(df: DataFrame, value_col: str, condition: Column):
    """The lowest ``value_col`` among rows meeting ``condition`` (a one-value aggregate), or None."""
    row = df.where(condition).agg(F.min(value_col).alias("v")).first()
    return None if row is None else row["v"]
