"""Where published amounts come from: the form cell, its version and the mapping row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.operators.publish import mapped_matches
from payline.schemas import FORM_KEY

# Roles of the mapping, and what the report calls them.
ROLE_NAMES = {"paid": "paid", "target": "target", "target_min": "min", "target_max": "max"}


def published_origin(plan_vals: DataFrame, mapping: DataFrame, dataset: DataFrame, values: DataFrame, history: DataFrame, plan: int) -> DataFrame:
    """One row per payee, pay type, year and role that a publish writes, with the ids that lead back to the amount.

    A publish takes the greatest text of a role. The aggregate that finds it
    carries the ids along: of cells with that text the lowest ``id_value``, of
    its mapping rows the lowest. ``confirmed`` tells whether the cell's newest
    version in the history holds the same text.
    """
    matches = mapped_matches(plan_vals.where(F.col("id_payee").isNotNull()), mapping, plan)
    source = F.struct("input_value", (-F.col("id_value")).alias("value_rank"), (-F.col("mapping_id")).alias("mapping_rank"))
    keys = ["id_payee", "payroll_type_code", "year", "role"]
    amounts = matches.groupBy(*keys).agg(F.max(source).alias("source"))
    planned = dataset.where(F.col("id_plan") == plan).select("id_payee").distinct()
    amounts = amounts.join(planned, "id_payee", "left_semi").select(
        *keys, F.col("source.input_value").alias("value"), (-F.col("source.value_rank")).alias("id_value"), (-F.col("source.mapping_rank")).alias("mapping_id")
    )
    # The history shrinks to the cells in question before their newest versions are sought.
    cells = amounts.join(values.select("id_value", *FORM_KEY), "id_value")
    wanted = history.join(cells.select(*FORM_KEY).distinct(), FORM_KEY, "left_semi")
    newest = wanted.groupBy(*FORM_KEY).agg(F.max(F.struct("input_date", "id_histo", "input_value")).alias("newest"))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return cells.join(newest, FORM_KEY, "left").select(
        "id_payee",
        "payroll_type_code",
        "year",
        names[F.col("role")].alias("role"),
        "value",
        "id_value",
        "mapping_id",
        F.col("newest.id_histo").alias("id_histo"),
        F.coalesce(F.col("newest.input_value") == F.col("value"), F.lit(False)).alias("confirmed"),
    )
