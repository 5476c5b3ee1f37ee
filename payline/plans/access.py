"""Who may see which reports, and which listed users are employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.operators.access import report_access
from payline.operators.people import match_users, parse_user_lines
from payline.sources.tables import Tables

ADMINISTRATOR = "Administrator"


def security_tables(objects: DataFrame, grants: DataFrame) -> dict[str, DataFrame]:
    """The tables of the access report, taken from the single table of security objects."""

    def kind(name: str, *columns: str) -> DataFrame:
        return objects.where(F.col("kind") == name).select(F.col("id_object").alias(f"id_{name}"), *columns)

    def named(name: str) -> DataFrame:
        return kind(name, F.col("name").alias(f"name_{name}"))

    return {
        "grants": grants,
        "profiles": named("profile"),
        "module_rights": kind("module_right", "id_module", "id_right"),
        "modules": kind("module", "id_module_type", "id_item"),
        "rights": named("right"),
        "module_types": named("module_type"),
        "reports": named("report"),
    }


def report_access_audit(spark: SparkSession, base: str) -> DataFrame:
    """Profiles other than the administrator's that hold the read right on reports, sorted, repeats kept."""
    t = Tables(spark, base)
    return report_access(**security_tables(t.security_objects, t.grants), excluded_profile=ADMINISTRATOR)


def user_list_payees(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose names match the listed users, to check who may sign letters."""
    t = Tables(spark, base)
    return match_users(parse_user_lines(t.user_list), t.review_dataset)
