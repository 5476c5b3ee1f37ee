"""Report-access audit over the security tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.operators.common import small_side


def report_access(
    grants: DataFrame,
    profiles: DataFrame,
    module_rights: DataFrame,
    modules: DataFrame,
    rights: DataFrame,
    module_types: DataFrame,
    reports: DataFrame,
    module_type: str = "report",
    right: str = "read",
    excluded_profile: str = "administrator",
) -> DataFrame:
    """(profile, report) pairs holding ``right`` on modules of ``module_type``, sorted, repeats kept.

    The profile named ``excluded_profile`` is left out. The small lookup
    tables are broadcast when their size check allows; grants and module
    rights join on their keys.
    """
    mt = small_side(module_types.where(F.col("name_module_type") == module_type).select("id_module_type"))
    rg = small_side(rights.where(F.col("name_right") == right).select("id_right"))
    prof = profiles.where(F.col("name_profile") != excluded_profile).select("id_profile", "name_profile")
    mods = modules.join(mt, "id_module_type", "left_semi").select("id_module", F.col("id_item").alias("id_report"))
    mr = module_rights.join(rg, "id_right", "left_semi").select("id_module_right", "id_module")
    return (
        grants.select("id_profile", "id_module_right")
        .join(prof, "id_profile", "inner")
        .join(mr, "id_module_right", "inner")
        .join(mods, "id_module", "inner")
        .join(reports.select("id_report", "name_report"), "id_report", "inner")
        .select("name_profile", "name_report")
        .orderBy("name_profile", "name_report")
    )
