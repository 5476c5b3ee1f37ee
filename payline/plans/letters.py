"""Letter jobs: the content of every letter of a plan, written partitioned by plan.

Regular and identified-staff compensation letters come from plan 31 by
default and promotion letters from plan 32. The step queries expose each
part of the content on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payline.functions.amounts import PATTERNS, format_pattern
from payline.operators import letters as L
from payline.operators import measures as M
from payline.operators.common import materialize
from payline.sinks.workspace import Workspace
from payline.sources.tables import Tables

COMPENSATION_PLAN = 31
PROMOTION_PLAN = 32

PERSON = ["gender", "firstname", "lastname", "org_cost_center_desc", "org_department_desc", "is_usa"]
HEADER = ["ref_location", "bonus_year", "target_bonus_year", "freeze_date"]
REGION = ["ref_regulatory_region_code"]
BONUS = [
    "rev_tb_prof_staff",
    "rev_bonus_admin_staff",
    "rev_discr_bonus",
    "rev_perf_bonus",
    "rev_sales_comm",
    "rev_pep",
    "pe_value_current_ccy",
    "rev_target_exi_bonus",
    "total_bonus_ccy",
]
FORWARD = [
    "rev_new_base_salary",
    "base_salary_currency",
    "rev_target_tb_prof_staff",
    "target_bonus_currency",
    "rev_target_pe_min",
    "rev_target_pe_max",
    "rev_ltis_y1",
    "target_bonus_year",
]
TARGETS = ["bonus_currency", "target_bonus_prof_staff", "target_bonus_admin_staff"]
RANGES = ["target_pe_point_min", "target_pe_point_max", "rev_target_pe_min", "rev_target_pe_max"]
FX = ["bonus_currency", "fxrate_ccy_chf"]
IDENTIFIED = [
    "org_legal_entity_code",
    "deferred_cash_bonus_amount",
    "deferred_amount_ym1_2third",
    "deferred_amount_ym2_1third",
    "total_restricted_y",
    "deferral_3y_pct",
    "coinv_overall_pct",
    "coinv_quota_amount",
]
PROMOTION = ["process", "new_title_desc"]


def _cols(*groups: list[str]) -> list[str]:
    out: list[str] = []
    for g in groups:
        out.extend(x for x in g if x not in out)
    return out


def rows(spark: SparkSession, base: str, plans, *groups: list[str]) -> DataFrame:
    return L.letter_rows(Tables(spark, base).review_dataset, plans, _cols(*groups))


def regular_content(letters: DataFrame) -> DataFrame:
    return letters.select(
        *L.LETTER_KEY,
        L.addressee().alias("addressee"),
        L.org_line("regular").alias("org_line"),
        L.dateline("regular").alias("dateline"),
        L.compensation_title().alias("title"),
        L.region_variant().alias("wording_variant"),
        L.region_variant().alias("signer_key"),
        L.bonus_lines().alias("bonus_lines"),
        L.bonus_notice().alias("bonus_notice"),
        L.forward_lines().alias("forward_lines"),
        L.forward_notice().alias("forward_notice"),
        L.lti_series().alias("lti_series"),
        L.target_note("target_bonus_prof_staff").alias("prof_target_note"),
        L.regular_range().alias("points_range"),
        F.concat(L.fx_label(), L.fx_rate_text()).alias("fx_note"),
    )


def identified_content(letters: DataFrame) -> DataFrame:
    return letters.select(
        *L.LETTER_KEY,
        L.addressee().alias("addressee"),
        L.org_line("identified").alias("org_line"),
        L.dateline("identified").alias("dateline"),
        L.compensation_title().alias("title"),
        L.flag_variant().alias("signer_key"),
        L.deferred_bonus_lines().alias("bonus_lines"),
        L.suppressed().alias("bonus_suppressed"),
        L.deferred_forward_lines().alias("forward_lines"),
        L.restricted_lines().alias("restricted_lines"),
        F.col("deferral_3y_pct").alias("deferral_pct"),
        F.col("coinv_overall_pct").alias("coinv_pct"),
        L.coinvestment_text().alias("coinv_amount_text"),
        L.target_note("target_bonus_prof_staff", suppress_for_us=False).alias("prof_target_note"),
        L.identified_range().alias("points_range"),
        F.concat(L.fx_label(), L.fx_rate_text()).alias("fx_note"),
    )


def promotion_content(letters: DataFrame) -> DataFrame:
    return letters.select(
        *L.LETTER_KEY,
        L.addressee().alias("addressee"),
        L.org_line("promotion").alias("org_line"),
        L.dateline("promotion").alias("dateline"),
        L.subject_variant().alias("subject_variant"),
        L.closing().alias("closing"),
        L.flag_variant().alias("title_style"),
        L.flag_variant().alias("signer_key"),
        "new_title_desc",
        L.effective_date().alias("effective_date"),
    )


def write_letters(ws: Workspace, table: str, content: DataFrame, plan: int) -> DataFrame:
    """Replace the plan's partition of a letters table and return it read back."""
    written = ws.replace_slice(table, content, "id_plan", plan)
    return written.withColumn("id_plan", F.col("id_plan").cast("bigint")).select(*content.columns)


ALL_GROUPS = [PERSON, HEADER, REGION, BONUS, FORWARD, TARGETS, RANGES, FX, IDENTIFIED]


def run_compensation_letters(tables: Tables, ws: Workspace, plan: int = COMPENSATION_PLAN) -> dict[str, DataFrame]:
    """Write the regular and identified letters of ``plan`` from one pass over the dataset.

    The first-row aggregate runs once and is checkpointed; both contents are
    projections of it, each written to its letters table partitioned by plan.
    """
    first = materialize(L.letter_rows(tables.review_dataset, [plan], _cols(*ALL_GROUPS)))
    return {
        "regular_letters": write_letters(ws, "regular_letters", regular_content(first), plan),
        "identified_letters": write_letters(ws, "identified_letters", identified_content(first), plan),
    }


# -- registered queries -------------------------------------------------------


def regular_letters(spark: SparkSession, base: str) -> DataFrame:
    """Regular compensation-letter content for the standard plan, written by plan."""
    letters = rows(spark, base, [COMPENSATION_PLAN], PERSON, HEADER, REGION, BONUS, FORWARD, TARGETS, RANGES, FX)
    return write_letters(Workspace.new_run(spark), "regular_letters", regular_content(letters), COMPENSATION_PLAN)


def identified_letters(spark: SparkSession, base: str) -> DataFrame:
    """Identified-staff letter content for the standard plan, written by plan."""
    letters = rows(spark, base, [COMPENSATION_PLAN], *ALL_GROUPS)
    return write_letters(Workspace.new_run(spark), "identified_letters", identified_content(letters), COMPENSATION_PLAN)


def promotion_letters(spark: SparkSession, base: str) -> DataFrame:
    """Promotion and election letter content for the promotion plan, written by plan."""
    letters = rows(spark, base, [PROMOTION_PLAN], PERSON, HEADER, PROMOTION)
    return write_letters(Workspace.new_run(spark), "promotion_letters", promotion_content(letters), PROMOTION_PLAN)


def letter_inputs(spark: SparkSession, base: str) -> DataFrame:
    """One letter input row per employee of the standard plan, from its first dataset row."""
    letters = rows(spark, base, [COMPENSATION_PLAN], ["bonus_year", "target_bonus_year", "firstname", "lastname"])
    cols = ["bonus_year", "target_bonus_year", "firstname", "lastname", "rows_in_dataset"]
    return letters.select("id_histo", *L.LETTER_KEY, *cols)


def letter_addressee(spark: SparkSession, base: str) -> DataFrame:
    """Addressee and organisation lines: regular and identified kinds on plan 31, promotion on 32.

    One first-row aggregate over both plans, then one row per kind.
    """
    letters = rows(spark, base, [COMPENSATION_PLAN, PROMOTION_PLAN], PERSON)

    def kind(name: str):
        return F.struct(F.lit(name).alias("kind"), L.org_line(name).alias("org_line"))

    kinds = F.when(
        F.col("id_plan") == COMPENSATION_PLAN, F.array(kind("regular"), kind("identified"))
    ).otherwise(F.array(kind("promotion")))
    return letters.select(*L.LETTER_KEY, L.addressee().alias("addressee"), F.explode(kinds).alias("k")).select(
        *L.LETTER_KEY, "k.kind", "addressee", "k.org_line"
    )


def letter_header(spark: SparkSession, base: str) -> DataFrame:
    """Dateline and title of each compensation letter (plan 31) and promotion letter (plan 32)."""
    letters = rows(spark, base, [COMPENSATION_PLAN, PROMOTION_PLAN], HEADER)
    promo = F.col("id_plan") == PROMOTION_PLAN
    return letters.select(
        *L.LETTER_KEY,
        F.when(promo, L.dateline("promotion")).otherwise(L.dateline("regular")).alias("dateline"),
        F.when(promo, F.lit(None).cast("string")).otherwise(L.compensation_title()).alias("title"),
    )


def letter_variants(spark: SparkSession, base: str) -> DataFrame:
    """Wording variant, footnote set and signer group of each regular letter."""
    letters = rows(spark, base, [COMPENSATION_PLAN], REGION, ["is_usa"])
    return letters.select(
        *L.LETTER_KEY,
        L.region_variant().alias("wording_variant"),
        L.is_us_region().alias("show_footnote_2"),
        L.region_variant().alias("signer_key"),
        L.flag_variant().alias("identified_signer_key"),
    )


def bonus_lines(spark: SparkSession, base: str) -> DataFrame:
    """Visible lines of each regular letter's bonus table."""
    letters = rows(spark, base, [COMPENSATION_PLAN], BONUS)
    return letters.select(*L.LETTER_KEY, L.bonus_lines().alias("bonus_lines"), L.bonus_notice().alias("bonus_notice"))


def forward_lines(spark: SparkSession, base: str) -> DataFrame:
    """Visible lines of each regular letter's next-year table."""
    letters = rows(spark, base, [COMPENSATION_PLAN], FORWARD)
    return letters.select(
        *L.LETTER_KEY,
        L.forward_lines().alias("forward_lines"),
        L.forward_notice().alias("forward_notice"),
        L.lti_series().alias("lti_series"),
    )


def empty_section_flags(spark: SparkSession, base: str) -> DataFrame:
    """Regular letters whose bonus or next-year table would be empty."""
    letters = rows(spark, base, [COMPENSATION_PLAN], BONUS, FORWARD)
    return letters.select(
        *L.LETTER_KEY, L.bonus_notice().alias("bonus_empty"), L.forward_notice().alias("forward_empty")
    )


def target_annotation(spark: SparkSession, base: str) -> DataFrame:
    """The target notes printed beside the staff bonus lines."""
    letters = rows(spark, base, [COMPENSATION_PLAN], REGION, TARGETS)
    return letters.select(
        *L.LETTER_KEY,
        L.target_note("target_bonus_prof_staff").alias("prof_target_note"),
        L.target_note("target_bonus_admin_staff").alias("admin_target_note"),
        L.target_note("target_bonus_prof_staff", suppress_for_us=False).alias("identified_prof_note"),
    )


def point_range_label(spark: SparkSession, base: str) -> DataFrame:
    """The profit-sharing point ranges as each letter prints them."""
    letters = rows(spark, base, [COMPENSATION_PLAN], REGION, RANGES)
    return letters.select(
        *L.LETTER_KEY,
        L.regular_range().alias("regular_range"),
        L.next_year_range().alias("next_year_range"),
        L.identified_range().alias("identified_range"),
    )


def fx_note(spark: SparkSession, base: str) -> DataFrame:
    """The franc exchange-rate note of letters outside the Swiss region."""
    letters = rows(spark, base, [COMPENSATION_PLAN], REGION, FX)
    return letters.select(*L.LETTER_KEY, L.fx_label().alias("fx_label"), L.fx_rate_text().alias("fx_rate_text"))


def deferred_bonus_lines(spark: SparkSession, base: str) -> DataFrame:
    """Visible lines of each identified letter's bonus table, with deferral and payout."""
    letters = rows(spark, base, [COMPENSATION_PLAN], BONUS, IDENTIFIED)
    return letters.select(
        *L.LETTER_KEY, L.deferred_bonus_lines().alias("bonus_lines"), L.suppressed().alias("bonus_suppressed")
    )


def deferred_forward_lines(spark: SparkSession, base: str) -> DataFrame:
    """Visible next-year lines of each identified letter."""
    letters = rows(spark, base, [COMPENSATION_PLAN], FORWARD)
    return letters.select(*L.LETTER_KEY, L.deferred_forward_lines().alias("forward_lines"))


def entity_suppression(spark: SparkSession, base: str) -> DataFrame:
    """Identified letters whose tables are withheld for their legal entity."""
    letters = rows(spark, base, [COMPENSATION_PLAN], ["org_legal_entity_code"])
    return letters.select(*L.LETTER_KEY, "org_legal_entity_code", L.suppressed().alias("suppressed"))


def restricted_account_lines(spark: SparkSession, base: str) -> DataFrame:
    """Visible lines of each identified letter's deferred-balance table."""
    letters = rows(spark, base, [COMPENSATION_PLAN], IDENTIFIED)
    return letters.select(*L.LETTER_KEY, L.restricted_lines().alias("restricted_lines"))


def regulatory_notes(spark: SparkSession, base: str) -> DataFrame:
    """Deferral and co-investment figures of each identified letter."""
    letters = rows(spark, base, [COMPENSATION_PLAN], FX, IDENTIFIED)
    return letters.select(
        *L.LETTER_KEY,
        F.col("deferral_3y_pct").alias("deferral_pct"),
        F.col("coinv_overall_pct").alias("coinv_pct"),
        L.coinvestment_text().alias("coinv_amount_text"),
    )


def promotion_wording(spark: SparkSession, base: str) -> DataFrame:
    """Subject, closing and title style of each promotion letter."""
    letters = rows(spark, base, [PROMOTION_PLAN], PROMOTION, ["is_usa"])
    return letters.select(
        *L.LETTER_KEY,
        L.subject_variant().alias("subject_variant"),
        L.closing().alias("closing"),
        L.flag_variant().alias("title_style"),
    )


def letter_slots(spark: SparkSession, base: str) -> DataFrame:
    """Names, years and dates that fill the fixed letter wording."""
    letters = rows(spark, base, [COMPENSATION_PLAN, PROMOTION_PLAN], PERSON, HEADER)
    return letters.select(
        *L.LETTER_KEY,
        L.greeting_name().alias("greeting_name"),
        "bonus_year",
        "target_bonus_year",
        L.effective_date().alias("effective_date"),
        L.lti_series().alias("series"),
        L.bonus_year_text().alias("bonus_year_text"),
    )


def format_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every decimal amount of every dataset row printed in each letter pattern.

    Two narrow unpivots (columns, then patterns) in one pass; no join.
    """
    ds = Tables(spark, base).review_dataset
    decimals = [f.name for f in ds.schema.fields if isinstance(f.dataType, T.DecimalType)]
    long = ds.select(
        "id_histo",
        "id_plan",
        "id_payee",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("decimal(24,6)").alias("value")) for n in decimals])
        ).alias("cv"),
    ).select("id_histo", "id_plan", "id_payee", "cv.column_name", "cv.value")
    return long.select(
        "id_histo",
        "id_plan",
        "id_payee",
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(p).alias("pattern"), format_pattern("value", p).alias("text")) for p in PATTERNS])).alias("pt"),
    ).select("id_histo", "id_plan", "id_payee", "column_name", "pt.pattern", "pt.text")


def sum_per_letter(spark: SparkSession, base: str) -> DataFrame:
    """Years summed over each letter's dataset rows, exposing repeated rows."""
    ds = Tables(spark, base).review_dataset
    return ds.groupBy(*L.LETTER_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bonus_year").cast("bigint").alias("bonus_year_sum"),
        F.sum("target_bonus_year").cast("bigint").alias("target_bonus_year_sum"),
    ).withColumn("repeated", F.col("rows") > 1)


def point_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Points valued in the bonus currency, beside the stored value."""
    letters = rows(spark, base, [COMPENSATION_PLAN], ["rev_pep", "pe_point_value_chf", "fxrate_ccy_chf", "pe_value_current_ccy"])
    return letters.select(
        *L.LETTER_KEY, M.point_valuation().alias("points_value"), F.col("pe_value_current_ccy").alias("stored_value")
    )


def total_bonus(spark: SparkSession, base: str) -> DataFrame:
    """Sum of each letter's bonus components, beside the stored total."""
    letters = rows(spark, base, [COMPENSATION_PLAN], M.BONUS_COMPONENTS, ["total_bonus_ccy"])
    return letters.select(
        *L.LETTER_KEY, M.computed_total().alias("computed_total"), F.col("total_bonus_ccy").alias("stored_total")
    )


def deferral_amount(spark: SparkSession, base: str) -> DataFrame:
    """Deferral percentage of net variable pay, beside the stored deferral."""
    letters = rows(spark, base, [COMPENSATION_PLAN], ["deferral_3y_pct", "net_variable_income", "deferred_cash_bonus_amount"])
    return letters.select(
        *L.LETTER_KEY,
        M.percentage_of_net_variable("deferral_3y_pct").alias("deferral"),
        F.col("deferred_cash_bonus_amount").alias("stored_deferral"),
    )


def coinvestment_quota(spark: SparkSession, base: str) -> DataFrame:
    """Co-investment percentage of net variable pay, beside the stored quota."""
    letters = rows(spark, base, [COMPENSATION_PLAN], ["coinv_overall_pct", "net_variable_income", "coinv_quota_amount"])
    return letters.select(
        *L.LETTER_KEY,
        M.percentage_of_net_variable("coinv_overall_pct").alias("quota"),
        F.col("coinv_quota_amount").alias("stored_quota"),
    )


def restricted_balance(spark: SparkSession, base: str) -> DataFrame:
    """New restricted balance from this and the two previous years' deferrals."""
    letters = rows(
        spark, base, [COMPENSATION_PLAN], ["deferred_cash_bonus_amount", "deferred_amount_ym1", "deferred_amount_ym2", "total_restricted_y"]
    )
    parts = M.restricted_balance()
    return letters.select(
        *L.LETTER_KEY,
        parts["balance"].alias("balance"),
        parts["two_thirds_ym1"].alias("two_thirds_ym1"),
        parts["one_third_ym2"].alias("one_third_ym2"),
        F.col("total_restricted_y").alias("stored_balance"),
    )


def letter_total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Letters whose printed total differs from the sum of their components."""
    letters = rows(spark, base, [COMPENSATION_PLAN], M.BONUS_COMPONENTS, ["total_bonus_ccy"])
    computed = M.computed_total()
    out = letters.select(*L.LETTER_KEY, "total_bonus_ccy", computed.alias("computed_total"))
    mismatch = F.col("total_bonus_ccy").isNull() | (F.col("total_bonus_ccy") != F.col("computed_total"))
    return out.where(mismatch).withColumn(
        "difference", (F.col("total_bonus_ccy") - F.col("computed_total")).cast("decimal(23,2)")
    )
