"""Content of compensation and promotion letters, computed for a whole plan at once.

A letter is one (plan, payee); its values come from that pair's dataset row
with the lowest ``id_histo``. Each function here returns a column over that
one-row-per-letter DataFrame, so a whole letter is a single projection.
Tables of a letter are arrays of line structs holding only the visible lines.
Wording and signer texts are the caller's data; the columns here only pick
the variant keys and fill the slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.functions.amounts import MONEY, blank, format_pattern, round_half_even_text, whole, zero_if_null
from payline.functions.dates import fiscal_year_start
from payline.functions.text import concat_text, exact, number_with_sign_space
from payline.operators.common import exact_in

LETTER_KEY = ["id_plan", "id_payee"]

# Legal entities whose identified-staff bonus and restricted-account tables are withheld.
SUPPRESSED_ENTITIES = ("E410", "E420")

# Long-term incentive series are numbered from this year (target year 2025 is series 4).
LTI_SERIES_BASE_YEAR = 2021

US_REGION = "USA"
SWISS_REGION = "CHE"


def c(name: str) -> Column:
    return F.col(name)


# Dataset columns a letter reads, in table order. The first row of a letter
# is the one with the lowest id_histo; rows sharing that id_histo but
# differing elsewhere are ordered by these columns (NULL first), so every
# letter query picks the same row.
LETTER_INPUT_COLUMNS = [
    "freeze_date",
    "lastname",
    "firstname",
    "gender",
    "org_cost_center_desc",
    "org_department_desc",
    "org_legal_entity_code",
    "is_usa",
    "ref_regulatory_region_code",
    "ref_location",
    "process",
    "new_title_desc",
    "base_salary_currency",
    "bonus_currency",
    "target_bonus_currency",
    "bonus_year",
    "target_bonus_year",
    "rev_tb_prof_staff",
    "rev_bonus_admin_staff",
    "rev_discr_bonus",
    "rev_perf_bonus",
    "rev_sales_comm",
    "rev_pep",
    "rev_target_exi_bonus",
    "rev_new_base_salary",
    "rev_target_tb_prof_staff",
    "rev_target_pe_min",
    "rev_target_pe_max",
    "rev_ltis_y1",
    "target_bonus_prof_staff",
    "target_bonus_admin_staff",
    "target_pe_point_min",
    "target_pe_point_max",
    "pe_value_current_ccy",
    "total_bonus_ccy",
    "deferred_amount_ym1",
    "deferred_amount_ym2",
    "net_variable_income",
    "deferred_amount_ym1_2third",
    "deferred_amount_ym2_1third",
    "deferral_3y_pct",
    "coinv_overall_pct",
    "pe_point_value_chf",
    "deferred_cash_bonus_amount",
    "coinv_quota_amount",
    "total_restricted_y",
    "fxrate_ccy_chf",
]


def letter_rows(
    dataset: DataFrame, plans: Sequence[int], columns: Sequence[str] | None = None, payee: int | None = None
) -> DataFrame:
    """One row per (plan, payee) of ``plans`` with the letter columns of its first row.

    ``rows_in_dataset`` counts the pair's rows, copies included. The first
    row comes from a min over a struct led by ``id_histo``: a partial
    aggregate, so a payee with many copies is combined before the shuffle.
    ``columns`` narrows the result; the choice of row never depends on it.
    ``payee`` selects one employee's letters (a preview); the default is
    the whole plan.
    """
    rows = dataset.where(F.col("id_plan").isin(list(plans)))
    if payee is not None:
        rows = rows.where(F.col("id_payee") == payee)
    first = rows.groupBy(*LETTER_KEY).agg(
        F.min(F.struct("id_histo", *LETTER_INPUT_COLUMNS)).alias("f"), F.count(F.lit(1)).alias("rows_in_dataset")
    )
    out = first.select(*LETTER_KEY, "f.*", "rows_in_dataset")
    if columns is not None:
        keep = [x for x in columns if x not in ("id_histo", *LETTER_KEY)]
        out = out.select(*LETTER_KEY, "id_histo", *keep, "rows_in_dataset")
    return out


# -- addressee, header, variants -------------------------------------------


def addressee() -> Column:
    salutation = F.when(exact("gender", "M"), F.lit("Mr ")).when(exact("gender", "F"), F.lit("Ms ")).otherwise(F.lit(""))
    return concat_text(salutation, F.coalesce(c("firstname"), F.lit("")), F.lit(" "), F.coalesce(c("lastname"), F.lit("")))


def org_line(kind: str) -> Column:
    if kind == "regular":
        return c("org_cost_center_desc")
    if kind == "identified":
        return c("org_department_desc")
    if kind == "promotion":
        not_us = F.coalesce(c("is_usa"), F.lit(0)) == 0
        return F.when(not_us, c("org_cost_center_desc")).otherwise(c("org_department_desc"))
    raise ValueError(f"unknown letter kind {kind!r}")


def dateline(kind: str) -> Column:
    year = F.year("freeze_date") if kind == "promotion" else c("target_bonus_year")
    return concat_text(F.coalesce(c("ref_location"), F.lit("")), F.lit(", 1 April "), year.cast("string"))


def compensation_title() -> Column:
    return concat_text(
        F.lit("Compensation letter "), c("bonus_year").cast("string"), F.lit("/"), c("target_bonus_year").cast("string")
    )


def is_us_region() -> Column:
    return exact("ref_regulatory_region_code", US_REGION)


def is_usa_flag() -> Column:
    """``is_usa = 1``; a missing flag counts as 0."""
    return F.coalesce(c("is_usa"), F.lit(0)) == 1


def region_variant() -> Column:
    return F.when(is_us_region(), F.lit("usa")).otherwise(F.lit("standard"))


def flag_variant() -> Column:
    return F.when(is_usa_flag(), F.lit("usa")).otherwise(F.lit("standard"))


# -- lines --------------------------------------------------------------------


def _text(amount: Column) -> Column:
    return F.coalesce(whole(amount), F.lit(""))


def _line(name: str, amount: Column, text: Column | None = None) -> Column:
    amount = amount.cast(MONEY)
    shown = text if text is not None else _text(amount)
    return F.struct(F.lit(name).alias("line"), amount.alias("amount"), shown.alias("amount_text"))


def _forward_line(name: str, amount: Column, currency: Column | None, text: Column | None = None) -> Column:
    amount = amount.cast(MONEY)
    return F.struct(
        F.lit(name).alias("line"),
        amount.alias("amount"),
        (text if text is not None else _text(amount)).alias("amount_text"),
        (currency if currency is not None else F.lit(None).cast("string")).alias("currency"),
    )


def visible(lines: Sequence[tuple[Column, Column]]) -> Column:
    """Array of the line structs whose show flag is true, in order."""
    tagged = F.array(*[F.struct(show.alias("show"), line.alias("l")) for show, line in lines])
    return F.transform(F.filter(tagged, lambda x: x["show"]), lambda x: x["l"])


def _discretionary() -> Column:
    return zero_if_null("rev_discr_bonus") + zero_if_null("rev_perf_bonus")


def _bonus_components() -> list[tuple[Column, Column]]:
    return [
        (~blank("rev_tb_prof_staff"), _line("B1", c("rev_tb_prof_staff"))),
        (~blank("rev_bonus_admin_staff"), _line("B2", c("rev_bonus_admin_staff"))),
        (~(blank("rev_discr_bonus") & blank("rev_perf_bonus")), _line("B3", _discretionary())),
        (~blank("rev_sales_comm"), _line("B4", c("rev_sales_comm"))),
        (~blank("rev_pep"), _line("B5", c("pe_value_current_ccy"))),
        (~blank("rev_target_exi_bonus"), _line("B6", c("rev_target_exi_bonus"))),
    ]


def bonus_notice() -> Column:
    """True when lines B1 to B6 are all hidden; the table is then replaced by a notice."""
    return (
        blank("rev_tb_prof_staff")
        & blank("rev_bonus_admin_staff")
        & blank("rev_discr_bonus")
        & blank("rev_perf_bonus")
        & blank("rev_sales_comm")
        & blank("rev_pep")
        & blank("rev_target_exi_bonus")
    )


def bonus_lines() -> Column:
    lines = visible([*_bonus_components(), (~blank("total_bonus_ccy"), _line("B7", c("total_bonus_ccy")))])
    return F.when(bonus_notice(), _empty(LINE_TYPE)).otherwise(lines)


def range_label(lo: Column, hi: Column) -> Column:
    """'undefined' when both are NULL, the other bound when one is, else 'lo - hi' (half-to-even)."""
    lo_t, hi_t = round_half_even_text(lo), round_half_even_text(hi)
    return (
        F.when(lo.isNull() & hi.isNull(), F.lit("undefined"))
        .when(lo.isNull(), hi_t)
        .when(hi.isNull(), lo_t)
        .otherwise(F.concat(lo_t, F.lit(" - "), hi_t))
    )


def regular_range() -> Column:
    return F.when(is_us_region(), F.lit("")).otherwise(range_label(c("target_pe_point_min"), c("target_pe_point_max")))


def next_year_range() -> Column:
    return range_label(c("rev_target_pe_min"), c("rev_target_pe_max"))


def identified_range() -> Column:
    return range_label(c("target_pe_point_min"), c("target_pe_point_min"))


def forward_notice() -> Column:
    return (
        blank("rev_new_base_salary")
        & blank("rev_target_tb_prof_staff")
        & blank("rev_target_pe_min")
        & blank("rev_target_pe_max")
        & blank("rev_ltis_y1")
    )


FORWARD_TYPE = "array<struct<line:string,amount:decimal(18,2),amount_text:string,currency:string>>"
LINE_TYPE = "array<struct<line:string,amount:decimal(18,2),amount_text:string>>"


def _empty(type_name: str) -> Column:
    return F.array().cast(type_name)


def forward_lines() -> Column:
    lines = visible(
        [
            (~blank("rev_new_base_salary"), _forward_line("N1", c("rev_new_base_salary"), c("base_salary_currency"))),
            (
                ~blank("rev_target_tb_prof_staff"),
                _forward_line("N2", c("rev_target_tb_prof_staff"), c("target_bonus_currency")),
            ),
            (
                ~(blank("rev_target_pe_min") & blank("rev_target_pe_max")),
                _forward_line("N3", c("rev_target_pe_max"), None, next_year_range()),
            ),
            (~blank("rev_ltis_y1"), _forward_line("N4", c("rev_ltis_y1"), None)),
        ]
    )
    return F.when(forward_notice(), _empty(FORWARD_TYPE)).otherwise(lines)


def lti_series() -> Column:
    return (c("target_bonus_year") - F.lit(LTI_SERIES_BASE_YEAR)).cast("int")


def target_note(amount: str, suppress_for_us: bool = True) -> Column:
    note = concat_text(
        F.lit("(Target: "),
        F.coalesce(c("bonus_currency"), F.lit("")),
        F.lit(" "),
        F.coalesce(whole(amount), F.lit("undefined")),
        F.lit(")"),
    )
    return F.when(is_us_region(), F.lit(" ")).otherwise(note) if suppress_for_us else note


def fx_label() -> Column:
    label = concat_text(F.lit("Exchange rate: CHF to "), F.coalesce(c("bonus_currency"), F.lit("")), F.lit(": "))
    return F.when(exact("ref_regulatory_region_code", SWISS_REGION), F.lit("")).otherwise(label)


def fx_rate_text() -> Column:
    text = F.coalesce(format_pattern("fxrate_ccy_chf", "rate6"), F.lit(""))
    return F.when(exact("ref_regulatory_region_code", SWISS_REGION), F.lit("")).otherwise(text)


# -- identified staff ---------------------------------------------------------


def suppressed(entities: Sequence[str] = SUPPRESSED_ENTITIES) -> Column:
    return exact_in(c("org_legal_entity_code"), entities)


def deferred_bonus_lines(entities: Sequence[str] = SUPPRESSED_ENTITIES) -> Column:
    total = c("total_bonus_ccy")
    deferred = F.round(c("deferred_cash_bonus_amount"), 2).cast(MONEY)
    payout = zero_if_null(total) - zero_if_null(deferred)
    lines = visible(
        [
            *_bonus_components(),
            (F.lit(True), _line("B7", total)),
            (F.lit(True), _line("B8", deferred)),
            (~(blank(total) & blank(deferred)), _line("B9", payout)),
        ]
    )
    return F.when(suppressed(entities), _empty(LINE_TYPE)).otherwise(lines)


def _plain_whole(x: Column) -> Column:
    return F.coalesce(F.round(x, 0).cast("bigint").cast("string"), F.lit(""))


def deferred_forward_lines() -> Column:
    bounds = F.concat(_plain_whole(c("rev_target_pe_min")), F.lit(" - "), _plain_whole(c("rev_target_pe_max")))
    lines = visible(
        [
            (F.lit(True), _forward_line("N1", c("rev_new_base_salary"), c("base_salary_currency"))),
            (
                ~blank("rev_target_tb_prof_staff"),
                _forward_line("N2", c("rev_target_tb_prof_staff"), c("target_bonus_currency")),
            ),
            (
                ~(blank("rev_target_pe_min") & blank("rev_target_pe_max")),
                _forward_line("N3", c("rev_target_pe_max"), None, bounds),
            ),
            (~blank("rev_ltis_y1"), _forward_line("N4", c("rev_ltis_y1"), None)),
        ]
    )
    return F.when(blank("rev_new_base_salary"), _empty(FORWARD_TYPE)).otherwise(lines)


def restricted_lines(entities: Sequence[str] = SUPPRESSED_ENTITIES) -> Column:
    this_year = F.round(c("deferred_cash_bonus_amount"), 2).cast(MONEY)
    lines = visible(
        [
            (~blank(this_year), _line("R1", this_year)),
            (~blank("deferred_amount_ym1_2third"), _line("R2", c("deferred_amount_ym1_2third"))),
            (~blank("deferred_amount_ym2_1third"), _line("R3", c("deferred_amount_ym2_1third"))),
            (F.lit(True), _line("R4", F.round(c("total_restricted_y"), 2).cast(MONEY))),
        ]
    )
    return F.when(suppressed(entities), _empty(LINE_TYPE)).otherwise(lines)


def coinvestment_text() -> Column:
    currency = F.coalesce(c("bonus_currency"), F.lit(""))
    return concat_text(currency, F.lit(" "), F.coalesce(whole("coinv_quota_amount"), F.lit("")))


# -- promotion ----------------------------------------------------------------


def subject_variant() -> Column:
    return F.when(exact("process", "promotion"), F.lit("promotion")).otherwise(F.lit("election"))


def closing() -> Column:
    return (
        F.when(exact("process", "promotion"), F.lit("promotion"))
        .when(exact("new_title_desc", "Principal"), F.lit("principal"))
        .when(exact("new_title_desc", "Partner"), F.lit("partner"))
        .otherwise(F.lit("election"))
    )


def effective_date() -> Column:
    return fiscal_year_start(F.year("freeze_date"))


def greeting_name() -> Column:
    return concat_text(F.coalesce(c("firstname"), F.lit("")), F.lit(" "), F.coalesce(c("lastname"), F.lit("")))


def bonus_year_text() -> Column:
    return number_with_sign_space("bonus_year")
