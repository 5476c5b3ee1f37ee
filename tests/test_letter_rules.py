"""Letter rules on hand-built dataset rows; names and amounts are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payline.operators import letters as L

COLS = {
    "id_histo": "bigint", "id_plan": "bigint", "id_payee": "bigint", "gender": "string", "firstname": "string",
    "lastname": "string", "ref_regulatory_region_code": "string", "org_legal_entity_code": "string",
    "rev_tb_prof_staff": "decimal(18,2)", "rev_bonus_admin_staff": "decimal(18,2)", "rev_discr_bonus": "decimal(18,2)",
    "rev_perf_bonus": "decimal(18,2)", "rev_sales_comm": "decimal(18,2)", "rev_pep": "decimal(18,2)",
    "pe_value_current_ccy": "decimal(18,2)", "rev_target_exi_bonus": "decimal(18,2)", "total_bonus_ccy": "decimal(18,2)",
    "deferred_cash_bonus_amount": "double", "rev_new_base_salary": "decimal(18,2)", "base_salary_currency": "string",
    "rev_target_tb_prof_staff": "decimal(18,2)", "target_bonus_currency": "string", "rev_target_pe_min": "decimal(18,2)",
    "rev_target_pe_max": "decimal(18,2)", "rev_ltis_y1": "decimal(18,2)", "target_bonus_year": "int",
    "target_pe_point_min": "decimal(18,2)", "target_pe_point_max": "decimal(18,2)",
}


def one(spark, **values):
    row = {c: None for c in COLS}
    row.update(id_histo=1, id_plan=31, id_payee=1, target_bonus_year=2025)
    row.update({k: Decimal(str(v)) if COLS[k].startswith("decimal") and v is not None else v for k, v in values.items()})
    schema = ", ".join(f"{c} {t}" for c, t in COLS.items())
    return spark.createDataFrame([tuple(row[c] for c in COLS)], schema)


def lines(df, col):
    return [(x.line, x.amount_text) for x in df.select(col.alias("x")).first()["x"]]


@pytest.mark.parametrize(
    "lo,hi,text", [(None, None, "undefined"), (None, 4, "4"), (2.5, 3.5, "2 - 4"), (0, 5, "0 - 5")]
)
def test_point_range(spark, lo, hi, text):
    df = one(spark, target_pe_point_min=lo, target_pe_point_max=hi)
    assert df.select(L.regular_range()).first()[0] == text


def test_identified_range_repeats_the_lower_bound(spark):
    df = one(spark, target_pe_point_min=2, target_pe_point_max=4)
    assert df.select(L.identified_range()).first()[0] == "2 - 2"


@pytest.mark.parametrize("amount,text", [(1234.50, "1’235"), (-1234, "(1’234)"), (-0.4, "0"), (1234567.5, "1’234’568")])
def test_whole_amount_text(spark, amount, text):
    df = one(spark, rev_tb_prof_staff=amount)
    assert lines(df, L.bonus_lines())[0] == ("B1", text)


def test_blank_components_hide_the_table(spark):
    df = one(spark, total_bonus_ccy=10, rev_discr_bonus=0)
    assert df.select(L.bonus_notice()).first()[0] is True
    assert lines(df, L.bonus_lines()) == []


def test_discretionary_line_shows_when_sum_is_zero(spark):
    df = one(spark, rev_discr_bonus=5, rev_perf_bonus=-5)
    assert lines(df, L.bonus_lines()) == [("B3", "0")]


def test_payout_with_missing_total(spark):
    df = one(spark, deferred_cash_bonus_amount=40.0)
    got = lines(df, L.deferred_bonus_lines())
    assert got == [("B7", ""), ("B8", "40"), ("B9", "(40)")]


def test_salary_blank_hides_identified_forward_lines_only(spark):
    df = one(spark, rev_target_tb_prof_staff=10)
    assert lines(df, L.forward_lines()) == [("N2", "10")]
    assert lines(df, L.deferred_forward_lines()) == []


def test_series_number(spark):
    assert one(spark).select(L.lti_series()).first()[0] == 4


@pytest.mark.parametrize("code,suppressed", [("E410", True), ("E420", True), ("e410", False), (None, False)])
def test_entity_suppression(spark, code, suppressed):
    df = one(spark, org_legal_entity_code=code, total_bonus_ccy=1)
    assert df.select(L.suppressed()).first()[0] is suppressed
    assert (lines(df, L.deferred_bonus_lines()) == []) is suppressed


def test_first_row_wins_and_copies_are_counted(spark):
    a = one(spark, firstname="Ana").withColumn("id_histo", F.lit(2).cast("bigint"))
    b = one(spark, firstname="Bo")
    ds = a.unionByName(b).unionByName(b)
    for col in L.LETTER_INPUT_COLUMNS:
        if col not in ds.columns:
            ds = ds.withColumn(col, F.lit(None).cast("string"))
    got = L.letter_rows(ds, [31]).first()
    assert (got.firstname, got.rows_in_dataset) == ("Bo", 3)


def test_single_payee_preview(spark):
    import os

    from payline.sources.tables import Tables

    ds = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).review_dataset
    payee = ds.where(F.col("id_plan") == 31).select("id_payee").first()[0]
    one_letter = L.letter_rows(ds, [31], payee=payee).collect()
    whole_plan = {r.id_payee: r for r in L.letter_rows(ds, [31]).collect()}
    assert len(one_letter) == 1 and one_letter[0] == whole_plan[payee]
