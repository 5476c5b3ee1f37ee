"""Reports, titles and mapping maintenance against DuckDB statements."""

import os

import pytest
from pyspark.sql import functions as F

from payline.plans import maintenance, reports
from payline.plans.sql import statement
from tests.compare import assert_agree, assert_same, duck

DATASETS = ["sf0.01", "odd"]


def base_of(dataset):
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


@pytest.mark.parametrize(
    "module,name",
    [
        (reports, "compensation_as_of"),
        (reports, "timeline_integrity_report"),
        (reports, "timeline_breaks"),
        (reports, "fiscal_year_pay_summary"),
        (reports, "duplicate_compensation_keys"),
        (maintenance, "title_end_dates"),
        (maintenance, "correct_mapping"),
        (maintenance, "mapping_code_check"),
    ],
)
@pytest.mark.parametrize("dataset", DATASETS)
def test_matches_duckdb(spark, module, name, dataset):
    base = base_of(dataset)
    assert_agree(lambda: getattr(module, name)(spark, base), duck(base), statement(name))


@pytest.mark.parametrize("dataset", DATASETS)
def test_payees_by_row_count_is_ordered(spark, dataset):
    base = base_of(dataset)
    assert_same(reports.payees_by_row_count(spark, base), duck(base), statement("payees_by_row_count"), ordered=True)


@pytest.mark.parametrize(
    "name,id_col,table",
    [("insert_new_titles", "title_id", "job_titles"), ("seed_mapping_once", "id", "pay_mapping"),
     ("enable_payroll_type", "compensation_id", "compensation")],
)
@pytest.mark.parametrize("dataset", DATASETS)
def test_new_rows_without_generated_ids(spark, name, id_col, table, dataset):
    base = base_of(dataset)
    con = duck(base)
    top = con.sql(f"SELECT max({id_col}) FROM {table}").fetchall()[0][0]
    sql = statement(name)
    df = getattr(maintenance, name)(spark, base)
    assert_same(df.where(F.col(id_col) <= top), con, f"SELECT * FROM ({sql}) WHERE {id_col} <= {top}")
    cols = [c for c in df.columns if c != id_col]
    assert_same(df.where(F.col(id_col) > top), con, f"SELECT * FROM ({sql}) WHERE {id_col} > {top}", columns=cols)
    assert df.select(id_col).distinct().count() == df.count()
