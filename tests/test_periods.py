"""Histories and timelines cut into periods, and repeatable ids."""

import datetime as dt
import os

import pytest

from payline.operators import periods, titles
from payline.plans import load, reports, rollback
from payline.plans.sql import statement
from tests.builders import D, comp_row, compensation, history, history_row
from tests.compare import assert_same, duck

JOBS = [rollback.form_value_periods, rollback.late_form_corrections, reports.title_pay_timeline]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_matches_duckdb(spark, job, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    result = job(spark, base)
    assert result.count() > 0
    assert_same(result, duck(base), statement(job.__name__))


def test_a_value_over_several_days_is_one_period(spark):
    cell = (0, 1, 1)
    times = [dt.datetime(2026, 1, day, hour) for day in (1, 2, 4) for hour in (8, 9)]
    values = ["5", None, None, None, None, "5"]
    rows = [history_row(i, cell, t, v, input_date=t) for i, (t, v) in enumerate(zip(times, values, strict=True))]
    rows.append(history_row(99, cell, None, "7", input_date=times[0]))
    got = [(r.valid_from, r.valid_to, r.value, r.versions) for r in periods.value_periods(history(spark, rows)).orderBy("valid_from").collect()]
    assert got == [(times[0], times[1], "7", 1), (times[1], times[5], None, 4), (times[5], None, "5", 1)]


def test_periods_shuffle_the_history_once(spark):
    result = rollback.form_value_periods(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_a_late_value_stands_until_the_next_arrival(spark):
    cell, day = (0, 1, 1), dt.datetime(2026, 1, 5)
    hours = [day + dt.timedelta(hours=h) for h in range(60)]
    rows = [
        history_row(1, cell, hours[1], "new", input_date=hours[30]),
        history_row(2, cell, hours[25], "old", input_date=hours[0]),
        history_row(3, cell, hours[26], "new", input_date=hours[2]),
        history_row(4, cell, hours[55], None, input_date=hours[3]),
        history_row(5, cell, None, "never", input_date=hours[59]),
    ]
    got = {(r.id_histo, r.newest_id_histo, r.wrong_until) for r in periods.late_corrections(history(spark, rows)).collect()}
    assert got == {(2, 1, hours[26]), (4, 1, None)}


def test_every_day_of_an_employee_lies_in_one_row(spark):
    pay = compensation(spark, [comp_row(1, 7, "2200", D(2024, 4, 1), None, paid_value=None), comp_row(2, 7, "2020", D(2020, 1, 1), None)])
    held = spark.createDataFrame([(1, 7, "A", D(2023, 1, 1)), (3, 7, " ", D(2025, 1, 1)), (2, 7, "B", D(2025, 1, 1))], "title_id long, id_payee long, title_code string, effective_date date")
    got = [tuple(r) for r in titles.title_and_pay(held, pay).orderBy("start_date").collect()]
    assert got == [
        (7, D(2023, 1, 1), D(2024, 3, 31), 1, "A", None, None, None),
        (7, D(2024, 4, 1), D(2024, 12, 31), 1, "A", 1, None, None),
        (7, D(2025, 1, 1), D(2999, 1, 1), 3, " ", 1, None, None),
    ]


def test_a_load_reads_its_tables_few_times(spark, monkeypatch):
    plans = []

    def watch(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(load, "materialize", watch)
    load.load_preview(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    assert len(plans) == 2 and plans[0].count("qc_status_code#") > 0
    assert sum(line.count("Relation") for line in plans[0].splitlines() if "qc_status_code" in line) <= 2
