"""Single rules on small hand-made tables: time zones, dropped lines, inverted rows, failed writes."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from payline.operators import history
from payline.sinks.workspace import Workspace
from tests.builders import compensation, history_row, payroll_types
from tests.builders import history as history_table

CUTOFF = dt.datetime(2026, 4, 1)


@pytest.fixture(params=["Europe/Zurich", "America/New_York"])
def machine_zone(request, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_cutoffs_do_not_shift_with_the_machine(spark, machine_zone):
    texts = ["2026-03-31 23:00:00", "2026-04-01 00:00:00", "2026-04-01 00:30:00", "2026-04-01 03:00:00"]
    rows = history_table(spark, [history_row(i, (0, 1, i), None, "a") for i in range(4)])
    stamps = F.array(*map(F.lit, texts))
    rows = rows.withColumn("date_histo", F.element_at(stamps, (F.col("id_histo") + 1).cast("int")).cast("timestamp_ntz"))
    assert sorted(r.id_histo for r in history.purge_history(rows, CUTOFF).collect()) == [0, 1]
    assert history.changed_keys(rows, CUTOFF).count() == 2


def staged_line(spark, number, kind, date):
    names = ["personnel_number", "compensation_type", "award_date", "target_value", "paid_value", "currency", "qc_status_code"]
    line = spark.createDataFrame([(number, kind, date, "1.00", "1.00", "CHF", "0")], ", ".join(f"{n} string" for n in names))
    return line.withColumns({"pipeline_processing_id": F.lit(1).cast("long"), "file_processing_id": F.lit(1).cast("long")})


def test_two_writers_never_share_a_version(spark):
    ws = Workspace.new_run(spark)
    first, second = spark.range(3), spark.range(5)
    pending = [ws.prepare("t", first), ws.prepare("t", second)]
    seen = ws.versions("t")
    ws.versions = lambda table: seen
    assert ws.release("t", pending[0], first).count() == 3 and ws.release("t", pending[1], second).count() == 5
    del ws.versions
    assert ws.versions("t") == ["v000001", "v000002"]
