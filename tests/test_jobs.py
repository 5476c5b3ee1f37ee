"""Job behaviour: backups, reruns, failure logging, archive slices, streams that restart."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payline.operators.history import latest_version
from payline.plans import load, maintenance, reports
from payline.sinks.workspace import Workspace
from payline.sources.tables import Tables
from payline.streaming import history_current
from tests.compare import duck


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_backup_refuses_an_existing_copy(spark):
    ws = Workspace.new_run(spark)
    comp = Tables(spark, data("sf0.001")).compensation
    now = dt.datetime(2026, 5, 4, 10)
    copy = ws.backup("compensation", comp, now)
    assert copy.count() == comp.count()
    assert ws.exists(ws.path("compensation_20260504100000"))
    with pytest.raises(Exception):
        ws.backup("compensation", comp, now)
    assert ws.read("compensation_20260504100000").count() == comp.count()


def test_seed_runs_once(spark):
    tables = Tables(spark, data("sf0.01"))
    ws = Workspace.new_run(spark)
    now = dt.datetime(2026, 5, 4, 10)
    first = maintenance.run_seed(tables, ws, "seed_mapping_plan_33", 31, 33, now)
    second = maintenance.run_seed(tables, ws, "seed_mapping_plan_33", 31, 33, now)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    assert ws.release_log().count() == 1
    original = tables.pay_mapping
    top = original.agg(F.max("id")).first()[0]
    assert first.where(F.col("id") > top).count() == first.count() - original.count()


def test_failed_load_logs_and_keeps_state(spark):
    tables = Tables(spark, data("odd"))
    ws = Workspace.new_run(spark)
    with pytest.raises(Exception):
        load.run_load(tables, ws, load.LOAD_RUN)
    log = ws.read("audit_log").collect()
    assert len(log) == 1 and log[0].error_flag and "two staged lines" in log[0].error_text
    assert ws.latest_path("compensation") is None


def test_successful_load_writes_a_version(spark):
    tables = Tables(spark, data("sf0.01"))
    ws = Workspace.new_run(spark)
    out = load.run_load(tables, ws, load.LOAD_RUN)
    assert ws.latest_path("compensation").endswith("v000001")
    assert out.count() == spark.read.parquet(ws.latest_path("compensation")).count()


def test_paid_value_quantiles_ranks(spark):
    base = data("sf0.01")
    got = {(r.fiscal_year, r.payroll_type): r for r in reports.paid_value_quantiles(spark, base).collect()}
    con = duck(base)
    groups = con.sql(
        """SELECT CASE WHEN month(award_date) >= 4 THEN year(award_date) ELSE year(award_date) - 1 END AS fy,
                  payroll_type, list(paid_value ORDER BY paid_value) AS v
           FROM compensation WHERE paid_value IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(groups) == len(got)
    for fy, ptype, values in groups:
        r = got[(fy, ptype)]
        n = len(values)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for q, p in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def _land_history(spark, base, folder, parts):
    Tables(spark, base).form_history.repartition(parts, F.col("id_histo")).write.parquet(folder)


def test_history_stream_restart_gives_the_same_state(spark):
    base = data("sf0.01")
    scratch = tempfile.mkdtemp(prefix="history-stream-")
    landing = os.path.join(scratch, "landing")
    _land_history(spark, base, landing, 6)
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    # First run sees half of the files, then stops; the rest land and a restart picks them up.
    staged = os.path.join(scratch, "arriving")
    os.makedirs(staged)
    for f in files[3:]:
        os.rename(os.path.join(landing, f), os.path.join(staged, f))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    history_current.start(spark, landing, out, ckpt, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert os.path.exists(os.path.join(out, "snapshot=000000001", "_SUCCESS"))
    for f in files[3:]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    history_current.start(spark, landing, out, ckpt, max_files_per_trigger=2).awaitTermination()
    got = history_current.current(spark, out)
    want = latest_version(Tables(spark, base).form_history)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # After compaction the snapshot alone gives the same state.
    assert history_current.compact(spark, out) is not None
    again = history_current.current(spark, out)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_compensation_letters_in_one_pass_match_the_single_jobs(spark):
    from payline.plans import letters

    base = data("sf0.01")
    ws = Workspace.new_run(spark)
    both = letters.run_compensation_letters(Tables(spark, base), ws)
    for name in ("regular_letters", "identified_letters"):
        single = getattr(letters, name)(spark, base)
        assert both[name].exceptAll(single).count() == 0 and single.exceptAll(both[name]).count() == 0
