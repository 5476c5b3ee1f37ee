"""Workspace folders: versions, fallbacks, slices and logs."""

import datetime as dt

import pytest

from payline.sinks.workspace import Workspace


def test_versions_are_numbered_and_latest_is_current(spark):
    ws = Workspace.new_run(spark)
    base = spark.range(3).toDF("id")
    assert ws.current("t", base).count() == 3
    for n in range(1, 12):
        ws.write_version("t", spark.range(n).toDF("id"))
    assert ws.versions("t")[-1] == "v000011"
    assert ws.current("t").count() == 11
    with pytest.raises(FileNotFoundError):
        ws.current("missing")


def test_slice_replacement_clears_a_partition(spark):
    ws = Workspace.new_run(spark)
    rows = spark.createDataFrame([(1, 31), (2, 31), (3, 32)], "v int, id_plan int")
    for plan in (31, 32):
        ws.replace_slice("archive", rows.where(f"id_plan = {plan}"), "id_plan", plan)
    ws.replace_slice("archive", rows.where("id_plan = 31 AND v = 1"), "id_plan", 31)
    got = sorted((r.v, int(r.id_plan)) for r in ws.read_slices("archive", "id_plan").collect())
    assert got == [(1, 31), (3, 32)]
    ws.replace_slice("archive", rows.where("false"), "id_plan", 31)
    assert sorted((r.v, int(r.id_plan)) for r in ws.read_slices("archive", "id_plan").collect()) == [(3, 32)]


def test_release_log(spark):
    ws = Workspace.new_run(spark)
    assert not ws.is_released("s")
    ws.log_release("s", dt.datetime(2026, 5, 4, 10))
    assert ws.is_released("s") and not ws.is_released("t")
