"""Randomised checks of the timeline rules against direct Python versions of them."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st
from tests.builders import comp_row, compensation, history_row, payroll_types

BASE = dt.date(2024, 1, 1)
TYPES = ["1600", "2020", "2070", "2071", "2080", "9999"]
ACTIVE = {"1600": "BON_LEGACY", "2020": "BON_PROF", "2070": "BON_DISC", "2071": "BON_DISC"}


@st.composite
def tables(draw):
    n = draw(st.integers(min_value=1, max_value=14))
    rows = []
    for i in range(n):
        start = None if draw(st.integers(0, 15)) == 0 else BASE + dt.timedelta(days=draw(st.integers(0, 40)))
        end_kind = draw(st.integers(0, 9))
        end = None if end_kind == 0 or start is None else start + dt.timedelta(days=draw(st.integers(-3, 40)))
        mod = None if draw(st.booleans()) else dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw(st.integers(0, 3)))
        rows.append(
            comp_row(i + 1, draw(st.integers(1, 2)), draw(st.sampled_from(TYPES)), start, end, modification_date=mod)
        )
    return rows


def brute_overlaps(rows):
    out = []
    for low in rows:
        if low["payroll_type"] != "1600":
            out.append(dict(low))
            continue
        highs = [h for h in rows if h["payroll_type"] == "2020" and h["id_payee"] == low["id_payee"]]
        s, e = low["award_date"], low["end_date"]

        def le(a, b):
            return a is not None and b is not None and a <= b

        cover = [h["end_date"] for h in highs if le(h["award_date"], s) and le(s, h["end_date"])]
        inner = [h["award_date"] for h in highs if le(s, h["award_date"]) and le(h["award_date"], e)]
        if cover and inner:
            continue
        r = dict(low)
        if cover:
            r["award_date"] = max(cover) + dt.timedelta(days=1)
        if inner:
            r["end_date"] = min(inner) - dt.timedelta(days=1)
        out.append(r)
    return out


def brute_close(rows):
    out = {r["compensation_id"]: dict(r) for r in rows}
    groups = {}
    for r in rows:
        if r["payroll_type"] in ACTIVE:
            groups.setdefault((r["personnel_number"], ACTIVE[r["payroll_type"]]), []).append(r)
    low = dt.datetime.min
    for members in groups.values():
        members.sort(key=lambda r: (r["award_date"] or dt.date.min, r["modification_date"] or low, r["compensation_id"]))
        for a, b in zip(members, members[1:] + [None]):
            nxt = dt.date(2999, 1, 1) if b is None else b["award_date"] - dt.timedelta(days=1)
            out[a["compensation_id"]]["end_date"] = max(a["award_date"], nxt)
    return list(out.values())


def key(rows):
    return sorted((r["compensation_id"], r["award_date"], r["end_date"]) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


CUTOFF = dt.datetime(2026, 4, 1)


@st.composite
def histories(draw):
    rows, hid = [], 0
    for key in [(0, 1019, 1), (1, 1020, 2), (0, 1021, 3)]:
        for _ in range(draw(st.integers(0, 5))):
            hid += 1
            kind = draw(st.integers(0, 6))
            if kind == 0:
                date_histo = None
            elif kind == 1:
                date_histo = CUTOFF
            else:
                date_histo = CUTOFF + dt.timedelta(days=draw(st.integers(-20, 20)))
            input_date = dt.datetime(2026, 1, 1) + dt.timedelta(days=draw(st.integers(0, 3)))
            value = draw(st.sampled_from([None, "a", "b", "c"]))
            rows.append(history_row(hid, key, date_histo, value, input_date))
    live_keys = draw(st.lists(st.sampled_from([(0, 1019, 1), (1, 1020, 2), (0, 1021, 3)]), max_size=4))
    return rows, live_keys


def brute_restore(hist, live_keys):
    out = []
    for n, key in enumerate(live_keys):
        versions = [h for h in hist if (h["id_ind"], h["id_field"], h["id_step"]) == key]
        changed = any(h["date_histo"] is not None and h["date_histo"] > CUTOFF for h in versions)
        if not changed:
            out.append((key, "live"))
            continue
        before = [h for h in versions if h["date_histo"] is not None and h["date_histo"] < CUTOFF]
        if not before:
            continue
        best = max(before, key=lambda h: (h["input_date"], h["id_histo"]))
        out.append((key, best["input_value"]))
    return sorted(out, key=str)


@FAST
@given(histories())
def test_restore_matches_direct_rule(spark, case):
    from payline.operators import history as hist_ops
    from payline.schemas import FORM_VALUE_COLUMNS
    from tests.builders import history as history_table

    rows, live_keys = case
    if not rows:
        return
    hist = history_table(spark, rows)
    live_rows = [history_row(1000 + i, k, CUTOFF, "live") for i, k in enumerate(live_keys)]
    live = history_table(spark, live_rows or [history_row(999, (8, 8, 8), None, "live")]).select(*FORM_VALUE_COLUMNS)
    if not live_rows:
        live = live.where(F.lit(False))
    restored = hist_ops.restore_to_cutoff(live, hist, CUTOFF).collect()
    got = sorted((((r.id_ind, r.id_field, r.id_step), r.input_value) for r in restored), key=str)
    assert got == brute_restore(rows, live_keys)
    purged = sorted(r.id_histo for r in hist_ops.purge_history(hist, CUTOFF).collect())
    assert purged == sorted(h["id_histo"] for h in rows if h["date_histo"] is None or h["date_histo"] <= CUTOFF)
