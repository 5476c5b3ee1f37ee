"""Boundary cases worked out by hand from the rules, on small built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payline.operators import history
from payline.schemas import FORM_VALUE_COLUMNS
from tests.builders import D, comp_row, compensation, history_row, payroll_types
from tests.builders import history as history_table

LOW = (D(2024, 3, 1), D(2024, 6, 30))

# (high rows, expected result of the precedence rule, expected result of the trial rule)
# A result is (start, end) or "deleted".
OVERLAP_CASES = [
    ([(D(2024, 8, 1), D(2024, 12, 31))], LOW, LOW),
    ([(D(2024, 1, 1), D(2024, 3, 31))], (D(2024, 4, 1), D(2024, 6, 30)), (D(2024, 4, 1), D(2023, 12, 31))),
    ([(D(2024, 5, 1), D(2024, 12, 31))], (D(2024, 3, 1), D(2024, 4, 30)), (D(2024, 3, 1), D(2024, 4, 30))),
    ([(D(2024, 6, 30), D(2024, 12, 31))], (D(2024, 3, 1), D(2024, 6, 29)), (D(2024, 3, 1), D(2024, 6, 29))),
    ([(D(2024, 4, 1), D(2024, 4, 30))], (D(2024, 3, 1), D(2024, 3, 31)), (D(2024, 3, 1), D(2024, 3, 31))),
    ([(D(2024, 1, 1), D(2024, 12, 31))], (D(2025, 1, 1), D(2024, 6, 30)), "deleted"),
    ([(D(2024, 3, 1), D(2024, 6, 30))], "deleted", "deleted"),
    ([(D(2024, 3, 1), D(2024, 3, 31))], "deleted", (D(2024, 4, 1), D(2024, 2, 29))),
    ([(D(2024, 1, 1), D(2024, 3, 31)), (D(2024, 6, 1), D(2024, 12, 31))], "deleted", (D(2024, 4, 1), D(2023, 12, 31))),
    ([(D(2024, 4, 1), D(2024, 4, 15)), (D(2024, 5, 1), D(2024, 5, 15))], (D(2024, 3, 1), D(2024, 3, 31)), (D(2024, 3, 1), D(2024, 3, 31))),
]


def _case_table(spark, highs):
    rows = [comp_row(1, 7, "1600", *LOW)]
    rows += [comp_row(10 + i, 7, "2020", s, e) for i, (s, e) in enumerate(highs)]
    # Another payee's professional period covering everything must not matter.
    rows.append(comp_row(99, 8, "2020", D(2020, 1, 1), D(2030, 1, 1)))
    return compensation(spark, rows)


def _low_result(df):
    got = df.where(F.col("compensation_id") == 1).select("award_date", "end_date").collect()
    return "deleted" if not got else (got[0]["award_date"], got[0]["end_date"])


CUT = dt.datetime(2026, 4, 1)
def T(m, d):
    return dt.datetime(2026, m, d)


@pytest.mark.parametrize(
    "versions,live,after,kept",
    [
        ([(T(3, 1), "a", None), (T(3, 15), "b", None), (T(4, 2), "c", None)], "c", "b", ["a", "b"]),
        ([(T(3, 1), "a", T(5, 1)), (T(3, 15), "b", None), (T(4, 2), "c", None)], "c", "a", ["a", "b"]),
        ([(T(3, 1), None, None), (T(4, 2), "c", None)], "c", None, [None]),
        ([(T(4, 2), "c", None)], "c", "deleted", []),
        ([(CUT, "b", None)], "b", "b", ["b"]),
        ([(CUT, "b", None), (T(4, 2), "c", None)], "c", "deleted", ["b"]),
        ([(T(3, 1), "a", None), (T(4, 2), "c", None)], "absent", "absent", ["a"]),
    ],
)
def test_restore_to_cutoff(spark, versions, live, after, kept):
    key = (0, 1019, 1)
    hist = history_table(spark, [history_row(i + 1, key, d, v, input_date) for i, (d, v, input_date) in enumerate(versions)])
    values = hist.where(F.lit(False)).select(*FORM_VALUE_COLUMNS)
    if live != "absent":
        live_row = history_row(0, key, T(4, 2), live)
        values = history_table(spark, [live_row]).select(*FORM_VALUE_COLUMNS)
    restored = history.restore_to_cutoff(values, hist, CUT).collect()
    if after in ("deleted", "absent"):
        assert restored == []
    else:
        assert [r.input_value for r in restored] == [after]
    purged = history.purge_history(hist, CUT).collect()
    assert sorted(r.input_value or "" for r in purged) == sorted(v or "" for v in kept)
