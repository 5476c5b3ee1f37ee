"""Small hand-built tables for golden cases; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from payline.schemas import COMPENSATION_SCHEMA, FORM_HISTORY_SCHEMA

D = dt.date


def comp_row(cid, payee, ptype, start, end, **kw):
    row = {f.name: None for f in COMPENSATION_SCHEMA.fields}
    row.update(
        compensation_id=cid,
        id_payee=payee,
        personnel_number=f"{payee:09d}",
        payroll_type=ptype,
        award_date=start,
        end_date=end,
        id_user=1,
        created_date=dt.datetime(2024, 1, 1),
    )
    row.update(kw)
    return row


def compensation(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in COMPENSATION_SCHEMA.fields) for r in rows], COMPENSATION_SCHEMA)


def payroll_types(spark, rows=None):
    rows = rows or [
        ("1600", "BON_LEGACY", "Bonus, legacy scale", True),
        ("2020", "BON_PROF", "Professional staff bonus", True),
        ("2070", "BON_DISC", "Discretionary bonus", True),
        ("2071", "BON_DISC", "Prepayment", True),
        ("2080", "COMM", "Sales commission", False),
    ]
    return spark.createDataFrame(rows, "payroll_type_code string, technical_code string, description string, is_active boolean")


def history_row(hid, key, date_histo, value, input_date=None, **kw):
    ind, field, step = key
    row = {f.name: None for f in FORM_HISTORY_SCHEMA.fields}
    row.update(
        id_histo=hid,
        id_value=100 + step,
        id_ind=ind,
        id_field=field,
        id_step=step,
        input_value=value,
        input_date=input_date or date_histo,
        id_user=5,
        source_value="form",
        value_type=1,
        date_histo=date_histo,
        user_histo=9,
    )
    row.update(kw)
    return row


def history(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in FORM_HISTORY_SCHEMA.fields) for r in rows], FORM_HISTORY_SCHEMA)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))
