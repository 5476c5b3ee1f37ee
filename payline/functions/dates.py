"""Date rules: open-ended intervals, fiscal years and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End date that marks an open-ended pay or title period.
OPEN_END = dt.date(2999, 1, 1)

# Fiscal years start on 1 April and are named for their starting year.
FISCAL_START_MONTH = 4


def open_end() -> Column:
    return F.lit(OPEN_END)


def fiscal_year(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Year of ``d`` if its month is ``start_month`` or later, else the year before."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(F.add_months(d, -(start_month - 1)))


def fiscal_year_start(year: Column | str | int, start_month: int = FISCAL_START_MONTH) -> Column:
    """First day of the fiscal year named ``year``."""
    y = F.lit(year) if isinstance(year, int) else (F.col(year) if isinstance(year, str) else year)
    return F.make_date(y, F.lit(start_month), F.lit(1))


def first_day_after_fiscal_year(year: int, start_month: int = FISCAL_START_MONTH) -> dt.date:
    """First day of the fiscal year after ``year``; lets a fiscal-year filter reach the scan."""
    return dt.date(year + 1, start_month, 1)


def day_before(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(d, 1)


def day_after(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.date_add(d, 1)


def timestamp(value: dt.datetime) -> Column:
    """A zone-free timestamp literal; the machine's time zone has no say in it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_suffix(now: dt.datetime) -> str:
    """Run time as ``yyyyMMddHHmmss``, used to name backups."""
    return now.strftime("%Y%m%d%H%M%S")

