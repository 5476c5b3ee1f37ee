"""Text helpers for letter content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(*parts: Column) -> Column:
    """Concatenate columns and literals; NULL parts print as empty."""
    return F.concat_ws("", *parts)


def number_with_sign_space(c: Column | str) -> Column:
    """A number with a leading space unless negative, as older report text prints it."""
    return F.format_string("% d", col(c))


def exact(c: Column | str, value: str) -> Column:
    """Null-safe exact text test: NULL is never equal."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))
