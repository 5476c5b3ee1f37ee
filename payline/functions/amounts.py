"""Money rules: blank tests, casts and the print patterns of the letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"

# Thousands separator printed in letters (right single quotation mark).
GROUP_SEPARATOR = "’"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """True when an amount is NULL or zero, the letters' test for hiding a line."""
    return F.coalesce(col(c), F.lit(0)) == 0


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0))


def money(c: Column | str) -> Column:
    return col(c).cast(MONEY)


def _grouped(abs_value: Column, decimals: int, separator: str) -> Column:
    text = F.format_number(abs_value, decimals)
    return F.translate(text, ",", separator) if separator != "," else text


def _plain(abs_value: Column, decimals: int) -> Column:
    return F.translate(F.format_number(abs_value, decimals), ",", "")


def _signed(rounded: Column, body: Column, brackets: bool) -> Column:
    if brackets:
        return F.when(rounded < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
    return F.when(rounded < 0, F.concat(F.lit("-"), body)).otherwise(body)


def format_amount(
    c: Column | str,
    decimals: int = 0,
    grouping: bool = True,
    brackets: bool = True,
    separator: str = GROUP_SEPARATOR,
) -> Column:
    """Print an amount rounded half away from zero; NULL stays NULL.

    ``grouping`` inserts ``separator`` between thousands; ``brackets`` puts
    negative amounts in parentheses, otherwise they get a leading minus.
    The sign is judged after rounding, so -0.4 prints as 0.
    """
    rounded = F.round(col(c), decimals)
    magnitude = F.abs(rounded)
    body = _grouped(magnitude, decimals, separator) if grouping else _plain(magnitude, decimals)
    return F.when(rounded.isNull(), F.lit(None).cast("string")).otherwise(_signed(rounded, body, brackets))


def whole(c: Column | str) -> Column:
    """Whole units, grouped, negatives bracketed: -1234.5 prints (1’235)."""
    return format_amount(c, 0, grouping=True, brackets=True)


# Print patterns used by the letters, by name: (decimals, grouping, brackets).
PATTERNS = {
    "whole": (0, True, True),
    "plain": (0, False, True),
    "cents": (2, True, True),
    "n0": (0, True, False),
    "rate6": (6, False, True),
}


def format_pattern(c: Column | str, pattern: str) -> Column:
    decimals, grouping, brackets = PATTERNS[pattern]
    return format_amount(c, decimals, grouping=grouping, brackets=brackets)


def round_half_even_text(c: Column | str) -> Column:
    """Whole number rounded half to even (2.5 gives 2, 3.5 gives 4), as text."""
    return F.bround(col(c), 0).cast("bigint").cast("string")
