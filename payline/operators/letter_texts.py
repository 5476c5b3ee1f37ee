"""The text of letters, filled in from wording that callers keep as data.

Wording is a list of paragraph templates with slots in braces, each for a
letter kind, a position and a variant (``standard`` or another one, such as
a region's). Signers are templates of the same form. A letter takes its own
variant's template at a position and falls back on the standard one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STANDARD = "standard"
_SLOT = re.compile(r"\{([^{}]*)\}")


class Template(NamedTuple):
    """Text of one paragraph: who gets it, where it stands, and its wording."""

    kind: str
    position: int
    variant: str
    text: str


def templates_of(table: DataFrame, limit: int = 10_000) -> list[Template]:
    """Templates kept as a table (``kind``, ``position``, ``variant``, ``text``), which may hold up to ``limit`` rows."""
    rows = table.select(*Template._fields).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"letters: more than {limit} templates")
    return [Template(*r) for r in rows]


def fill(text: str, slots: Mapping[str, Column]) -> Column:
    """``text`` with each slot's value in its place, as stored; NULL is empty and braces in values stay.

    A slot without a value column fails here, before any letter is written.
    """
    parts = _SLOT.split(text)
    unknown = [name for name in parts[1::2] if name not in slots]
    if unknown:
        raise ValueError(f"letters: no value for the slot {unknown[0]!r} in {text!r}")
    columns = [slots[part].cast("string") if i % 2 else F.lit(part) for i, part in enumerate(parts)]
    return F.concat_ws("", *columns)


def paragraphs(kind: str, wording: Sequence[Template], slots: Mapping[str, Column], variant: Column) -> Column:
    """The texts of a letter of ``kind`` in order of position.

    A position whose templates are all for other variants is left out. Two
    templates for one position and variant fail.
    """
    by_position: dict[int, dict[str, str]] = {}
    for t in wording:
        if t.kind == kind and by_position.setdefault(t.position, {}).setdefault(t.variant, t.text) != t.text:
            raise ValueError(f"letters: two texts for {t.kind} {t.position} {t.variant}")
    texts = []
    for _, texts_by_variant in sorted(by_position.items()):
        text = fill(texts_by_variant[STANDARD], slots) if STANDARD in texts_by_variant else F.lit(None).cast("string")
        for name, special in texts_by_variant.items():
            if name != STANDARD:
                text = F.when(variant == name, fill(special, slots)).otherwise(text)
        texts.append(text)
    return F.array_compact(F.array(*texts)) if texts else F.array().cast("array<string>")
