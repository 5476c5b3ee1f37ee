"""Texts of a review's letters: the compensation letters of one plan and the promotion letters of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.operators import letters as L
from payline.operators.common import materialize
from payline.operators.letter_texts import STANDARD, Template, paragraphs
from payline.plans.letters import COMPENSATION_PLAN, PROMOTION_PLAN, write_letters
from payline.sinks.workspace import Workspace
from payline.sources.tables import Tables

KINDS = {"regular": COMPENSATION_PLAN, "identified": COMPENSATION_PLAN, "promotion": PROMOTION_PLAN}
USA = "usa"

# Neutral wording; companies pass their own.
WORDING = [
    *[Template(kind, 1, STANDARD, "Dear {firstname} {lastname}") for kind in KINDS],
    Template("regular", 2, STANDARD, "Thank you for {bonus_year}."),
    Template("regular", 2, USA, "Thank you for your work in {bonus_year}."),
    Template("identified", 2, STANDARD, "Part of your {bonus_year} bonus is deferred."),
    Template("promotion", 2, STANDARD, "You become {new_title_desc} on 1 April {freeze_year}."),
    Template("regular", 3, STANDARD, "Your pay for {target_bonus_year} follows."),
    Template("identified", 3, STANDARD, "Your pay for {target_bonus_year} follows."),
]
# Who signs; a signature stands where its position says.
SIGNERS = [Template(kind, 4, variant, text) for kind in KINDS for variant, text in ((STANDARD, "Head of Pay"), (USA, "Regional Head of Pay"))]


def slots() -> dict[str, Column]:
    """What templates may name: the letter columns, and values derived from them."""
    return {name: F.col(name) for name in L.LETTER_INPUT_COLUMNS} | {
        "freeze_year": F.year("freeze_date"),
        "addressee": L.addressee(),
        "compensation_title": L.compensation_title(),
        "fx_note": F.concat(L.fx_label(), L.fx_rate_text()),
        "coinvestment_amount": L.coinvestment_text(),
    }


def letter_text_rows(dataset: DataFrame, wording: Sequence[Template], signers: Sequence[Template]) -> DataFrame:
    """One row per letter and kind with its texts in order."""
    first = materialize(L.letter_rows(dataset, sorted(set(KINDS.values())), L.LETTER_INPUT_COLUMNS))
    out = None
    for kind, plan in KINDS.items():
        variant = L.region_variant() if kind == "regular" else L.flag_variant()
        texts = paragraphs(kind, [*wording, *signers], slots(), variant)
        letters = first.where(F.col("id_plan") == plan).select(*L.LETTER_KEY, F.lit(kind).alias("kind"), texts.alias("paragraphs"))
        out = letters if out is None else out.unionByName(letters)
    return out


def run_letter_texts(tables: Tables, ws: Workspace, wording: Sequence[Template] = WORDING, signers: Sequence[Template] = SIGNERS) -> DataFrame:
    """Write the texts of all letters, one partition a plan, and return them."""
    texts = letter_text_rows(tables.review_dataset, wording, signers)
    written = [write_letters(ws, "letter_texts", texts.where(F.col("id_plan") == plan), plan) for plan in sorted(set(KINDS.values()))]
    return written[0].unionByName(written[1])


def letter_texts(spark: SparkSession, base: str) -> DataFrame:
    """The text of every regular, identified and promotion letter, in neutral wording."""
    return run_letter_texts(Tables(spark, base), Workspace.new_run(spark))
