"""Matching listed users to employees."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _name_key(column: str) -> Column:
    return F.lower(F.trim(column))


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Distinct users (id, first name, last name) of tab-separated lines; malformed lines are left out.

    A line counts if it has exactly three fields, an id of 1 to 18 digits and
    two names that aren't blank. Outer spaces are dropped.
    """
    fields = F.split("line", "\t", -1)
    parts = lines.where(F.size(fields) == 3).select(*[F.trim(fields[i]).alias(n) for i, n in enumerate(["id", "first_name", "last_name"])])
    kept = parts.where(F.col("id").rlike("^[0-9]{1,18}$") & (F.col("first_name") != "") & (F.col("last_name") != ""))
    return kept.select(F.expr("try_cast(id AS bigint)").alias("user_id"), "first_name", "last_name").distinct()


def match_users(users: DataFrame, dataset: DataFrame) -> DataFrame:
    """Employees of the review dataset who share a user's first and last name, ignoring case and outer spaces.

    A user without a match has one row with a NULL payee. ``matches`` counts
    the user's employees; above 1 the name is ambiguous.
    """
    keys = ["first_key", "last_key"]
    employees = dataset.select(_name_key("firstname").alias(keys[0]), _name_key("lastname").alias(keys[1]), "id_payee").distinct()
    counts = employees.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    named = users.withColumns({keys[0]: _name_key("first_name"), keys[1]: _name_key("last_name")})
    return (
        named.join(counts, keys, "left")
        .join(employees, keys, "left")
        .select("user_id", "first_name", "last_name", "id_payee", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))
    )


def _plain_letters() -> tuple[str, str]:
    """Small letters with accents or strokes, and beside them the letters without."""
    found = {}
    for code in range(0xC0, 0x250):
        name = unicodedata.name(chr(code), "")
        plain = re.fullmatch(r"LATIN SMALL LETTER (?:DOTLESS )?([A-Z])(?: WITH .*)?", name)
        if plain:
            found[chr(code)] = plain[1].lower()
    return "".join(found), "".join(found.values())


def plain_name(first: str, last: str) -> Column:
    """First and last name as one text, without case, outer spaces and accents."""
    name = F.lower(F.concat(F.trim(first), F.lit(" "), F.trim(last)))
    return F.translate(F.regexp_replace(name, r"\p{M}", ""), *_plain_letters())


def _shortened(name: str) -> Column:
    """Hashes of a text and of all texts with one of its characters left out.

    Two texts that differ by one character put in, left out or replaced have one of these in common.
    """
    cut = F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name)))))
    return F.explode(F.array_distinct(cut))


def similar_users(users: DataFrame, dataset: DataFrame) -> DataFrame:
    """Employees whose name differs from a user's by at most one character, case and accents aside.

    A user without any has one row with a NULL payee. Only names that share a
    shortened form meet, and each distinct name is compared once, however many
    people bear it.
    """
    listed = users.withColumn("listed", plain_name("first_name", "last_name"))
    employees = dataset.select(plain_name("firstname", "lastname").alias("name"), "id_payee").where(F.col("name").isNotNull()).distinct()
    forms = listed.select("listed").distinct().withColumn("form", _shortened("listed"))
    known = employees.select("name").distinct().withColumn("form", _shortened("name"))
    edits = F.levenshtein("listed", "name", 1)
    close = forms.join(known, "form").select("listed", "name", edits.alias("edits")).where("edits >= 0").distinct()
    found = close.join(employees, "name").groupBy("listed", "id_payee").agg(F.min("edits").alias("edits"))
    return listed.join(found, "listed", "left").select("user_id", "first_name", "last_name", "id_payee", "edits")
