"""Jobs around a review cycle, against DuckDB statements and hand-worked rows."""

import os

import pytest

from payline.operators.people import match_users, parse_user_lines


def test_user_lines_by_hand(spark):
    """The names and ids are made up for the test."""
    lines = ["7\tAda\tMoe ", "7\tAda\tMoe", "x\tAda\tMoe", "8\t \tMoe", "9\tAda", "1\tBo\tLi\t", "5\tBo\tLi", "", None]
    users = parse_user_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    people = spark.createDataFrame([(1, " ADA", "moe"), (2, "Ada", "Moe"), (2, "Ada", "Moe"), (3, "Adá", "Moe")], "id_payee long, firstname string, lastname string")
    got = {tuple(r) for r in match_users(users, people).collect()}
    assert got == {(7, "Ada", "Moe", 1, 2), (7, "Ada", "Moe", 2, 2), (5, "Bo", "Li", None, 0)}
