"""Letter texts, origins of amounts, refreshed pay, fairness checks and misspelt names."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payline.operators import fair_pay, letter_review
from payline.operators.letter_texts import Template, paragraphs, templates_of
from payline.operators.people import similar_users
from payline.plans import letter_texts, reports
from payline.sources.tables import Tables
from tests.builders import D


def data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_texts_take_their_variant_and_keep_braces_in_values(spark):
    rows = spark.createDataFrame([("{b}", None, "usa"), ("x", 5, "standard"), ("y", 6, None)], "a string, b int, v string")
    table = [("k", 2, "standard", "{b}-{a}{a}."), ("k", 1, "usa", "only usa"), ("k", 2, "usa", "{a}!"), ("other", 1, "standard", "{nothing}")]
    wording = templates_of(spark.createDataFrame(table, "kind string, position int, variant string, text string"))
    slots = {"a": F.col("a"), "b": F.col("b")}
    got = [r[0] for r in rows.select(paragraphs("k", wording, slots, F.col("v"))).collect()]
    assert got == [["only usa", "{b}!"], ["5-xx."], ["6-yy."]]
    with pytest.raises(ValueError, match="no value for the slot 'nothing'"):
        paragraphs("other", wording, slots, F.col("v"))
    with pytest.raises(ValueError, match="two texts"):
        paragraphs("k", [*wording, Template("k", 1, "usa", "again")], slots, F.col("v"))


@pytest.mark.parametrize("least", [3, 20, 10_000])
def test_outliers_match_exact_quartiles(spark, monkeypatch, least):
    monkeypatch.setattr(fair_pay, "LEAST_PEERS", least)
    letters = letter_review.plan_letters(Tables(spark, data("sf0.1")).review_dataset, 31, letter_review.BUDGET_COLUMNS)
    amounts = [(r.id_payee, (1, *r[1:4]), r.chf) for r in letters.select("id_payee", *letter_review.BUDGET_COLUMNS[:3], letter_review.bonus_in_francs().alias("chf")).collect()]
    amounts = [a for a in amounts if a[2] is not None]
    groups = {}
    for _, unit, chf in amounts:
        for depth in range(1, 5):
            groups.setdefault(unit[:depth], []).append(chf)
    got = {r.id_payee: r for r in fair_pay.outliers(letters).collect()}
    assert len(got) == len(amounts)
    ordered = {unit: sorted(values) for unit, values in groups.items()}
    for payee, unit, chf in amounts:
        depth = next((d for d in (4, 3, 2) if len(groups[unit[:d]]) >= least), 1)
        peers, r = ordered[unit[:depth]], got[payee]
        assert (r.level, r.peers, r.bonus_chf) == (list(fair_pay.UNITS)[depth - 1], len(peers), chf)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            low, high = np.searchsorted(peers, q), np.searchsorted(peers, q, side="right")
            assert low < high and low + 1 - 0.01 * len(peers) - 1 <= math.ceil(p * len(peers)) <= high + 0.01 * len(peers) + 1
        reach = (r.q3 - r.q1) * 3 / 2
        assert r.outlier == ("high" if chf > r.q3 + reach else "low" if chf < r.q1 - reach else "none")


def gap_letters(spark, n, seed=1):
    """Made-up employees whose women earn 5 % less than comparable men."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        woman, title, age = rng.random() < 0.4, rng.choice("ABC"), rng.randint(25, 60)
        service = rng.randint(0, age - 24)
        pay = math.exp(11 + 0.3 * (title == "A") + 0.01 * service - 0.05 * woman + rng.gauss(0, 0.05))
        freeze = dt.datetime(2026, 3, 1, 9)
        birth, entry = (freeze.date() - dt.timedelta(days=365 * years + rng.randint(0, 300)) for years in (age, service))
        rows.append((i, "F" if woman else "M", round(pay, 2), 1.25, birth, entry, freeze, "x" if title == "A" or rng.random() < 0.5 else "y", title))
    rows.append((n, "X", 5.0, 1.0, D(1990, 1, 1), D(2020, 1, 1), dt.datetime(2026, 3, 1), "x", "A"))
    rows.append((n + 1, "F", 0.0, 1.0, D(1990, 1, 1), D(2020, 1, 1), dt.datetime(2026, 3, 1), "x", "A"))
    kinds = "id_payee long, gender string, rev_new_base_salary decimal(18,2), fxrate_ccy_chf decimal(18,6), birth_date date, entry_date date, freeze_date timestamp_ntz, employee_class string, current_title string"
    frame = spark.createDataFrame([(*r[:2], *map(str, r[2:4]), *r[4:]) for r in rows], kinds.replace("decimal(18,2)", "string").replace("decimal(18,6)", "string"))
    return frame.withColumns({"rev_new_base_salary": F.col("rev_new_base_salary").cast("decimal(18,2)"), "fxrate_ccy_chf": F.col("fxrate_ccy_chf").cast("decimal(18,6)")}), rows[:n]


def test_pay_gap_is_that_of_a_plain_fit(spark):
    letters, rows = gap_letters(spark, 400)
    pay = np.log([r[2] / r[3] for r in rows])
    woman = np.array([r[1] == "F" for r in rows], float)
    age, service = (np.array([(r[6].date() - r[i]).days / 365.25 for r in rows]) for i in (4, 5))
    dummies = [[float(r[i] == v) for r in rows] for i, values in ((7, "xy"), (8, "ABC")) for v in values]
    fit = np.linalg.lstsq(np.column_stack([woman, age, service, service**2, *dummies]), pay, rcond=None)[0]
    got = fair_pay.pay_gap(letters).first()
    assert (got.women, got.men) == (woman.sum(), len(rows) - woman.sum())
    assert got.raw_gap == pytest.approx(pay[woman == 1].mean() - pay[woman == 0].mean(), abs=1e-9)
    assert got.adjusted_gap == pytest.approx(fit[0], abs=1e-9) == pytest.approx(-0.05, abs=0.02)


def test_gaps_that_letters_dont_determine_are_null(spark):
    letters, _ = gap_letters(spark, 60)
    alone = fair_pay.pay_gap(letters.where("gender = 'F'")).first()
    assert alone.men == 0 and alone.raw_gap is None and alone.adjusted_gap is None
    split = letters.withColumn("current_title", F.col("gender"))
    got = fair_pay.pay_gap(split).first()
    assert got.raw_gap is not None and got.adjusted_gap is None
    assert fair_pay.pay_gap(letters.limit(0)).first()[:2] == (0, 0)
    assert reports.equal_pay_analysis(spark, data("sf0.01")).first().women > 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_are_those_within_one_edit(spark):
    """The names are made up for the test."""
    rng = random.Random(3)
    names = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    people = [(i % 40, rng.choice(names), rng.choice(names)) for i in range(80)] + [(99, None, "ab")]
    users = [(i, rng.choice(names), rng.choice(names)) for i in range(40)]
    got = {tuple(r) for r in similar_users(spark.createDataFrame(users, "user_id long, first_name string, last_name string"), spark.createDataFrame(people, "id_payee long, firstname string, lastname string")).collect()}
    expected = set()
    for user, first, last in users:
        near = {}
        for payee, f, s in people:
            if f is not None and (d := distance(f"{first} {last}", f"{f} {s}")) <= 1:
                near[payee] = min(d, near.get(payee, 1))
        expected |= {(user, first, last, p, d) for p, d in near.items()} or {(user, first, last, None, None)}
    assert got == expected


def test_accents_strokes_and_case_dont_matter(spark):
    """The names are made up for the test."""
    users = spark.createDataFrame([(1, "Zoe", "Lodz-Moller")], "user_id long, first_name string, last_name string")
    people = spark.createDataFrame([(5, " ZOÉ", "Łódź-Møller "), (6, "Zoé", "Łodz-Moler"), (7, "Zo", "Lod-Moller")], "id_payee long, firstname string, lastname string")
    assert sorted(tuple(r)[3:] for r in similar_users(users, people).collect()) == [(5, 0), (6, 1)]
