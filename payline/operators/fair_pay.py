"""Checks of a review's fairness: bonuses far from those of peers, and the pay gap between women and men.

Each function takes the letters, one row per employee.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.operators.letter_review import bonus_in_francs
from payline.operators.ordering import same

# Letters that a unit needs for its own comparison; smaller ones turn to the next larger unit.
LEAST_PEERS = 20
# Size of a quantile sketch: ranks are exact for fewer amounts than this, and within 0.5 % beyond.
SKETCH_SIZE = 2000
# Distance from the quartiles, in interquartile ranges, from which an amount is an outlier.
FENCE = 1.5

UNITS = {"total": "everyone", "entity": "org_legal_entity_code", "department": "org_department_code", "cost_centre": "org_cost_center_code"}

GAP_COLUMNS = ["gender", "rev_new_base_salary", "fxrate_ccy_chf", "birth_date", "entry_date", "freeze_date", "employee_class", "current_title"]


def outliers(letters: DataFrame) -> DataFrame:
    """Each letter's bonus in francs with the quartiles of its peers; letters without an amount are left out.

    Peers are the smallest unit around a letter with enough letters. Amounts
    are sketched once, by cost centre; the sketches of larger units are merged
    from those of the units within, so no unit's amounts meet in one task.
    """
    codes = list(UNITS.values())
    amounts = letters.withColumns({"bonus_chf": bonus_in_francs().cast("decimal(28,2)"), codes[0]: F.lit(1)}).where("bonus_chf IS NOT NULL")
    cents = (F.col("bonus_chf") * 100).cast("bigint")
    size, sketch = F.count(F.lit(1)), F.kll_sketch_agg_bigint(cents, F.lit(SKETCH_SIZE))
    units, chosen = amounts, None
    for level, depth in reversed([(name, i + 1) for i, name in enumerate(UNITS)]):
        units = units.groupBy(*codes[:depth]).agg(size.alias("peers"), sketch.alias("sketch"))
        size, sketch = F.sum("peers"), F.kll_merge_agg_bigint("sketch")
        own = F.struct(F.lit(level).alias("level"), "peers", *[(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) / 100).cast("decimal(28,2)").alias(n) for n, q in (("q1", 0.25), ("q3", 0.75))])
        found = units.select(*codes[:depth], own.alias("own"))
        if chosen is None:
            chosen = found.withColumnRenamed("own", "group")
            continue
        larger = found.select(*[F.col(code).alias(f"__{code}") for code in codes[:depth]], "own")
        joined = chosen.join(larger, same(chosen, larger, {code: f"__{code}" for code in codes[:depth]}), "left")
        enough = F.col("group.peers") >= LEAST_PEERS
        chosen = joined.select(*codes, F.when(enough, F.col("group")).otherwise(F.col("own")).alias("group"))
    chosen = chosen.select(*[F.col(code).alias(f"__{code}") for code in codes], "group.*")
    rows = amounts.join(chosen, same(amounts, chosen, {code: f"__{code}" for code in codes}))
    reach = (F.col("q3") - F.col("q1")) * F.lit(FENCE).cast("decimal(3,1)")
    verdict = F.when(F.col("bonus_chf") > F.col("q3") + reach, "high").when(F.col("bonus_chf") < F.col("q1") - reach, "low").otherwise("none")
    return rows.select("id_payee", "bonus_chf", "level", "peers", "q1", "q3", verdict.alias("outlier"))


def pay_gap(letters: DataFrame) -> DataFrame:
    """One row: women, men, the raw gap of their mean log salaries, and the gap left for comparable employees.

    The adjusted gap is the coefficient of being a woman in a least-squares fit
    on age, service, its square, employee class and job title. The cluster adds
    up products by class and title; the driver gets one row for each pair of
    these and solves the fit. Gaps that the letters don't determine are NULL.
    """
    salary = F.col("rev_new_base_salary").cast("double") / F.nullif(F.col("fxrate_ccy_chf"), F.lit(0)).cast("double")
    freeze = F.to_date("freeze_date")

    def years(since: str, middle: int):
        # Decades around a usual value keep the squares small, which the fit doesn't notice.
        return (F.datediff(freeze, since) / 365.25 - middle) / 10

    rows = letters.where(F.col("gender").isin("F", "M")).select(
        F.col("employee_class").alias("class"),
        F.col("current_title").alias("title"),
        (F.col("gender") == "F").cast("double").alias("woman"),
        years("birth_date", 40).alias("age"),
        years("entry_date", 10).alias("service"),
        F.when(salary > 0, F.log(salary)).alias("pay"),
    )
    rows = rows.dropna().withColumn("squared", F.col("service") ** 2)
    names = ["woman", "age", "service", "squared", "pay"]
    products = {f"{a}*{b}": F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]}
    sums = {name: F.sum(name) for name in names} | products
    cells = rows.groupBy("class", "title").agg(F.count(F.lit(1)).alias("n"), *[s.alias(n) for n, s in sums.items()], F.sum(F.col("woman") * F.col("pay")).alias("women_pay")).collect()

    n, women = sum(c["n"] for c in cells), sum(c["woman"] for c in cells)
    raw = adjusted = None
    if 0 < women < n:
        women_pay, pay = sum(c["women_pay"] for c in cells), sum(c["pay"] for c in cells)
        raw = women_pay / women - (pay - women_pay) / (n - women)
        adjusted = _coefficient(cells, names)
    return letters.sparkSession.createDataFrame([(int(women), int(n - women), raw, adjusted)], "women long, men long, raw_gap double, adjusted_gap double")


def _coefficient(cells: list, names: list[str]) -> float | None:
    """The first measure's coefficient in the fit of the last one on the others, classes and titles."""
    classes, titles = ({v: i for i, v in enumerate(sorted({c[key] for c in cells}))} for key in ("class", "title"))
    width = len(names) + len(classes)
    gram, by_title, sizes = np.zeros((width, width)), np.zeros((len(titles), width)), np.zeros(len(titles))
    for c in cells:
        sums, own = np.array([c[name] for name in names]), len(names) + classes[c["class"]]
        for i, a in enumerate(names):
            for j in range(i, len(names)):
                gram[i, j] += c[f"{a}*{names[j]}"]
        gram[: len(names), own] += sums
        gram[own, own] += c["n"]
        title = titles[c["title"]]
        by_title[title, : len(names)] += sums
        by_title[title, own] += c["n"]
        sizes[title] += c["n"]
    gram = np.triu(gram) + np.triu(gram, 1).T
    # Taking out each title's means stands for a column a title.
    gram -= by_title.T @ (by_title / sizes[:, None])
    pay, others = len(names) - 1, [i for i in range(1, width) if i != len(names) - 1]
    known = np.linalg.pinv(gram[np.ix_(others, others)], rcond=1e-9, hermitian=True) @ gram[np.ix_(others, [0, pay])]
    left = gram[0, 0] - gram[0, others] @ known[:, 0]
    if left <= 1e-8 * sizes.sum():
        return None
    return float((gram[0, pay] - gram[0, others] @ known[:, 1]) / left)
