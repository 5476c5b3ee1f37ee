"""Quality scores from trusted and unlabelled texts, all made up for these tests."""

import random

import numpy as np
import pytest

from payline.llm import quality


def prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "garden", "winter", "letter", "music", "bread", "window", "Harbour", "lantern,"]) + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    junk = [lambda n: " ".join(["Spam"] * n), lambda n: prose(rng, n).upper().replace(" ", "!! "), lambda n: prose(rng, n).replace(" ", " | ")]
    rows = [(i, rng.choice(junk)(60) if i % 5 == 0 else prose(rng, rng.randint(30, 90)), int(i % 5 > 0), 0.0) for i in range(2400)]
    return spark.createDataFrame(rows, "doc_id long, text string, good int, score double").repartition(4)


def test_quality_is_learned_without_bad_examples(docs):
    learn, unseen = docs.where("doc_id < 1800"), docs.where("doc_id >= 1800")
    model = quality.train(learn, learn.where("good = 1 and doc_id % 2 = 0").select("doc_id"))
    assert abs(model.prior - 0.8) < 0.08
    scored = quality.add_quality(unseen, model).collect()
    assert sum((r.score >= 0.5) == bool(r.good) for r in scored) >= 0.97 * len(scored) == 0.97 * 600


def test_odd_texts_and_tables(spark, docs):
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, " \n "), (4, "wort " * 50_000), (5, "🙂"), (None, "x")], "doc_id long, text string")
    model = quality.train(docs.limit(300), docs.where("good = 1").select("doc_id"))
    got = [(r.doc_id, r.score) for r in quality.add_quality(odd, model).collect()]
    assert len(got) == 7 and all(0 <= s <= 1 for _, s in got) and len({s for i, s in got if i in (1, 2)}) == 1
    nothing = docs.limit(0)
    assert quality.add_quality(nothing, model).count() == 0
    for learn, trusted in ((docs.limit(50), nothing), (nothing, docs), (nothing, nothing)):
        unlearned = quality.train(learn, trusted.select("doc_id"))
        assert {r.score for r in quality.add_quality(odd, unlearned).collect()} == {0.5}


def test_the_prior_is_the_least_ratio_of_shares():
    rng = np.random.default_rng(1)
    good = rng.normal(2, 1, 5000)
    web = np.concatenate([rng.normal(2, 1, 3500), rng.normal(-2, 1, 1500)])
    assert abs(quality.class_prior(good, web) - 0.7) < 0.05
    assert quality.class_prior(good[:0], web) == 0 and quality.class_prior(good, web[:0]) == 1
