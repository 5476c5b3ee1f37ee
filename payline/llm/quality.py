"""Quality scores learned from trusted good texts and unlabelled web text.

No text needs to be labelled bad. A classifier that tells trusted texts from
unlabelled ones gives an estimate of how much of the web is good (the class
prior); with it the risk of a good-or-bad classifier follows from the two
samples alone. The part of that risk that stands for bad texts can't be
negative, and is kept from becoming so, which stops the fit from overrating
the trusted sample.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trusted texts, and unlabelled texts, that the classifier learns from, at most.
TRAINING_ROWS = 8_000
# Ranges that each measure's values are sorted into; each range has its own weight.
BINS = 16
RIDGE = 1e-4
STEPS = 600

UPPER, LOWER, DIGIT, SPACE, SYMBOL, OTHER = range(6)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: capital, other letter or mark, digit, space, ASCII symbol, anything else."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(0x10000):
        char, kind = chr(code), unicodedata.category(chr(code))
        if char.isspace():
            table[code] = SPACE
        elif kind == "Lu":
            table[code] = UPPER
        elif kind[0] in "LM":
            table[code] = LOWER
        elif kind == "Nd":
            table[code] = DIGIT
        elif code < 128:
            table[code] = SYMBOL
    return table


def measures(text: str) -> list[float]:
    """What a whole text looks like, whatever its language or length.

    Shares of capitals among letters, of digits, symbols, white space and
    other characters, of symbols that repeat the one before; mean word length;
    shares of the commonest word, of words without a letter or digit, and of
    word triples and lines seen before; characters a line; the number of words.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _classes()[codes]
    counts = np.bincount(kinds, minlength=OTHER + 1)
    chars = max(len(codes), 1)
    letters = max(counts[UPPER] + counts[LOWER], 1)
    doubled = np.count_nonzero((codes[1:] == codes[:-1]) & (kinds[1:] == SYMBOL))
    words = text.split()
    total = max(len(words), 1)
    seen = Counter(words)
    triples = max(len(words) - 2, 1)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        counts[UPPER] / letters,
        counts[DIGIT] / chars,
        counts[SYMBOL] / chars,
        counts[SPACE] / chars,
        counts[OTHER] / chars,
        doubled / chars,
        (chars - counts[SPACE]) / total,
        max(seen.values(), default=0) / total,
        sum(n for word, n in seen.items() if not any(map(str.isalnum, word))) / total,
        1 - len(set(zip(words, words[1:], words[2:], strict=False))) / triples if len(words) > 2 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1) if lines else 0.0,
        np.log1p(chars / max(len(lines), 1)),
        np.log1p(len(words)),
    ]


@dataclass
class Model:
    """``edges`` sort each measure into ranges; a score adds the weights of a text's ranges."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def ranges(self, rows: np.ndarray) -> np.ndarray:
        """Slots of the ranges that the measures of each row fall into."""
        columns = [np.searchsorted(e, rows[:, i], side="right") + i * (len(e) + 1) for i, e in enumerate(self.edges)]
        return np.stack(columns, axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.bias + self.weights[self.ranges(rows)].sum(axis=1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(slots: np.ndarray, width: int, pull: Callable[[np.ndarray], np.ndarray], steps: int = STEPS, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias found by Adam steps; ``pull`` gives the slope of the risk at each row's score."""
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        slope = pull(w[slots].sum(axis=1) + w[width])
        gradient = np.bincount(slots.ravel(), np.repeat(slope, slots.shape[1]), width + 1) + 2 * RIDGE * w
        gradient[width] = slope.sum()
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * (1 - step / (steps + 1)) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:width], float(w[width])


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of texts that the scoring classifier didn't learn from.

    Above any score, good texts are as common among the unlabelled as among
    the trusted ones, times the prior. So the ratio of the two shares is never
    below the prior, and comes down to it where no bad text scores. The least
    ratio counts, with room for chance in small shares.
    """
    if not trusted.size or not unlabelled.size:
        return 1.0 if trusted.size else 0.0
    at = np.unique(trusted)
    above_t = 1 - np.searchsorted(np.sort(trusted), at) / trusted.size
    above_u = 1 - np.searchsorted(np.sort(unlabelled), at) / unlabelled.size
    chance = np.sqrt(1 / trusted.size) + np.sqrt(1 / unlabelled.size)
    best = ((above_u + chance) / above_t).argmin()
    return float(np.clip(above_u[best] / above_t[best], 0.01, 0.99))


def fit(trusted: np.ndarray, unlabelled: np.ndarray) -> Model:
    """Minimise the non-negative risk over the measures of trusted and unlabelled texts."""
    both = np.concatenate([trusted, unlabelled])
    width = both.shape[1] * BINS
    model = Model(np.zeros((both.shape[1], BINS - 1)), np.zeros(width), 0.0, 0.5)
    if not len(trusted):
        return model
    model.edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    slots, good = model.ranges(both), np.arange(len(both)) < len(trusted)
    share = np.where(good, 1 / len(trusted), 1 / max(len(unlabelled), 1))

    # The prior comes from a plain classifier of one half of the rows, applied to the other.
    half = np.arange(len(both)) % 2 == 0
    weights, bias = descend(slots[half], width, lambda s: share[half] * (_sigmoid(s) - good[half]))
    scores = weights[slots[~half]].sum(axis=1) + bias
    model.prior = prior = class_prior(scores[good[~half]], scores[~good[~half]])

    def slope(s: np.ndarray) -> np.ndarray:
        # A text costs the probability of the wrong class. Bad texts called good cost what the unlabelled texts
        # show, less what the good ones among them add.
        p = _sigmoid(s)
        called_good = np.where(good, -prior, 1.0) * share
        if called_good @ p < 0:
            return -called_good * p * (1 - p)
        return (called_good - np.where(good, prior * share, 0.0)) * p * (1 - p)

    model.weights, model.bias = descend(slots, width, slope)
    return model


def _measured(df: DataFrame, text: str) -> DataFrame:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return df.withColumn("measures", measured(F.coalesce(F.col(text), F.lit(""))))


def train(documents: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the documents whose ``key`` is in ``trusted`` and from all ``documents`` taken as unlabelled text.

    At most ``max_rows`` keys of either kind are used, chosen by hash, so the
    driver gets that many short rows of measures. Null keys are ignored.
    Without trusted documents every text scores 0.5; without any unlabelled
    bad text nearly all score high.
    """

    def chosen(keys: DataFrame) -> DataFrame:
        ids = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).distinct()
        return F.broadcast(ids.orderBy(F.xxhash64("id"), "id").limit(max_rows))

    def sample(keys: DataFrame) -> np.ndarray:
        rows = documents.join(chosen(keys), documents[key] == F.col("id")).select("id", F.col(text).alias("text"))
        found = _measured(rows.repartition("id"), "text").orderBy("id").select("measures").toArrow()
        return found.column("measures").combine_chunks().flatten().to_numpy().reshape(len(found), len(measures("")))

    known = trusted.join(documents.select(key), key, "left_semi")
    return fit(sample(known), sample(documents))


def add_quality(df: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a whole ``text`` is good as the double column ``out``, replacing one of that name.

    A null text counts as empty; repeated rows stay, and equal texts score the same.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [measures(t) for t in batch.to_pylist()]
            yield pa.array(shared.value.score(np.array(rows)) if rows else [], pa.float64())

    return df.withColumn(out, scored(F.coalesce(F.col(text), F.lit(""))))
