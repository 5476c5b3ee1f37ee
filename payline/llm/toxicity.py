"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.durable import durable

# Labelled documents that the classifier learns from, at most.
TRAINING_ROWS = 8_000
# N-gram lengths in characters, and the table they are hashed into.
LENGTHS = (4, 5, 6)
TABLE_BITS = 20
# N-grams that get a weight: those whose classes differ most clearly.
FEATURES = 1 << 14


def ngrams(text: str) -> np.ndarray:
    """Table slots of all n-grams of a text in lower case, with a space at both ends; not yet distinct."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    out, rolling = [], codes
    for n in range(2, LENGTHS[-1] + 1):
        if codes.size < n:
            break
        rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in LENGTHS:
            out.append(((rolling ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


@dataclass
class Model:
    """``slot`` says which feature a table slot is (-1: none); a score adds the weights of a text's distinct features."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, text: str) -> np.ndarray:
        found = self.slot[ngrams(text)]
        return np.unique(found[found >= 0])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.features(text)].sum(), -30, 30))))


def fit(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = 1.0, steps: int = 10) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features scaled by ``ratios``, by Newton steps solved with conjugate gradients."""
    rows = np.repeat(np.arange(len(features)), [f.size for f in features])
    columns = np.concatenate(features).astype(np.int64) if features else np.zeros(0, np.int64)
    values = ratios[columns]
    width = ratios.size

    def forward(v: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * v[columns], len(features)) + v[width]

    def backward(r: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(columns, values * r[rows], width), r.sum())

    ridge = np.append(np.full(width, penalty), 1e-6)
    w = np.zeros(width + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(w), -30, 30)))
        gradient = backward(p - labels) + ridge * w
        curve = p * (1 - p) + 1e-9
        step, residual = np.zeros(width + 1), -gradient
        direction, size = residual.copy(), residual @ residual
        enough = 1e-3 * size
        for _ in range(15):
            if size <= enough:
                break
            turned = backward(curve * forward(direction)) + ridge * direction
            along = size / (direction @ turned)
            step += along * direction
            residual -= along * turned
            size, old = residual @ residual, size
            direction = residual + size / old * direction
        w += step
        if np.abs(step).max() < 1e-2:
            break
    return w[:width] * ratios, float(w[width])


def log_count_ratio(toxic: Column, clean: Column, toxic_total: int, clean_total: int) -> Column:
    """Log of how much more often toxic documents have an n-gram than clean ones, with one added to each count."""
    return F.log((toxic + 1) / F.lit(toxic_total + 2)) - F.log((clean + 1) / F.lit(clean_total + 2))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from documents whose ``key`` has a ``label`` of 0 or 1.

    At most ``max_rows`` labelled keys are used, chosen by hash, so only they
    are broadcast and read for learning. Null labels, keys labelled both ways
    and labels without a document are ignored. Without documents of both
    classes every text scores the share of toxic ones (0.5 if there are none at all),
    kept below 0.5 unless all are toxic.
    """
    spark = documents.sparkSession
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
    known = known.agg(F.min(label).alias("y"), F.max(label).alias("other")).where("y = other")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_rows).select("id", "y")
    rows = documents.join(F.broadcast(chosen), documents[key] == F.col("id")).select("id", "y", F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = durable(rows.repartition("id"))
    clean, toxic = (rows.where(F.col("y") == y).count() for y in (0, 1))
    slot = np.full(1 << TABLE_BITS, -1, np.int32)
    if not clean or not toxic:
        share = (toxic + 0.5) / (clean + toxic + 1.0)
        return Model(slot, np.zeros(1), float(np.log(share / (1 - share))) - (0 if toxic else 1e-6))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
        last = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            for y, body in zip(batch.column("y").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = ngrams(body)
                places = np.arange(found.size)
                last[found] = places
                counts[y, found[last[found] == places]] += 1
        used = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["slot", "clean", "toxic"])

    counts = rows.mapInArrow(counted, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = log_count_ratio(F.col("toxic"), F.col("clean"), toxic, clean)
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.select("slot", ratio.alias("ratio"), F.abs(ratio / spread).alias("clear")).orderBy(F.desc("clear"), "slot").limit(FEATURES).toPandas()
    slot[best["slot"].to_numpy()] = np.arange(len(best))
    model = Model(slot, np.zeros(len(best)), 0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def selected(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.features(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    learn = rows.select("y", selected("text").alias("features")).toArrow()
    flat = learn.column("features").combine_chunks()
    features = np.split(flat.flatten().to_numpy(), np.cumsum(flat.value_lengths().to_numpy())[:-1])
    model.weights, model.bias = fit(features, learn.column("y").to_numpy().astype(float), best["ratio"].to_numpy())
    return model


def add_toxicity(df: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a whole ``text`` is toxic as the double column ``out``, replacing one of that name.

    A null text counts as empty; repeated rows stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.score(t) for t in batch.to_pylist()], pa.float64())

    return df.withColumn(out, scored(F.coalesce(F.col(text), F.lit(""))))
