"""Clusters of integer vectors: Lloyd rounds with a progressive search over Walsh-Hadamard coefficients.

The transform of an integer vector is exact, and squared distances between
transforms are those between the vectors times their length. Summed from the
coarsest coefficient to the finest, a partial distance never shrinks, so a
centroid whose partial distance exceeds another's whole distance is out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.durable import durable
from payline.llm.integer_vectors import as_matrix, finite, first_rows, scaled

# Products held in memory at once by a search.
BLOCK = 1 << 22


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, by rising number of sign changes; the length is a power of two."""
    n, width = vectors.shape
    out = vectors.astype(np.int64)
    half = 1
    while half < width:
        pairs = out.reshape(n, width // half // 2, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return out[:, _coarse_to_fine(width)]


def _coarse_to_fine(width: int) -> np.ndarray:
    index = np.arange(width)
    signs = np.array([[(i & j).bit_count() & 1 for j in range(width)] for i in range(width)])
    return index[np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and its squared distance; both sides are transforms."""
    n, k, width = len(vectors), len(centroids), vectors.shape[1]
    partial = np.zeros((n, k), np.int64)
    left_in = np.ones((n, k), bool)
    start, end = 0, max(width // 8, 1)
    leader = None
    while start < width:
        row, centroid = np.nonzero(left_in)
        partial[row, centroid] += _squares(vectors[row, start:end], centroids[centroid, start:end])
        if leader is None:
            leader = _squares(vectors, centroids[partial.argmin(axis=1)])
        left_in &= partial <= leader[:, None]
        start, end = end, 2 * end
    partial[~left_in] = np.iinfo(np.int64).max
    best = partial.argmin(axis=1)
    return best, partial[np.arange(n), best] // width


def _blocks(column: pa.Array, width: int, k: int) -> Iterator[np.ndarray]:
    stored = np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)
    step = max(BLOCK // (k * width), 1)
    for at in range(0, max(len(stored), 1), step):
        yield stored[at : at + step]


def next_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's members' mean, rounded down; a centroid without members stays. Both sides are transforms.

    A task adds up its members, so one row a task and centroid is shuffled,
    and one row a centroid reaches the driver.
    """
    k, width = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for block in _blocks(batch.column("coefficients"), width, k):
                best, _ = nearest_centroids(block, centroids)
                counts += np.bincount(best, minlength=k)
                for c in np.unique(best):
                    totals[c] += block[best == c].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))], ["cluster", "members", "totals"])

    parts = rows.select("coefficients").mapInArrow(added, "cluster long, members long, totals array<long>")
    whole = [F.sum(F.col("totals")[i].cast("decimal(20,0)")) for i in range(width)]
    out = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("members").alias("members"), F.array(*whole).alias("totals")).collect():
        # The transform is its own inverse but for the factor ``width``.
        sums = _inverse(np.array([int(x) for x in r["totals"]], object))
        out[r["cluster"]] = transform(np.array([[s // r["members"] for s in sums]], np.int64))[0]
    return out


def _inverse(coefficients: np.ndarray) -> list[int]:
    width = len(coefficients)
    natural = np.empty(width, object)
    natural[_coarse_to_fine(width)] = coefficients
    return [sum(-c if (i & j).bit_count() & 1 else c for j, c in enumerate(natural)) // width for i in range(width)]


def cluster_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``clusters`` centroids after ``rounds`` of Lloyd's method in exact integers.

    Components are multiplied by ``scale`` and rounded down. The first
    centroids are the vectors whose ``seed:key`` has the smallest SHA-256;
    the result doesn't depend on how rows are ordered or divided. Returns
    one row a vector (``key``, ``cluster`` and the squared ``distance``) and the
    final centroids.

    Vectors that are null, hold null or non-finite components or haven't
    ``width`` (a power of two) components are left out; repeated rows and null
    keys count like others. With fewer vectors than clusters each is a
    centroid; an empty table gives no rows and no centroids.
    """
    kept = df.where(finite(F.col(vector)) & (F.size(vector) == width)).select(F.col(key).alias("key"), scaled(F.col(vector), scale).alias("vector"))
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256).asc_nulls_last()]
    centroids = transform(first_rows(kept, order, "vector", clusters).reshape(-1, width))

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = transform(as_matrix(batch.column("vector"), width)).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([r.tobytes() for r in rows], pa.binary())], ["key", "coefficients"])

    id_type = kept.schema["key"].dataType.simpleString()
    rows = durable(kept.mapInArrow(transformed, f"key {id_type}, coefficients binary"))
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, next_centroids(rows, centroids)
        if (before == centroids).all():
            break

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_centroids(b, centroids) for b in _blocks(batch.column("coefficients"), width, len(centroids))]
            best, distance = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(best.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    out = rows.mapInArrow(assigned, f"key {id_type}, cluster int, distance long").withColumnRenamed("key", key)
    return out, np.array([_inverse(c) for c in centroids.astype(object)], np.int64).reshape(-1, width)
