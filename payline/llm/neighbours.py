"""Nearest neighbours by cosine, from randomly rotated one-bit codes and exact reranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows of a block of candidates, and of a block of queries: what one task holds in memory.
BLOCK = 2048
QUERY_BLOCK = 4096
# Queries that meet the rows of a block in one matrix product, and pairs whose exact cosines are computed at once.
TOGETHER = 64
PAIRS = 512
# Far above the rounding error of a matrix product of unit vectors.
ROUNDING = 1e-9
# Width of the error bound in standard deviations of the estimate.
WIDTH = 4.0


def usable(vector: Column) -> Column:
    """True for vectors that aren't null, zero or with null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


class OneBitCodes:
    """Signs of randomly rotated unit vectors, packed, with the scalar that corrects their estimates.

    For a unit vector o with code c (a unit vector of signs over the root of
    the dimension), ``<q, o>`` is near ``<q, c> / <o, c>``; the error is
    within a bound that shrinks with the root of the dimension.
    """

    def __init__(self, unit: np.ndarray, rotation: np.ndarray):
        turned = unit @ rotation
        self.dim = unit.shape[1]
        self.bits = np.packbits(turned > 0, axis=1)
        self.fit = np.abs(turned).sum(axis=1) / np.sqrt(self.dim)
        self.error = WIDTH * np.sqrt(np.maximum(1 - self.fit**2, 0) / self.fit**2 / max(self.dim - 1, 1))

    def estimates(self, turned_queries: np.ndarray) -> np.ndarray:
        """Estimated inner products of rotated unit queries, one a row, with all vectors, one a column."""
        signs = np.unpackbits(self.bits, axis=1, count=self.dim) * 2.0 - 1
        return turned_queries @ signs.T / (np.sqrt(self.dim) * self.fit)


def rotation(dim: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]


def exact_cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each query with the vector in the same row, in double precision; equal vectors give equal values."""
    return (vectors * queries).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((queries * queries).sum(axis=1)))


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest value of each row, as a column; minus infinity if rows have no more than ``k``."""
    if values.shape[1] <= k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -k, axis=1)[:, [-k]]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_id``, ``id`` and ``score`` of each query's nearest rows of one block, ties included up to ``k`` rows in all."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)
    ids = rows["id"].to_numpy()
    order = np.lexsort((ids, *vectors.T[::-1]))
    vectors, ids = vectors[order], ids[order]
    # Of equal vectors only the k + 1 with the least ids can be among a query's k nearest besides itself.
    new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    keep = np.arange(len(ids)) - first <= k
    vectors, ids = vectors[keep], ids[keep]
    turn = rotation(vectors.shape[1])
    lengths = np.linalg.norm(vectors, axis=1)
    codes = OneBitCodes(vectors / lengths[:, None], turn)
    found = []
    for at in range(0, len(queries), TOGETHER):
        query_ids = queries["id"].to_numpy()[at : at + TOGETHER]
        wanted = np.stack(queries["vector"].to_numpy()[at : at + TOGETHER]).astype(float)
        unit = wanted / np.linalg.norm(wanted, axis=1, keepdims=True)
        estimate = codes.estimates(unit @ turn)
        others = query_ids[:, None] != ids
        bound = kth_largest(np.where(others, estimate - codes.error, -np.inf), k)
        chosen = others & (estimate + codes.error >= bound)

        # A product with every row that one of these queries chose leaves few pairs to compute exactly.
        some = np.flatnonzero(chosen.any(axis=0))
        chosen = chosen[:, some]
        product = np.where(chosen, unit @ vectors[some].T / lengths[some], -np.inf)
        query, row = np.nonzero(chosen & (product >= kth_largest(product, k) - ROUNDING))
        row = some[row]
        score = np.empty(len(row))
        for i in range(0, len(row), PAIRS):
            score[i : i + PAIRS] = exact_cosines(wanted[query[i : i + PAIRS]], vectors[row[i : i + PAIRS]])
        order = np.lexsort((ids[row], -score, query))
        place = np.arange(len(order)) - np.searchsorted(query, query[order])
        best = order[place < k]
        found.append(pd.DataFrame({"query_id": query_ids[query[best]], "id": ids[row[best]], "score": score[best]}))
    return pd.concat(found)


def nearest(queries: DataFrame, rows: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query by cosine, other than rows with the query's own ``key``.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller
    key, and queries with fewer candidates get them all. Every block of
    queries meets every block of rows in one task of bounded size, which ranks
    its rows by one-bit codes and reranks all whose error bound reaches the
    k-th best. Blocks are dealt by hash, so equal vectors or
    keys don't pile up.

    Vectors that :func:`usable` rejects, vectors of another length than the
    query's, and null keys take no part; of rows repeated with the same key and
    vector one counts. Other columns are left out.
    """
    def plain(df: DataFrame) -> DataFrame:
        v = F.col(vector)
        return df.where(usable(v) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), v.cast("array<double>").alias("vector"), F.size(v).alias("dim"))

    queries, rows = plain(queries), plain(rows)
    # Counted with their repeats, which shuffles no vectors; with repeats blocks are less full.
    row_blocks = rows.count() // BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1
    queries, rows = queries.dropDuplicates(), rows.dropDuplicates()

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("q", block(query_blocks)).withColumn("r", every(row_blocks))
    right = rows.withColumn("r", block(row_blocks)).withColumn("q", every(query_blocks))

    def searched(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search_block(a, b, k) if len(a) and len(b) else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    cells = left.groupBy("dim", "q", "r").cogroup(right.groupBy("dim", "q", "r"))
    found = cells.applyInPandas(searched, "query_id long, id long, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
