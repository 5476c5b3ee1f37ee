"""Exact integer vectors made from floating-point ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors that aren't null and hold neither null nor non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as an array of longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrow lists of ``width`` longs as a matrix.

    Squared distances between any two of them fit 63 bits with room for a
    transform that multiplies them by ``width``; larger components fail.
    """
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    limit = int((2**62 // width**2) ** 0.5) // 2
    if matrix.size and (matrix.max() > limit or matrix.min() < -limit):
        raise ValueError(f"a component is beyond {limit} after scaling: exact distances would overflow")
    return matrix


def first_rows(df: DataFrame, order: list[Column], vector: str, n: int) -> np.ndarray:
    """The vectors of the ``n`` first rows by ``order``, ties by vector; ``n`` bounds what reaches the driver."""
    rows = df.orderBy(*order, vector).limit(n).select(vector).collect()
    return np.array([r[0] for r in rows], np.int64)
