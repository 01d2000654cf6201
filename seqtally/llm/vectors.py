"""Helpers for tables with a vector in each row: which vectors count, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def is_finite(vector: str) -> Column:
    """True for a vector with at least one component, none of them null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def dimension(rows: DataFrame, vector: str) -> int | None:
    """The number of components that all vectors have; None for an empty table, an error if they differ."""
    least, most = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"{vector} holds vectors of {least} to {most} components; they must have the same number")
    return least


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row per vector, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
