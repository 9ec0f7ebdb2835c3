"""Embeddings as rows of numbers: which ones can be compared, and how they travel between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) with v as array<double>, without vectors that are null, zero or hold null or non-finite numbers."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), v.alias("v"))
            .filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column; shorter vectors are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, initial=1e-300)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]
