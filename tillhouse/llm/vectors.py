"""Embedding columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

LARGEST = 1 << 27  # larger whole numbers count as this one, so that squared distances of 64 entries fit a long


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` of the rows whose vector is not null and holds finite entries only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return df.where(finite).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))


def whole_numbers(column, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of an Arrow list column, ``width`` entries a row; shorter vectors end in zeros."""
    import pyarrow.compute as pc

    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    entries = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.clip(entries, -LARGEST, LARGEST)
    return out
