"""Top-1-per-key deduplication.

All variants are one ``groupBy(keys).agg(max(struct(order..., payload...)))``: a hash
partitioned aggregate with a map-side partial step, so a hot key is reduced inside each
map task before the shuffle instead of being sorted in one window partition.
Struct comparison puts NULL lowest, which is "descending, NULLs last".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest, then whose
    remaining ``payload`` values are greatest (NULLs lowest)."""
    keys = list(keys)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def dedup_keyless(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows equal in all business ``columns`` count once (batch columns ignored)."""
    return df.select(*columns).distinct()
