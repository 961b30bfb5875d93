"""Picking the current version of each entity from landed rows that hold copies and versions.

A version is chosen with ``max_by`` inside a hash aggregation, so the work is a partial
(map-side) aggregate followed by one shuffle on the key, never a sort of whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (compared left to right).

    Rows tied on key and order must be copies for the choice to be deterministic, which the
    landed tables promise. ``columns`` limits the carried columns (defaults to all others).
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in (columns or df.columns) if c not in keys]
    rank = F.struct(*[F.col(f"`{c}`") for c in order])
    # One max_by per column (not one over a packed struct): columns a query never reads are
    # pruned from the aggregate by the optimizer, and from there out of the Parquet scan.
    return df.groupBy(*keys).agg(*[F.max_by(F.col(f"`{c}`"), rank).alias(c) for c in carried])
