"""Shared steps of the operators on embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector is not null or zero, has only finite
    components, and is as long as most are (the longer on a tie)."""
    vector = F.col(vector_col).cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    out = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & good)
    usual = out.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return out.where(F.size("vector") == (usual["n"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def segments(batches: Iterator[pa.RecordBatch], keys: list[str], most: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal ``keys``, in pieces of at most ``most`` rows, from sorted batches."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        new = np.zeros(len(batch), bool)
        new[0] = True
        for key in keys:
            column = batch.column(key).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(new).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            while end - start > most or end < len(batch) and end > start:
                yield batch.slice(start, min(most, end - start))
                start = min(end, start + most)
        held = batch.slice(start)
    if held is not None and len(held):
        yield held
