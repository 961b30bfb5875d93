"""Intermediate tables, written under the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeshow.operators.storage import scratch_dir

BATCH_BYTES = "4m"  # of rows that a Spark task hands to Python at once
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, Python functions get their rows in batches of a few megabytes. Texts and sets of shingles
    take kilobytes a row, and a batch is held several times over, outside the heap and in Python."""
    before = spark.conf.get(_LIMIT)
    spark.conf.set(_LIMIT, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_LIMIT, before)


def save(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back: it is computed once however often it is used,
    its lineage ends here, and a lost executor costs at most a re-read of the files.

    Tasks that write or read hold a row group in memory, by default 100 rows at least. Where single
    rows take megabytes, ``group_rows`` sets how many rows a group has at most."""
    path = scratch_dir(df.sparkSession, name)
    options = {} if group_rows is None else {"parquet.block.row.count.limit": group_rows}
    with small_batches(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
