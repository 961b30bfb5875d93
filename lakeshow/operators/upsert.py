"""Keyed tables updated in place by batches of rows (incremental loads, merges, stream
micro-batches).

A batch's rows replace the table rows with the same key. The table is partitioned by a
hash bucket of the key and each batch rewrites only the buckets it touches, each of which shows its
old rows until its new ones are complete. Replaying a batch gives the same table,
which makes merges idempotent and ``foreachBatch`` sinks exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshow.operators.storage import Lakehouse, remove_own_dir, replace_buckets, scratch_dir

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert(
    lake: Lakehouse,
    layer: str,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    prefer: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Replace rows of ``layer.table`` by key with ``updates`` (created on first use).

    ``prefer(current, updates)`` may filter the updates first, e.g. to keep only rows newer
    than the stored ones. Updates must hold one row per key."""
    keys = list(keys)
    staged = updates.withColumn(BUCKET, bucket_of(keys, buckets))
    if not lake.exists(layer, table):
        lake.write(staged, layer, table, partition_by=[BUCKET])
        return
    current = lake.table(layer, table)
    if prefer is not None:
        staged = prefer(current, staged)
    # The batch is used three times: computed once, and unaffected by the merge itself.
    path = scratch_dir(lake.spark, f"upsert-{table}")
    staged.write.parquet(path)
    staged = lake.spark.read.schema(staged.schema).parquet(path)
    touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]  # at most ``buckets``
    if touched:
        cur = current.where(F.col(BUCKET).isin(touched))
        kept = cur.join(staged.select(*keys), [cur[k].eqNullSafe(staged[k]) for k in keys], "left_anti")
        replace_buckets(lake, kept.unionByName(staged.select(*current.columns)), layer, table, touched)
    remove_own_dir(lake.spark, path)
