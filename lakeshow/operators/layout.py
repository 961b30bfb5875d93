"""File layout: compaction, clustering by one column and Z-order clustering on several.

Parquet keeps min/max statistics per file and row group, so rows that are close in the
clustering columns end up in few files and a filter on those columns skips the rest.

Both layouts rank values by bounds taken from a sample of whole values of any type that Spark can
order, as its own range partitioning does. The rows of a value that fills several files are spread over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_FILE = 1_000_000
SAMPLE = 10_000  # values that bounds are taken from
RANKS = 1 << 10


def target_files(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Number of output files for ``df`` at about ``rows_per_file`` rows each (one count job)."""
    return max(1, -(-df.count() // rows_per_file))


def table_checksum(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint of a table's rows: (row count, sum of row hashes).
    Two tables with equal fingerprints hold the same multiset of rows (up to hash collisions)."""
    h = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).alias("hash_sum"))


def value_bounds(df: DataFrame, column: str, ranks: int = RANKS) -> list:
    """Up to ``ranks`` - 1 ascending values of ``column`` that part its non-null rows about evenly."""
    values = df.select(F.col(f"`{column}`").alias("v")).where("v is not null")
    sampled = values.orderBy(F.rand(17)).limit(SAMPLE).agg(F.sort_array(F.collect_list("v")).alias("v")).first()["v"]
    picked = [sampled[i * len(sampled) // ranks] for i in range(1, ranks)] if sampled else []
    return [v for i, v in enumerate(picked) if i == 0 or v != picked[i - 1]]


def value_rank(column: str, bounds: Sequence) -> Column:
    """How many of the ascending ``bounds`` lie below a row's value, plus one; 0 for null. Found by binary search."""
    value = F.col(f"`{column}`")
    if not bounds:
        return F.when(value.isNull(), 0).otherwise(1)
    edges = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) < value, at + step).otherwise(at))
    return F.when(value.isNull(), 0).otherwise(below + 1)


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` with the other columns of ``right`` for equal keys, null ones included."""
    renamed = right.select(*[F.col(f"`{c}`").alias(f"_key_{c}" if c in keys else c) for c in right.columns])
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`_key_{c}`")) for c in keys]
    return left.join(renamed, same).drop(*[f"_key_{c}" for c in keys])


def _rows(size: str | None) -> Column:
    return F.count(F.lit(1)) if size is None else F.sum(size)


def partition_files(df: DataFrame, partition_cols: Sequence[str], now: DataFrame | None = None, rows_per_file: int = ROWS_PER_FILE,
                    size: str | None = None) -> DataFrame:
    """How many ``files`` each partition of ``df`` gets: one for about every ``rows_per_file`` rows, but no more than
    it has ``now`` (partition columns and ``files_now``), if given. Column ``size`` says how many rows of the file a
    row stands for, if not one."""
    counts = df.groupBy(*partition_cols).agg(F.ceil(_rows(size) / rows_per_file).alias("files"))
    if now is None:
        return counts
    return _same_keys(counts, now, partition_cols).select(*partition_cols, F.least("files", "files_now").alias("files"))


def cluster_within_partitions(df: DataFrame, partition_cols: Sequence[str], cluster_cols: Sequence[str], files: DataFrame, size: str | None = None) -> DataFrame:
    """Lay out each partition in the number of files that ``files`` gives it (see :func:`partition_files`), each over a
    range of the first cluster column, sorted inside. A value with more rows than a file is spread over several."""
    parts, first = list(partition_cols), cluster_cols[0]
    ranked = df.withColumn("_rank", value_rank(first, value_bounds(df, first)))
    # Ranks in order fill the files of their partition one after another.
    before = Window.partitionBy(*parts).orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    # Files are numbered through, so that each is one task's.
    order = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_first", F.coalesce(F.sum("files").over(order), F.lit(0)))
    places = _same_keys(ranked.groupBy(*parts, "_rank").agg(_rows(size).alias("n")), files, parts)
    share = F.sum("n").over(Window.partitionBy(*parts)) / F.col("files")
    places = places.withColumns({"_from": F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / share), "_to": F.floor((F.coalesce(F.sum("n").over(before), F.lit(0)) + F.col("n") - 1) / share)})
    total = files.agg(F.sum("files")).first()[0] or 1
    hashed = [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind]
    spread = F.col("_from") + F.pmod(F.xxhash64(*hashed), F.col("_to") - F.col("_from") + 1)
    # At most RANKS places for each partition: small enough to be sent to the rows, which then move only once.
    places = F.broadcast(places.select(*parts, "_rank", "_first", "_from", "_to"))
    placed = _same_keys(ranked, places, [*parts, "_rank"]).withColumn("_file", F.col("_first") + spread)
    return placed.repartitionById(int(total), F.col("_file").cast("int")).sortWithinPartitions(*parts, *cluster_cols).select(*df.columns)


def compact_cluster(df: DataFrame, columns: Sequence[str], files: int | None = None) -> DataFrame:
    """Compact into at most ``files`` files ordered by ``columns`` (a sort for one column)."""
    n = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), *columns).sortWithinPartitions(*columns)


def zorder_key(df: DataFrame, columns: Sequence[str], buckets: int = RANKS) -> DataFrame:
    """Add ``_zkey``: the bit interleaving of each column's order-preserving bucket."""
    bits = max(1, (buckets - 1).bit_length())
    cur = df
    parts = []
    for c in columns:
        name = f"_zb_{c}"
        cur = cur.withColumn(name, value_rank(c, value_bounds(df, c, buckets - 1)).cast("long"))
        parts.append(F.col(name))
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i, p in enumerate(parts):
            shift = bit * len(parts) + i
            key = key.bitwiseOR(F.shiftleft(F.shiftright(p, bit).bitwiseAND(F.lit(1)), shift))
    return cur.withColumn("_zkey", key).drop(*[f"_zb_{c}" for c in columns])


def zorder(df: DataFrame, columns: Sequence[str], files: int | None = None, buckets: int = RANKS) -> DataFrame:
    """Cluster rows on several columns at once (Z-order): rows close in any of the columns
    share files, so a point filter on either column touches a fraction of the files."""
    if len(columns) == 1:
        return compact_cluster(df, columns, files)
    keyed = zorder_key(df, columns, buckets)
    n = files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return keyed.repartitionByRange(int(n), "_zkey").sortWithinPartitions("_zkey").drop("_zkey")
