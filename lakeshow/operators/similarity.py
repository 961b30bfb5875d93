"""Exact set-similarity join: all pairs of sets with Jaccard similarity at or above a
threshold, by equal parts.

Two sets of Jaccard at least ``t`` differ in at most ``h = (1 - t) / (1 + t) * (|x| + |y|)``
elements. Dealt by hash into ``h + 1`` parts, they agree on one part as a whole. Sets that share a
part are candidates, which are verified exactly. A part has about ten elements at a threshold of
0.9, so words that are common everywhere make no candidates; at low thresholds parts are small and
candidates many. Equal sets are compared once and their pairs written out at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshow.operators.storage import IterationStore


def _parts(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows of ``key`` and the hashes of a set: one row per part, with a hash ``x`` of its elements and the set's size.

    The number of parts must be the same for both sets of a pair. So sizes fall into ranges as wide as the threshold
    allows, and every set is dealt for its own range and for the next."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            hashes, row = batch.column(1).flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes)
            tops = [0]
            while len(tops) < 3 or tops[-2] < sizes.max(initial=0):
                tops.append(int((tops[-1] + 1) / threshold + 1e-9))
            tops = np.array(tops)
            for step in (0, 1):
                own = np.searchsorted(tops, sizes) + step
                count = (2 * tops[own] * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64) + 1
                start = np.cumsum(count) - count
                of = np.repeat(np.arange(len(sizes)), count)
                x = (own[of] * 1_000_003 + np.arange(len(of)) - start[of]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                np.add.at(x, start[row] + ((hashes >> np.uint64(20)) % count[row].astype(np.uint64)).astype(np.int64), hashes)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), batch.column(0).take(pa.array(of)), pa.array(sizes[of].astype(np.int32))], ["x", "key", "n"])
    return deal


def similar_pairs(sets: DataFrame, threshold: float, id_col: str = "id", set_col: str = "elements") -> DataFrame:
    """Pairs (a, b), a < b, with Jaccard(set_a, set_b) >= ``threshold`` and the exact value.

    ``sets`` has one row per id and an array of distinct elements."""
    s = sets.select(F.col(id_col).alias("id"), F.array_sort(F.array_distinct(set_col)).alias("e")).where(F.size("e") > 0)
    s = IterationStore(sets.sparkSession, "sets").save(s.select("id", F.unhex(F.md5(F.to_json("e"))).alias("key"), "e"))
    hashes = s.select("key", F.transform("e", lambda x: F.xxhash64(x)).alias("hashes"))
    parts = hashes.mapInArrow(_parts(threshold), "x long, key binary, n int").repartition("x").distinct()
    a, b = (parts.select("x", F.col("key").alias(k), F.col("n").alias(f"n{k}")) for k in "ab")
    cand = a.join(b, "x").where(
        (F.col("a") < F.col("b")) & (F.least("na", "nb") >= F.lit(threshold) * F.greatest("na", "nb") - 1e-9)
    ).select("a", "b").distinct()
    different = s.select("key", "e").dropDuplicates(["key"])
    sa = different.select(F.col("key").alias("a"), F.col("e").alias("ea"))
    sb = different.select(F.col("key").alias("b"), F.col("e").alias("eb"))
    shared = F.size(F.array_intersect("ea", "eb"))
    scored = cand.join(sa, "a").join(sb, "b").select("a", "b", (shared / (F.size("ea") + F.size("eb") - shared)).alias("similarity"))
    ids = s.select("id", "key")
    equal = ids.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("key").alias("a"), F.col("key").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = scored.where(F.col("similarity") >= threshold).unionByName(equal)
    pairs = pairs.join(ids.select(F.col("key").alias("a"), F.col("id").alias("i")), "a").join(ids.select(F.col("key").alias("b"), F.col("id").alias("j")), "b")
    # Both orders of two equal sets' ids come up, but only one of different sets'.
    pairs = pairs.where((F.col("i") < F.col("j")) | ((F.col("a") != F.col("b")) & (F.col("i") > F.col("j"))))
    return pairs.select(F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b"), "similarity")
