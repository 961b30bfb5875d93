"""Near-duplicate embeddings by counted collisions of sorted projections.

Every vector is projected onto many random lines. On a single line a near pair lies close, but
so does a constant share of all other pairs; therefore each line sorts the vectors within cells,
given by the signs of a few more projections, that near pairs mostly share. Two vectors collide
on a line if they share its cell and lie within a window centred on either. Near pairs collide
often, others hardly ever: pairs with at least ``needed`` collisions are verified, and the
number of lines is chosen so that a pair just at the threshold reaches that count with the
recall asked for.

A pair is handled only on the first line where it collides, so links are counted on the spot and
never listed. Equal vectors count as one of that weight, and large cells are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.llm.components import components
from lakeshow.llm.scratch import save
from lakeshow.llm.vectors import matrix, segments, usable_vectors

SIMILAR = 0.95
RECALL = 0.9999
NEEDED = 2
CELL = 200  # vectors of a cell, were they spread evenly
BLOCK = 2_048
WINDOW = 3.0  # in standard deviations of the difference within a pair at the threshold


def lines_needed(bits: int, similar: float, recall: float = RECALL, needed: int = NEEDED) -> int:
    """Lines on which a pair at the threshold collides ``needed`` times with probability ``recall``."""
    p = (1 - math.acos(similar) / math.pi) ** bits * (2 * NormalDist().cdf(WINDOW) - 1)
    lines = needed
    while sum(math.comb(lines, k) * p**k * (1 - p) ** (lines - k) for k in range(needed)) > 1 - recall:
        lines += 1
    return lines


class Projections:
    def __init__(self, dimension: int, bits: int, lines: int, similar: float, seed: int = 11):
        self.bits, self.lines, self.width = bits, lines, WINDOW * math.sqrt(2 - 2 * similar)
        self.ways = np.random.default_rng(seed).normal(size=(dimension, lines * (bits + 1)))

    def of(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and place of each vector on each line."""
        all_ = (unit @ self.ways).reshape(len(unit), self.lines, self.bits + 1)
        return (all_[:, :, 1:] > 0) @ (1 << np.arange(self.bits, dtype=np.int64)), all_[:, :, 0]


def _links(unit: np.ndarray, line: int, cells: np.ndarray, places: np.ndarray, width: float, similar: float, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that are similar and collide first on ``line``; with ``first`` (flags of a block) only
    pairs between the two blocks."""
    order = np.argsort(places[:, line], kind="stable")
    sorted_ = places[order, line]
    ends = np.searchsorted(sorted_, sorted_ + width, "right")
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(order):
        # As many window centres at once as make about a million pairs.
        sizes = np.cumsum(ends[at:] - np.arange(at, len(order)) - 1)
        to = at + max(1, int(np.searchsorted(sizes, 1_000_000)))
        count = ends[at:to] - np.arange(at, min(to, len(order))) - 1
        a = np.repeat(np.arange(at, at + len(count)), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        a, b, at = order[a], order[b], to
        if first.any():
            cross = first[a] != first[b]
            a, b = a[cross], b[cross]
        hits = np.zeros(len(a), np.int16)
        for k in range(cells.shape[1]):
            both = (cells[a, k] == cells[b, k]) & (np.abs(places[a, k] - places[b, k]) <= width)
            if k < line:
                a, b, hits = a[~both], b[~both], hits[~both]
            else:
                hits += both
        enough = hits >= NEEDED
        a, b = a[enough], b[enough]
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= similar
        found_a.append(a[near])
        found_b.append(b[near])
    return np.concatenate(found_a), np.concatenate(found_b)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected with each of ``n``."""
    label = np.arange(n)
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def similar_vectors(rows: DataFrame, similar: float = SIMILAR, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row its id, ``n_links`` (other rows found with a cosine of ``similar`` or more),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is its own).
    Rows without a usable vector have no links."""
    usable = save(usable_vectors(rows, id_col, vector_col), "vectors")
    nodes = save(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "nodes")
    total, example = nodes.count(), nodes.first()
    dimension = len(example["vector"]) if example else 1
    bits = max(1, round(math.log2(max(2, total / CELL))))
    projections = Projections(dimension, bits, lines_needed(bits, similar), similar)

    def unit_vectors(column: pa.Array) -> np.ndarray:
        vectors = matrix(column)
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)
        return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells, _ = projections.of(unit_vectors(batch.column("vector")))
                for line in range(projections.lines):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), line, np.int32)), pa.array(cells[:, line]), batch.column("id")], ["line", "cell", "id"])

    placed = save(nodes.mapInArrow(spread, "line int, cell long, id long"), "cells")
    # A large cell is cut into blocks, and every two blocks meet in a task.
    blocks = placed.groupBy("line", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = placed.join(blocks, ["line", "cell"]).withColumn("own", own)
    placed = placed.select("line", "cell", "id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("line", "cell", "id", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), (F.col("own") < F.col("other")).alias("first"))
    met = placed.join(nodes, "id").repartition("line", "cell", "x", "y").sortWithinPartitions("line", "cell", "x", "y", "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in segments(batches, ["line", "cell", "x", "y"], 1 << 30):
            ids, weight, unit = part.column("id").to_numpy(), part.column("weight").to_numpy(), unit_vectors(part.column("vector"))
            cells, places = projections.of(unit)
            a, b = _links(unit, part.column("line")[0].as_py(), cells, places, projections.width, similar, part.column("first").to_numpy(zero_copy_only=False))
            if len(a):
                n = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[_forest(len(ids), a, b)[some]]), pa.array(n[some].astype(np.int64))], ["a", "b", "n"])

    found = save(met.select("line", "cell", "x", "y", "first", "id", "weight", "vector").mapInArrow(link, "a long, b long, n long"), "links")
    label = components(found)
    groups = nodes.join(found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id", "left").join(label.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select("vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    members = usable.join(groups, "vector").select("id", "n_links", "component_id")
    out = rows.select(F.col(id_col).cast("long").alias("id")).join(members.distinct(), "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
