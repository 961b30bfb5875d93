"""Approximate nearest neighbours by Euclidean distance, with a neighbour graph.

NN-descent builds the graph. Every vector starts with its nearest among vectors of a like
random projection. In each round the neighbours of a vector, in both directions, are compared
with each other, as neighbours of a neighbour are often neighbours. Queries then walk the graph
greedily: the best unvisited nodes found so far are expanded until the best hold no unvisited
one. Equal vectors are one node, so copies neither fill neighbour lists nor split the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshow.llm.scratch import save
from lakeshow.llm.vectors import matrix, segments, usable_vectors
from lakeshow.operators.storage import IterationStore

NEIGHBOURS = 20
ROUNDS = 2
PROJECTIONS = 3
TOGETHER = 512  # vectors compared with each other at once
BEAM = 320
FOUND = 10
EDGES = "node long, other long, distance double"


def _distances(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    square = (vectors**2).sum(1)
    out = np.maximum(square[:, None] + square - 2 * vectors @ vectors.T, 0)
    np.fill_diagonal(out, np.inf)
    return out


def _edges(nodes: np.ndarray, a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b]), pa.array(distance[a, b])], ["node", "other", "distance"])


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("node").orderBy("distance", "other")
    best = edges.groupBy("node", "other").agg(F.min("distance").alias("distance"))
    return best.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n")


def neighbour_graph(nodes: DataFrame, k: int = NEIGHBOURS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """About the ``k`` nearest of each of ``nodes`` (id, vector; all different): node, other and the
    squared distance. In a fixed dimension a vector is near neighbour to a bounded number of
    others, so no node gathers a share of all rows."""
    store = IterationStore(nodes.sparkSession, "neighbours")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1))
            ways = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTIONS * 17)) if len(vectors) else np.zeros((0, PROJECTIONS * 17))
            along = vectors @ ways if len(vectors) else np.zeros((0, PROJECTIONS * 17))
            for p in range(PROJECTIONS):
                own = along[:, 17 * p:17 * p + 17]
                cell = (own[:, :16] > 0) @ (1 << np.arange(15, -1, -1))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), p, np.int32)), pa.array(cell, pa.int64()), pa.array(own[:, 16]), *batch.columns], ["p", "cell", "along", "id", "vector"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in segments(batches, ["p"], TOGETHER):
            ids, distance = part.column("id").to_numpy(), _distances(matrix(part.column("vector")))
            near = np.argsort(distance, 1, kind="stable")[:, :min(k, len(ids) - 1)]
            yield _edges(ids, np.repeat(np.arange(len(ids)), near.shape[1]), near.ravel(), distance)

    # In order of their signs vectors of one cell stand together, however many there are.
    projected = save(nodes.select("id", "vector").mapInArrow(project, "p int, cell long, along double, id long, vector array<double>"), "projections")
    ordered = projected.repartitionByRange("p", "cell", "along").sortWithinPartitions("p", "cell", "along")
    graph = store.save(_nearest(ordered.mapInArrow(first, EDGES), k))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in segments(batches, ["centre"], TOGETHER):
            ids, distance = part.column("id").to_numpy(), _distances(matrix(part.column("vector")))
            yield _edges(ids, *np.nonzero(distance < part.column("worst").to_numpy()[:, None]), distance)

    for _ in range(rounds):
        worst = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) < k, float("inf")).otherwise(F.max("distance")).alias("worst"))
        members = graph.select(F.col("node").alias("centre"), F.col("other").alias("id")).unionByName(graph.select(F.col("other").alias("centre"), F.col("node").alias("id"))).distinct()
        known = nodes.join(worst, F.col("id") == F.col("node")).select("id", F.col("vector").cast("array<float>").alias("vector"), "worst")
        met = members.join(known, "id").select("centre", "id", "vector", "worst").repartition("centre").sortWithinPartitions("centre", "id")
        graph = store.save(_nearest(graph.unionByName(met.mapInArrow(compare, EDGES)), k))
    return graph


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """For each of ``queries`` (query, vector, node: where to start) the ``beam`` nearest nodes met on
    a greedy walk, with their distance. Recall grows with ``beam``."""
    store = IterationStore(nodes.sparkSession, "search")
    links = save(graph.select("node", "other").unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links")
    square = F.aggregate(F.zip_with("vector", "target", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, x: a + x)
    targets = queries.select("query", F.col("vector").alias("target"))

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(nodes.select(F.col("id").alias("node"), "vector"), "node").join(targets, "query").select("query", "node", F.sqrt(square).alias("distance"), F.lit(False).alias("visited"))

    order = Window.partitionBy("query").orderBy("distance", "node")
    best = store.save(measured(queries.select("query", "node")))
    while best.where("not visited").limit(1).count():
        onward = best.where("not visited").select("query", "node").join(links, "node").select("query", F.col("other").alias("node")).distinct()
        onward = onward.join(best.select("query", "node"), ["query", "node"], "left_anti")
        both = best.withColumn("visited", F.lit(True)).unionByName(measured(onward))
        best = store.save(both.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= beam).drop("_n"))
    return best.select("query", "node", "distance")


def nearest_vectors(rows: DataFrame, queries: F.Column, found: int = FOUND, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``found`` nearest other rows of each row that satisfies ``queries``: query_id, rank from 1,
    the id and ``score``, their distance; ties go to the smaller id. Rows without a usable vector
    take no part; a table with fewer others returns all."""
    usable = save(usable_vectors(rows, id_col, vector_col), "vectors")
    nodes = save(usable.groupBy("vector").agg(F.min("id").alias("id")), "nodes")
    graph = neighbour_graph(nodes)
    # Of equal vectors only the smallest ids can be among the nearest.
    order = Window.partitionBy("vector").orderBy("id")
    copies = usable.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= found + 1).select("id", "vector")
    copies = save(copies.join(nodes.withColumnRenamed("id", "node"), "vector").select("node", "id"), "copies")
    asked = usable.join(rows.where(queries).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    asked = save(asked.join(nodes.withColumnRenamed("id", "node"), "vector").select(F.col("id").alias("query_id"), "node", "vector"), "queries")
    near = search(nodes, graph, asked.groupBy("node").agg(F.first("vector").alias("vector")).select(F.col("node").alias("query"), "vector", "node"))
    pairs = asked.select("query_id", F.col("node").alias("query")).join(near, "query").join(copies, "node").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= found).select("query_id", "rank", F.col("id").alias(id_col), F.col("distance").alias("score"))


def neighbours_of_hundredths(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every row whose id is divisible by 100."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
