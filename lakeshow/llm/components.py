"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshow.operators.storage import IterationStore


def _roots(pointers: DataFrame, store: IterationStore) -> DataFrame:
    """``node`` and ``root``, where following the ``pointers`` (node, root) ends. They lead to ever smaller nodes,
    and each step doubles how far they reach."""
    pointers = store.save(pointers.withColumn("moved", F.col("node") != F.col("root")))
    while pointers.where("moved").limit(1).count():
        further = pointers.where("node <> root").select(F.col("node").alias("root"), F.col("root").alias("next"))
        pointers = store.save(pointers.join(further, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return pointers.select("node", "root")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links``.

    Each round a node points to the smallest of its neighbours and itself, and all nodes whose pointers end
    in the same one become that one. Links inside a group disappear, and two rounds leave at most half of the
    nodes that still have links, so the work shrinks from round to round; rounds go on until no link is left. Every round is written and read back, which keeps plans small and survives lost executors."""
    spark = links.sparkSession
    store, rounds = IterationStore(spark, "links"), IterationStore(spark, "components")
    edges = store.save(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low <> high").distinct())
    labels = None
    while labels is None or edges.limit(1).count():
        ends = edges.select(F.inline(F.array(F.struct(F.col("low").alias("node"), F.col("low").alias("near")), F.struct(F.col("high").alias("node"), F.col("low").alias("near")))))
        roots = _roots(ends.groupBy("node").agg(F.min("near").alias("root")), IterationStore(spark, "roots"))
        if labels is None:
            labels = roots.withColumnRenamed("root", "component")
        else:
            joined = labels.join(roots.withColumnRenamed("node", "component"), "component", "left")
            labels = joined.select("node", F.coalesce("root", "component").alias("component"))
        labels = rounds.save(labels)
        for end in ("low", "high"):
            edges = edges.join(roots.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", f"{end}_root")
        edges = edges.select(F.least("low_root", "high_root").alias("low"), F.greatest("low_root", "high_root").alias("high"))
        edges = store.save(edges.where("low <> high").distinct())
    return labels
