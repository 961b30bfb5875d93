"""Graph algorithms on the person-show (bipartite) graph of credits.

Two people are co-stars when they share a show. Working on person-show edges instead of
person-person edges keeps the graph linear in the number of credits: a show with n people
contributes n edges, not n(n-1)/2, so a very large cast never produces a quadratic blow-up.
Each iteration is a pair of keyed aggregates; the state is written every iteration under the
cluster's checkpoint directory and read back, so lineage and plan size stay constant and a
lost executor recomputes at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshow.operators.storage import IterationStore


def connected_components(edges: DataFrame, node: str = "person_id", via: str = "show_id") -> DataFrame:
    """Component of every node: the smallest node id reachable through shared ``via`` values.

    Min-label propagation node -> via -> node, followed by one pointer jump per round (a
    node takes the label of its label's node when smaller), which shortens label chains and
    cuts the number of rounds from the graph's diameter to about its logarithm."""
    e = edges.select(node, via).distinct()
    store = IterationStore(edges.sparkSession, "components")
    labels = store.save(e.select(node).distinct().withColumn("label", F.col(node)))
    while True:
        via_min = e.join(labels, node).groupBy(via).agg(F.min("label").alias("vl"))
        offered = e.join(via_min, via).groupBy(node).agg(F.min("vl").alias("nl"))
        step = labels.join(offered, node, "left").select(
            node, F.least("label", F.coalesce("nl", "label")).alias("label"), F.col("label").alias("_old"))
        hop = step.select(F.col(node).alias("_n"), F.col("label").alias("_hl"))
        jumped = step.join(hop, step["label"] == hop["_n"], "left").select(
            node, F.least("label", F.coalesce("_hl", "label")).alias("label"), "_old")
        nxt = store.save(jumped.withColumn("_chg", F.col("label") < F.col("_old")).drop("_old"))
        changed = nxt.where(F.col("_chg")).limit(1).count()
        labels = nxt.drop("_chg")
        if changed == 0:
            break
    return labels


def _majority(edges: DataFrame, voters: DataFrame, current: DataFrame, key: str, voter: str) -> DataFrame:
    """The label that most of each ``key``'s voters have: its current one if that is among the best, else the smallest.

    Labels are compact on disk and many in memory, so they are merged and never broadcast through the driver."""
    votes = edges.join(voters.select(voter, "label").hint("merge"), voter).groupBy(key, "label").agg(F.count(F.lit(1)).alias("n"))
    known = votes.join(current.select(key, F.col("label").alias("own")).hint("merge"), key)
    changes = ~F.col("label").eqNullSafe(F.col("own"))
    best = F.min(F.struct((-F.col("n")).alias("n"), changes.alias("changed"), "label")).alias("best")
    return known.groupBy(key).agg(best).select(key, "best.label", "best.changed")


def label_propagation(edges: DataFrame, node: str = "person_id", via: str = "show_id") -> DataFrame:
    """Communities by label propagation on the bipartite graph: in turn each ``via`` takes the label most
    frequent among its nodes, and each node the one most frequent among its ``via`` values, until no
    label changes.

    A round handles one row for each edge, however many nodes share a ``via`` value. It ends, as only one side
    moves at a time and every change makes more edges join equal labels."""
    spark = edges.sparkSession
    e = IterationStore(spark, "edges").save(edges.select(node, via).distinct())
    nodes, groups = e.select(node).distinct().withColumn("label", F.col(node)), e.select(via).distinct().withColumn("label", F.lit(None).cast("bigint"))
    node_store, group_store = IterationStore(spark, "communities"), IterationStore(spark, "groups")
    while True:
        groups = group_store.save(_majority(e, nodes, groups, via, node))
        nodes = node_store.save(_majority(e, groups, nodes, node, via))
        if not nodes.where("changed").limit(1).count():
            return nodes.drop("changed")


def _both_directions(pairs: DataFrame) -> DataFrame:
    """(u, v, m) rows for each unordered pair (a, b, shared), in both directions."""
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v"), F.col("shared").alias("m")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"), F.col("shared").alias("m")))


def costar_degrees(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct co-stars per person: sum over its shows of (cast size - 1), less the extra
    counts of co-stars met in several shows (from the shared pairs)."""
    sizes = edges.groupBy("show_id").agg(F.count(F.lit(1)).alias("n"))
    raw = edges.join(sizes, "show_id").groupBy("person_id").agg(F.sum(F.col("n") - 1).alias("raw"))
    extra = _both_directions(pairs).groupBy(F.col("v").alias("person_id")).agg(F.sum(F.col("m") - 1).alias("extra"))
    return raw.join(extra, "person_id", "left").select(
        "person_id", (F.col("raw") - F.coalesce("extra", F.lit(0))).cast("bigint").alias("degree"))


def _neighbour_sum(edges: DataFrame, directed: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """For every person v: the sum of ``value`` over its distinct co-stars u (u != v), from
    per-show totals, less v's own value counted once per show of v, less the extra counts of
    co-stars met in several shows."""
    per_show = edges.join(values, "person_id").groupBy("show_id").agg(F.sum(value).alias("t"))
    through = edges.join(per_show, "show_id").groupBy("person_id").agg(F.sum("t").alias("s"), F.count(F.lit(1)).alias("k"))
    corr = directed.join(values.select(F.col("person_id").alias("u"), F.col(value).alias("x")), "u").groupBy(
        F.col("v").alias("person_id")).agg(F.sum((F.col("m") - 1) * F.col("x")).alias("corr"))
    own = values.select("person_id", F.col(value).alias("own"))
    return through.join(own, "person_id", "left").join(corr, "person_id", "left").select(
        "person_id", (F.col("s") - F.coalesce(F.col("own") * F.col("k"), F.lit(0))
                      - F.coalesce("corr", F.lit(0))).alias("total"))


def pagerank(edges: DataFrame, pairs: DataFrame, damping: float = 0.85, tol: float = 5e-5) -> DataFrame:
    """PageRank of the co-star graph (each co-star edge once) without materialising it: each
    node passes score / degree to every distinct co-star through the person-show edges.

    Each iteration's scores are written and read back (the next iteration reads them twice) and
    iteration stops once no score changes by more than ``tol`` relative to its value (the
    remaining error is then about tol * damping / (1 - damping), under 3e-4 by default)."""
    deg = costar_degrees(edges, pairs).where(F.col("degree") > 0)
    deg = deg.checkpoint(eager=True)
    n = deg.count()
    directed = _both_directions(pairs).checkpoint(eager=True)
    e = edges.join(deg.select("person_id"), "person_id", "left_semi").checkpoint(eager=True)
    store = IterationStore(edges.sparkSession, "pagerank")
    ranks = store.save(deg.withColumn("score", F.lit(1.0 / n)))
    while True:
        contrib = ranks.select("person_id", (F.col("score") / F.col("degree")).alias("c"))
        summed = _neighbour_sum(e, directed, contrib, "c")
        nxt = ranks.join(summed, "person_id", "left").select(
            "person_id", "degree", F.col("score").alias("old"),
            (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("total", F.lit(0.0))).alias("score"))
        nxt = store.save(nxt)
        delta = nxt.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("old"))).first()[0]
        ranks = nxt.drop("old")
        if delta is None or delta < tol:
            break
    return ranks.select("person_id", "score", "degree")


def bfs_shortest_paths(edges: DataFrame, pairs: DataFrame, source: int) -> DataFrame:
    """Hops and number of distinct shortest co-star paths from ``source`` to every reachable
    person, layer by layer over the person-show edges."""
    directed = _both_directions(pairs).checkpoint(eager=True)
    start = edges.where(F.col("person_id") == source).select("person_id").distinct()
    seen = IterationStore(edges.sparkSession, "bfs-visited")
    layers = IterationStore(edges.sparkSession, "bfs-layer")
    visited = seen.save(start.select("person_id", F.lit(0).alias("hops"), F.lit(1).cast("decimal(38,0)").alias("paths")))
    frontier = visited
    for hop in count(1):
        reach = _neighbour_sum(edges, directed, frontier.select("person_id", F.lit(1).alias("one")), "one")
        paths = _neighbour_sum(edges, directed, frontier.select("person_id", "paths"), "paths")
        new = (reach.where(F.col("total") > 0).select("person_id")
               .join(visited.select("person_id"), "person_id", "left_anti")
               .join(paths.select("person_id", F.col("total").cast("decimal(38,0)").alias("paths")), "person_id")
               .select("person_id", F.lit(hop).alias("hops"), "paths"))
        new = layers.save(new)
        if new.limit(1).count() == 0:
            break
        visited = seen.save(visited.unionByName(new))
        frontier = new
    return visited.select("person_id", F.col("hops").cast("int").alias("hops"), F.col("paths").cast("bigint").alias("paths"))
