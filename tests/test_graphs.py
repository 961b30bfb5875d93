from pyspark.sql import functions as F

from lakeshow.operators.graph import _majority, label_propagation
from lakeshow.plans.silver import silver_cast


def brute_components(edges):
    """Union-find over person-show edges (an independent in-memory computation)."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for person, show in edges:
        a, b = find(("p", person)), find(("s", show))
        if a != b:
            parent[a] = b
    groups = {}
    for person, _ in edges:
        groups.setdefault(find(("p", person)), set()).add(person)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def test_communities_are_stable_and_split_loosely_joined_groups(spark):
    # Two casts that each made four shows together, joined by one guest, and a long chain of shows.
    edges = [(p, s) for s in range(4) for p in range(1, 7)] + [(p, s) for s in range(4, 8) for p in range(11, 17)] + [(1, 7)]
    edges += [(100 + s + i, 100 + s) for s in range(30) for i in range(2)]
    labels = {r.person_id: r.label for r in label_propagation(spark.createDataFrame(edges, "person_id long, show_id long")).collect()}
    assert {labels[p] for p in range(1, 7)} == {1} and len({labels[p] for p in range(11, 17)}) == 1 and labels[11] != 1
    assert set(labels) == {p for p, _ in edges} and all(labels[p] >= 100 for p in labels if p >= 100)


def _costar(edges):
    shows = {}
    for p, s in edges:
        shows.setdefault(s, set()).add(p)
    adj = {}
    for members in shows.values():
        for a in members:
            adj.setdefault(a, set()).update(members - {a})
    return adj


def test_labels_are_not_broadcast(spark):
    edges = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 8)], "person_id long, show_id long")
    people = edges.select("person_id").distinct().withColumn("label", F.col("person_id"))
    shows = edges.select("show_id").distinct().withColumn("label", F.lit(None).cast("long"))
    labels = _majority(edges, people, shows, "show_id", "person_id")
    assert sorted((r.show_id, r.label) for r in labels.collect()) == [(7, 1), (8, 2)]
    assert "Broadcast" not in labels._jdf.queryExecution().executedPlan().toString()
