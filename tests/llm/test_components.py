"""Connected components against joining the links one by one."""

import random

from lakeshow.llm import components as module
from lakeshow.llm.components import components
from lakeshow.llm.jaccard_join import Forest


def smallest(links):
    forest, low = Forest(), {}
    for a, b in links:
        if a != b:
            forest.join(a, b)
    for node in sorted(forest.parent):
        low.setdefault(forest.root(node), node)
    return {node: low[forest.root(node)] for node in forest.parent}


def test_components_of_chains_stars_and_random_links(spark):
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(-60, 0)]
    mixed = list(range(100, 160))
    pick.shuffle(mixed)
    star = [(999, i) for i in range(900, 930)]
    links = chain + list(zip(mixed, mixed[1:])) + star + [(pick.randrange(200, 500), pick.randrange(200, 500)) for _ in range(140)] + [(7, 7)]
    found = components(spark.createDataFrame([*links, *links[:50]], "a long, b long")).collect()
    assert len(found) == len(smallest(links)) and {r.node: r.component for r in found} == smallest(links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_inside_a_group_are_left_behind(spark, monkeypatch):
    """All pairs of one group and a few others: only the first round may see the links of the group."""
    sizes = []

    class Counted(module.IterationStore):
        def save(self, df):
            saved = super().save(df)
            if "/links-" in self.root:
                sizes.append(saved.count())
            return saved

    monkeypatch.setattr(module, "IterationStore", Counted)
    links = [(i, j) for i in range(40) for j in range(i)] + [(100, 101), (101, 102)]
    assert {r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == {0, 100}
    assert sizes == [len(links), 0]
