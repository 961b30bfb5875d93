"""Shares of sources against a plain loop, and what the rounding of copies promises."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakeshow.llm.source_mix import MOST_COPIES, SHARE, WEIGHTS, mix_sources, pivotal_copies, source_targets


def shares(sizes):
    """Targets by sharing out the excess until nobody is above the limit; none comes last."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: [ord(c) for c in n]) + [None] * (None in sizes)
    weight = {n: WEIGHTS[i % len(WEIGHTS)] for i, n in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), SHARE * sum(sizes.values())
    while open_ and left > 1e-9:
        total, spare = sum(weight[n] for n in open_), 0.0
        for n in list(open_):
            target[n] += left * weight[n] / total
            if target[n] >= MOST_COPIES * sizes[n]:
                spare += target[n] - MOST_COPIES * sizes[n]
                target[n] = float(MOST_COPIES * sizes[n])
                open_.remove(n)
        left = spare
    return target


def test_targets_match_a_loop(spark):
    pick = random.Random(2)
    for n in (1, 2, 7, 40):
        sizes = {pick.choice(["a", "B", "é", "\U0001F600", "～", ""]) + str(i): pick.choice([0, 3, 50, 1000, 90_000]) for i in range(n)} | {None: 500}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(rows).collect()}
        want = shares(sizes)
        assert found.keys() == want.keys() and all(abs(found[k] - want[k]) < 1e-6 * (1 + want[k]) for k in want)


def test_copies_are_whole_and_keep_the_sum(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "hot").alias("source"), "id", (1 + F.col("id") * 37 % 100).cast("double").alias("size"), F.lit(0.3).alias("part"))
    drawn = pivotal_copies(rows).collect()
    assert len(drawn) == 3000 and {r.part for r in drawn} == {0.0, 1.0}
    for source in ("hot", None):
        own = [r for r in drawn if r.source == source]
        assert abs(sum(r.size * (r.part - 0.3) for r in own)) <= 100
        assert 0.2 < np.mean([r.part for r in own]) < 0.4


def test_mix_comes_near_its_targets(spark):
    sizes = [(i, "big" if i % 3 else f"s{i % 5}", 1 + i * 7919 % 900) for i in range(2000)]
    odd = [(2000, "big", 200_000), (2001, None, 40), (2002, None, None), (2003, "empty", 0), (2004, "one", 70), (5, "big", 3), (5, "big", 3)]
    docs = spark.createDataFrame([(*x, "clash", 1) for x in sizes + odd], "doc_id long, source string, words int, target string, taken int")
    found = mix_sources(docs, F.col("words")).collect()
    assert len(found) == len(sizes + odd)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(7), F.col("words")).collect()))
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    groups = {}
    for r in found:
        groups.setdefault((r.source_size, r.target), []).append(r.taken)
    for (size, target), taken in groups.items():
        assert size < 1000 or abs(sum(taken) - target) < 0.01 * size
    assert mix_sources(docs.limit(0), F.col("words")).count() == 0
