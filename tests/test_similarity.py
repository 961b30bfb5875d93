import itertools
import random

from lakeshow.operators.similarity import similar_pairs


def brute(sets, t):
    out = {}
    for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2):
        j = len(x & y) / len(x | y)
        if j >= t:
            out[(a, b)] = j
    return out


def test_prefix_join_equals_brute_force(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(60)]
    sets = {}
    for i in range(120):
        if i % 7 == 0 and i:  # near copies of an earlier set: drop or add one element
            base = set(sets[i - 1])
            base.discard(next(iter(base)))
            base.add(f"x{i}")
            sets[i] = base
        elif i % 11 == 0 and i:  # exact copies
            sets[i] = set(sets[i - 1])
        else:
            sets[i] = set(rng.sample(vocab, rng.randint(1, 25)))
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id bigint, elements array<string>")
    for t in (0.9, 0.7, 0.5):
        got = {(r.a, r.b): r.similarity for r in similar_pairs(df, t).collect()}
        want = brute(sets, t)
        assert set(got) == set(want)
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_elements_never_move_one_by_one(spark):
    """Sets are exchanged in a few parts, not by element; equal sets count once."""
    sets = [(i, [f"s{i // 3}e{k}" for k in range(100)]) for i in range(60)]
    found = similar_pairs(spark.createDataFrame(sets, "id bigint, elements array<string>"), 0.9)
    assert {tuple(r) for r in found.collect()} == {(a, b, 1.0) for a in range(60) for b in range(a + 1, 60) if a // 3 == b // 3}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan and "MapInArrow" in plan
