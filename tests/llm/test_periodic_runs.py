"""Runs of repeated words against a search over every period."""

import random
import re

import numpy as np
import pytest

from lakeshow.llm.periodic_runs import REPEATS, SHORTEST, block_distances, collapse_repeats, find_runs


def every_run(words):
    """Start, length and smallest period of each run, period by period."""
    found = {}
    for period in range(1, len(words) // REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(SHORTEST, REPEATS * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words):
    runs = every_run(words)
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


@pytest.mark.parametrize("kinds", [1, 2, 3, 8])
def test_runs_match_a_search_over_every_period(kinds):
    pick = random.Random(kinds)
    for _ in range(400):
        words = [pick.randrange(kinds) for _ in range(pick.randrange(150))]
        if words and pick.random() < 0.6:
            start, period = pick.randrange(len(words)), pick.randrange(1, len(words) // 3 + 2)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        assert [tuple(x) for x in find_runs(np.array(words, np.int64)).tolist()] == every_run(words)


def test_blocks_are_found_where_they_recur():
    words = np.random.default_rng(3).integers(0, 3, 400)
    for size in (1, 2, 4, 8):
        starts = np.arange(0, 400 - 3 * size, size)
        found = set(zip(*(x.tolist() for x in block_distances(words, starts, size))))
        assert found == {(s, d) for s in starts.tolist() for d in range(size, 2 * size) if (words[s:s + size] == words[s + d:s + d + size]).all()}


def test_collapsed_texts(spark):
    rng = random.Random(5)
    long = " ".join(str(rng.randrange(9000)) for _ in range(30_000))
    texts = [None, "", " \n", "a  a\ta\na a a", "x " * 5, ("go on " * 9 + "é 日本 ") * 8, long + " again and again" * 4000, "A a A a A a A a", "a\x1ca " * 7, long, long]
    rows = spark.createDataFrame([(i, x, "clash", i) for i, x in enumerate(texts)], "doc_id long, text string, collapsed string, n int")
    found = collapse_repeats(rows).collect()
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        if len(words) < 1000:
            assert [tuple(r) for r in row.runs] == every_run(words)
            assert row.collapsed == " ".join(collapsed(words))
    by_id = {r.doc_id: r for r in found}
    assert len(by_id[6].runs) == 1 and by_id[6].collapsed == long + " again and again"
    assert by_id[9].collapsed == by_id[10].collapsed == long and not by_id[9].runs
    assert collapse_repeats(rows.limit(0)).count() == 0 and collapse_repeats(rows).columns == ["doc_id", "text", "n", "runs", "collapsed"]
