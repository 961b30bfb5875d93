"""Memory that fitting the quality model takes."""

import tracemalloc

import numpy as np

from lakeshow.llm.quality import PositiveUnlabelled


def test_fitting_takes_one_copy_of_the_features():
    random = np.random.default_rng(5)
    good, unlabelled = (random.normal(mean, 1, (20_000, 100)).astype(np.float32) for mean in (1, 0))
    tracemalloc.start()
    try:
        model = PositiveUnlabelled(0.4, steps=60, batch=256).fit(good, unlabelled)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.3 * (good.nbytes + unlabelled.nbytes)
    assert model.score(good).mean() > model.score(unlabelled).mean()
