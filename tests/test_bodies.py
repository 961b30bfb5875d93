import pandas as pd
import pytest

from lakeshow.operators import graph


def test_a_long_chain_is_one_component(spark):
    rows = [(i, i // 2 * 2) for i in range(400)] + [(i, -i - 1 if i % 2 else -i) for i in range(400)]
    labels = graph.connected_components(spark.createDataFrame(rows, "person_id long, show_id long"))
    assert {r.label for r in labels.collect()} == {0}
