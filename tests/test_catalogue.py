import datetime as dt
import random

import pytest

from lakeshow.plans import broadcasts, catalogue
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request):
    d = data_dir(request.param)
    return d, duck(d)


def test_published_documents_match_sql(spark, env):
    d, con = env
    assert_same_rows(catalogue.build_publish_show_documents(spark, d), con, catalogue.SHOW_DOCUMENTS_SQL)


def test_cube_matches_sql(spark, env):
    d, con = env
    assert_same_rows(catalogue.build_catalogue_cube(spark, d), con, catalogue.CATALOGUE_CUBE_SQL)


def test_broadcast_guide_matches_sql(spark, env):
    d, con = env
    assert_same_rows(broadcasts.build_network_broadcast_guide(spark, d), con, broadcasts.NETWORK_BROADCAST_GUIDE_SQL)


def test_overlaps_of_a_network_in_several_ranges(spark):
    chance, day = random.Random(5), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        start = day + dt.timedelta(minutes=15 * chance.randrange(400))
        rows.append((chance.choice([1, 1, 1, 2]), i, i % 7, start, start + dt.timedelta(minutes=15 * chance.randrange(1, 9))))
    frame = spark.createDataFrame(rows, "network_id long, episode_id long, show_id long, starts_at timestamp, ends_at timestamp")
    found = {r.episode_id: r.overlaps for r in broadcasts.with_overlaps(frame, ranges=6).collect()}
    assert found == {a[1]: sum(a[0] == b[0] and a[1] != b[1] and b[3] < a[4] and b[4] > a[3] for b in rows) for a in rows}
