import pytest

from lakeshow.plans import gold, reports, silver
from lakeshow.sources.landed import CAST, EPISODES, SHOWS, read_raw
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request, spark):
    d = data_dir(request.param)
    return d, duck(d)


def test_silver_shows(spark, env):
    d, con = env
    assert_same_rows(silver.silver_shows(read_raw(spark, d, SHOWS)), con, silver.SILVER_SHOWS_SQL)


def test_silver_episodes(spark, env):
    d, con = env
    assert_same_rows(silver.silver_episodes(read_raw(spark, d, EPISODES)), con, silver.SILVER_EPISODES_SQL)


def test_silver_cast(spark, env):
    d, con = env
    assert_same_rows(silver.silver_cast(read_raw(spark, d, CAST)), con, silver.SILVER_CAST_SQL)


@pytest.mark.parametrize(
    "table,sql",
    [
        ("episodes_per_season", gold.EPISODES_PER_SEASON_SQL),
        ("avg_runtime_per_show", gold.AVG_RUNTIME_PER_SHOW_SQL),
        ("top_cast_members", gold.TOP_CAST_MEMBERS_SQL),
        ("most_common_genres", gold.MOST_COMMON_GENRES_SQL),
    ],
)
def test_gold(spark, env, table, sql):
    d, con = env
    assert_same_rows(gold.gold_frames(spark, d)[table], con, sql)


def test_report_show_totals(spark, env):
    d, con = env
    assert_same_rows(reports.report_show_totals(spark, d), con, reports.REPORT_SHOW_TOTALS_SQL)


def test_report_season_windows_ordered(spark, env):
    d, con = env
    assert_same_rows(reports.report_season_windows(spark, d), con, reports.REPORT_SEASON_WINDOWS_SQL, ordered=True)


def test_report_top_runtime_seasons_ordered(spark, env):
    d, con = env
    assert_same_rows(
        reports.report_top_runtime_seasons(spark, d), con, reports.REPORT_TOP_RUNTIME_SEASONS_SQL, ordered=True
    )


def test_report_show_totals_sorted(spark, env):
    d, _ = env
    totals = [r.total_episodes for r in reports.report_show_totals(spark, d).collect()]
    assert totals == sorted(totals, reverse=True)
