import pytest
from pyspark.sql import functions as F

from lakeshow.operators.sequence import RANGE, with_previous
from lakeshow.operators.storage import IterationStore
from lakeshow.plans import episodes as E
from lakeshow.plans.silver import silver_episodes
from lakeshow.sources.landed import EPISODES, read_raw
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request, spark):
    d = data_dir(request.param)
    return d, duck(d), silver_episodes(read_raw(spark, d, EPISODES))


@pytest.mark.parametrize(
    "fn,sql",
    [
        (E.episodes_by_air_year, E.EPISODES_BY_AIR_YEAR_SQL),
        (E.binge_minutes_per_show, E.BINGE_MINUTES_PER_SHOW_SQL),
        (E.season_date_ranges, E.SEASON_DATE_RANGES_SQL),
        (E.airing_gaps, E.AIRING_GAPS_SQL),
        (E.show_hiatuses, E.SHOW_HIATUSES_SQL),
        (E.episodes_by_weekday, E.EPISODES_BY_WEEKDAY_SQL),
        (E.top_episodes_per_show, E.TOP_EPISODES_PER_SHOW_SQL),
        (E.episode_numbering_gaps, E.EPISODE_NUMBERING_GAPS_SQL),
    ],
)
def test_against_sql(env, fn, sql):
    _, con, eps = env
    assert_same_rows(fn(eps), con, sql)


@pytest.mark.parametrize("fn,sql", [
    (E.airing_gaps, E.AIRING_GAPS_SQL),
    (E.show_hiatuses, E.SHOW_HIATUSES_SQL),
    (E.episode_numbering_gaps, E.EPISODE_NUMBERING_GAPS_SQL),
])
def test_hot_group_split_gives_same_rows(env, fn, sql):
    # Many ranges cut every large show.
    _, con, eps = env
    assert_same_rows(fn(eps, ranges=97), con, sql)


def test_one_hot_date_is_split(spark, monkeypatch):
    # One show, one air date: positions must be right and no range may hold much more than its share.
    kept = []
    save = IterationStore.save
    monkeypatch.setattr(IterationStore, "save", lambda self, df: kept.append(save(self, df)) or kept[-1])
    df = spark.range(20_000).select(F.lit(1).alias("show"), F.lit("2020-01-01").cast("date").alias("day"), "id")
    out = with_previous(df, ["show"], ["day", "id"], ["id"], position="p", ranges=10)
    assert out.where("p <> id + 1 or not (prev_id <=> if(id = 0, null, id - 1))").count() == 0
    assert kept[0].groupBy(RANGE).count().agg(F.max("count")).first()[0] < 6_000


def test_summary_plain_text(spark, env):
    d, con, _ = env
    assert_same_rows(E.summary_plain_text(read_raw(spark, d, EPISODES)), con, E.SUMMARY_PLAIN_TEXT_SQL)


def test_sample_counts_and_membership(spark, env):
    _, _, eps = env
    sample = E.sample_episodes_by_show(eps, ranges=97, seed=7)
    per_show = {r.show_id: r.c for r in sample.groupBy("show_id").agg(F.count("*").alias("c")).collect()}
    sizes = {r.show_id: r.n for r in eps.where("show_id is not null").groupBy("show_id").agg(F.count("*").alias("n")).collect()}
    assert set(per_show) == set(sizes)
    for show, n in sizes.items():
        assert per_show[show] == max(1, -(-n // 100))
    assert sample.join(eps, ["episode_id"], "left_anti").count() == 0
    assert sample.select("episode_id").distinct().count() == sample.count()


def test_runtime_quantiles_rank_bounds(env):
    _, _, eps = env
    q = {r.episode_type: r for r in E.approx_runtime_quantiles(eps).collect()}
    for etype, row in q.items():
        vals = sorted(r.runtime for r in eps.where((F.col("episode_type") == etype) & F.col("runtime").isNotNull()).select("runtime").collect())
        n = len(vals)
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v) - 1
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1
