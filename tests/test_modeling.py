import datetime as dt

from pyspark.sql import functions as F

from lakeshow.plans.modeling import build_show_ending_risk, episode_rating_holdout, rating_model, show_ending_risk
from lakeshow.plans.silver import current_shows, silver_episodes
from lakeshow.sources.landed import EPISODES, SHOWS, read_raw
from tests.conftest import data_dir


def test_rating_model_no_worse_than_show_mean(spark):
    eps = silver_episodes(read_raw(spark, data_dir("sf0.01"), EPISODES))
    preds, m = rating_model(eps)
    assert m["model_mae"] <= m["baseline_mae"] + 1e-9
    unrated = eps.where(F.col("rating_average").isNull()).count()
    rows = preds.collect()
    assert len(rows) == unrated
    assert all(0.0 <= r.predicted_rating <= 10.0 for r in rows)


def test_held_out_ratings_are_predicted_without_being_seen(spark):
    for folder in ("sf0.01", "odd"):
        eps = silver_episodes(read_raw(spark, data_dir(folder), EPISODES))
        rows, m = episode_rating_holdout(eps)
        found = {r.episode_id: r for r in rows.collect()}
        rated = [r for r in eps.where("rating_average is not null").collect()]
        assert set(found) == {r.episode_id for r in rated if r.episode_id % 5 == 0}
        train = [r for r in rated if r.episode_id % 5]
        shows = {}
        for r in train:
            shows.setdefault(r.show_id, []).append(r.rating_average)
        everything = [r.rating_average for r in train]
        for r in found.values():
            own = everything if r.show_id is None else shows.get(r.show_id, everything)
            assert abs(r.baseline_rating - sum(own) / len(own)) < 1e-9 and 0 <= r.predicted_rating <= 10
        assert m["model_mae"] <= m["baseline_mae"]
        other = eps.withColumn("rating_average", F.when(F.col("episode_id") % 5 == 0, F.col("rating_average") / 2).otherwise(F.col("rating_average")))
        again = {r.episode_id: r.predicted_rating for r in episode_rating_holdout(other.repartition(5))[0].collect()}
        assert again == {i: r.predicted_rating for i, r in found.items()}


def test_ending_risk_is_a_probability_per_running_show(spark):
    rows = show_ending_risk(read_raw(spark, data_dir("sf0.01"), SHOWS)).collect()
    assert rows and all(0.0 <= r.ending_risk <= 1.0 for r in rows)
    assert len({r.show_id for r in rows}) == len(rows)


def test_every_running_show_has_an_ending_risk(spark):
    for folder in ("sf0.01", "odd"):
        shows = current_shows(read_raw(spark, data_dir(folder), SHOWS), ["status"]).where("status = 'Running'")
        found = build_show_ending_risk(spark, data_dir(folder)).collect()
        assert sorted(r.show_id for r in found) == sorted(r.id for r in shows.collect())


def test_ending_risk_falls_back_to_first_episode_and_then_to_all_ages(spark):
    seen = dt.datetime(2025, 1, 1)
    rows = [(1, "Ended", "2020-01-01", "2020-06-01"), (2, "Ended", "2020-01-01", "2022-06-01"), (3, "Running", "2022-06-01", None),
            (4, "Running", "2022", None), (5, "Running", None, None), (6, "Running", "2025-03-01", None)]
    shows = spark.createDataFrame([(i, f"show {i}", status, p, e, 1, seen) for i, status, p, e in rows],
                                  "id long, name string, status string, premiered string, ended string, updated long, landed_at timestamp")
    raw = read_raw(spark, data_dir("sf0.01"), EPISODES)
    first = raw.limit(1).withColumns({"airdate": F.lit("2024-02-01"), "source_file": F.lit("raw/episodes/show_4_episodes.json")})
    found = {r.show_id: (r.age_years, round(r.ending_risk, 3), r.shows_at_risk) for r in show_ending_risk(shows, episodes=first).collect()}
    assert found == {3: (2, 0.5, 2), 4: (0, 0.333, 3), 5: (None, 0.286, 3), 6: (0, 0.333, 3)}
