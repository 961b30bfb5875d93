"""Predictive jobs: episode ratings from each show's rating history, and the chance that a
running show ends within a year from an age-based life table. Both are keyed aggregates, so
they scale with the data; model choice evaluates a handful of candidates, one job each."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import iso_date
from lakeshow.operators.storage import IterationStore, Lakehouse
from lakeshow.plans.silver import current_shows, silver_episodes
from lakeshow.sources.landed import EPISODES, SHOWS, read_raw

SHRINKAGE = (0, 2, 5, 10, 20)


def _in_split(seed: int, percent: int):
    return F.pmod(F.xxhash64("episode_id", F.lit(seed)), F.lit(100)) < percent


def _mean(value) -> F.Column:
    """Mean of ratings or their errors. Decimals add up to the same sum in any order, so that reruns agree to the last digit."""
    return F.sum(value.cast("decimal(20,12)")).cast("double") / F.count(value)


class RatingModel:
    """Each show's mean and median rating, and those of all episodes."""

    def __init__(self, train: DataFrame):
        rating = F.col("rating_average")
        figures = [F.median(rating).alias("med"), _mean(rating).alias("mean"), F.count(rating).alias("n")]
        self.shows = train.groupBy("show_id").agg(*figures)
        overall = train.agg(*figures).first()
        self.median, self.mean = overall["med"] or 0.0, overall["mean"] or 0.0

    def join(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.shows, "show_id", "left")

    def estimate(self, how: str | int) -> F.Column:
        """Over joined rows: the show's mean, or its median shrunk by ``how`` episodes towards the overall one."""
        if how == "mean":
            value = F.coalesce("mean", F.lit(self.mean))
        else:
            value = F.coalesce((F.col("n") * F.col("med") + F.lit(how * self.median)) / (F.col("n") + F.lit(how)), F.lit(self.median))
        return F.least(F.lit(10.0), F.greatest(F.lit(0.0), value))

    def errors(self, rows: DataFrame, ways: Sequence[str | int]) -> list[float]:
        """Mean absolute error of each way, all from one pass over rated ``rows``."""
        return [x or 0.0 for x in self.join(rows).agg(*[_mean(F.abs(self.estimate(how) - F.col("rating_average"))) for how in ways]).first()]


def best_estimate(train: DataFrame, seed: int = 42) -> str | int:
    """The way to estimate that errs least on a fifth of ``train``, learnt from the rest."""
    ways = ["mean", *SHRINKAGE]
    errors = RatingModel(train.where(~_in_split(seed + 1, 20))).errors(train.where(_in_split(seed + 1, 20)), ways)
    return ways[errors.index(min(errors))]


def _ratings(eps: DataFrame) -> DataFrame:
    """What the models need of the episodes, written once as several passes read it."""
    return IterationStore(eps.sparkSession, "ratings").save(eps.select("episode_id", "show_id", "rating_average"))


def rating_model(eps: DataFrame, seed: int = 42, holdout_percent: int = 20):
    """Choose, on a validation slice of the training data, between the per-show mean and a
    per-show median shrunk towards the overall median; report holdout MAE of the choice and
    of the per-show-mean baseline. Returns (predictions for unrated episodes, metrics)."""
    base = _ratings(eps)
    rated = base.where(F.col("rating_average").isNotNull())
    train = rated.where(~_in_split(seed, holdout_percent))
    best, model = best_estimate(train, seed), RatingModel(train)
    error, baseline = model.errors(rated.where(_in_split(seed, holdout_percent)), [best, "mean"])
    unrated = model.join(base.where(F.col("rating_average").isNull()))
    return (unrated.select("episode_id", "show_id", model.estimate(best).alias("predicted_rating")),
            {"model": str(best), "model_mae": error, "baseline_mae": baseline})


def _write_errors(lake: Lakehouse, m: dict, table: str) -> None:
    metrics = lake.spark.createDataFrame([(m["model"], m["model_mae"], m["baseline_mae"])],
                                         "model string, holdout_mae double, baseline_holdout_mae double")
    lake.write(metrics, "gold", table)


def build_predict_episode_rating(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Predict unrated episodes and write the holdout errors beside the baseline's."""
    preds, m = rating_model(silver_episodes(read_raw(spark, data_dir, EPISODES)))
    _write_errors(lake or Lakehouse(spark), m, "rating_model_metrics")
    return preds


def episode_rating_holdout(eps: DataFrame):
    """Predictions for the rated episodes whose id is divisible by 5, learnt from all other rated ones, beside
    the actual rating and the mean of the show's training episodes (of all, if it has none).

    No held-out rating takes part in the choice of the model either. Returns (rows, metrics)."""
    rated = _ratings(eps).where(F.col("rating_average").isNotNull())
    held_out, train = rated.where("episode_id % 5 = 0"), rated.where("episode_id % 5 <> 0")
    best, model = best_estimate(train), RatingModel(train)
    error, baseline = model.errors(held_out, [best, "mean"])
    rows = model.join(held_out).select("episode_id", "show_id", F.col("rating_average").alias("actual_rating"),
                                       model.estimate("mean").alias("baseline_rating"), model.estimate(best).alias("predicted_rating"))
    return rows, {"model": str(best), "model_mae": error, "baseline_mae": baseline}


def build_episode_rating_holdout(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write both mean absolute errors on the fixed holdout and return its rows."""
    rows, m = episode_rating_holdout(silver_episodes(read_raw(spark, data_dir, EPISODES)))
    _write_errors(lake or Lakehouse(spark), m, "rating_holdout_errors")
    return rows


def show_ending_risk(shows: DataFrame, as_of: dt.date | None = None, episodes: DataFrame | None = None) -> DataFrame:
    """Chance that each running show ends within a year, from a life table of show ages.

    Every show with a full premiere date is at risk for each whole year of age it has lived
    (ended shows up to their end, others up to ``as_of``); the hazard at age a is the share of
    shows at risk at age a that ended during it. A running show's risk is the hazard at its
    current age (the oldest age with data for older shows, 0 before the premiere). Without a full
    premiere date its age counts from its first episode in ``episodes``; without that either, the
    age is NULL and the risk is the share of all years at risk in which a show ended."""
    cur = current_shows(shows, ["name", "status", "premiered", "ended", "landed_at"])
    d = cur.select("id", "name", "status", iso_date("premiered").alias("p"), iso_date("ended").alias("e"),
                   F.to_date("landed_at").alias("seen"))
    # Without an explicit date, a show's age runs to the day its current version was landed.
    as_of_col = F.lit(as_of) if as_of else F.col("seen")
    ended = (F.col("status") == "Ended") & F.col("e").isNotNull()
    end_or_now = F.when(ended, F.col("e")).otherwise(as_of_col)

    def years(since):
        return F.floor(F.months_between(end_or_now, since) / 12).cast("int")
    aged = d.select(ended.alias("ended"), years("p").alias("age")).where(F.col("age") >= 0)
    exposure = aged.select("ended", "age", F.explode(F.sequence(F.lit(0), "age")).alias("a"))
    table = exposure.groupBy("a").agg(
        F.count(F.lit(1)).alias("at_risk"),
        F.count(F.when(F.col("ended") & (F.col("a") == F.col("age")), 1)).alias("ends"))
    hazard = table.select("a", "at_risk", (F.col("ends") / F.col("at_risk")).alias("hazard"))
    overall = aged.agg((F.count_if("ended") / F.sum(F.col("age") + 1)).alias("any_hazard"), F.count(F.lit(1)).alias("any_at_risk"))
    running = d.where(F.col("status") == "Running")
    if episodes is None:
        running = running.withColumn("first", F.lit(None).cast("date"))
    else:
        first = silver_episodes(episodes).groupBy(F.col("show_id").alias("id")).agg(F.min(iso_date("airdate")).alias("first"))
        running = running.join(first, "id", "left")
    age = years(F.coalesce("p", "first"))
    running = running.select("id", "name", F.when(age < 0, 0).otherwise(age).alias("age"))
    top = hazard.agg(F.max("a")).scalar()
    at_age = running.withColumn("a", F.when(F.col("age").isNotNull(), F.least("age", top))).join(hazard, "a", "left")
    return at_age.crossJoin(F.broadcast(overall)).select(
        F.col("id").alias("show_id"), "name", F.col("age").alias("age_years"),
        F.coalesce("hazard", "any_hazard", F.lit(0.0)).alias("ending_risk"),
        F.coalesce("at_risk", "any_at_risk").alias("shows_at_risk"))


def build_show_ending_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_ending_risk(read_raw(spark, data_dir, SHOWS), episodes=read_raw(spark, data_dir, EPISODES))
