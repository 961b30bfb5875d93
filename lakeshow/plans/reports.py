"""The three reports over the gold aggregates: show totals, season windows and the season
breakdown of the shows with the longest episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshow.functions.columns import round2
from lakeshow.plans.gold import gold_frames


def _running_total(value: str):
    # Default RANGE frame: rows tied on season share one total.
    return F.sum(value).over(
        Window.partitionBy("show_id").orderBy(F.col("season").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _rank_by(value: str):
    return F.rank().over(Window.partitionBy("show_id").orderBy(F.col(value).desc())).cast("int")


def show_totals(episodes_per_season: DataFrame, avg_runtime: DataFrame) -> DataFrame:
    """Per show: name, total episodes and average runtime, most episodes first."""
    e = episodes_per_season.alias("e")
    r = avg_runtime.alias("r")
    return (
        e.join(r, F.col("e.show_id") == F.col("r.show_id"), "left")
        .groupBy(F.col("e.show_id").alias("show_id"), F.col("r.show_name").alias("show_name"))
        .agg(F.sum("e.episode_count").alias("total_episodes"), round2(F.avg("r.avg_runtime")).alias("avg_runtime"))
        .orderBy(F.col("total_episodes").desc())
    )


def season_windows(episodes_per_season: DataFrame) -> DataFrame:
    """Per show and season: rank by episodes, running total and the show's mean per season."""
    w_all = Window.partitionBy("show_id")
    return episodes_per_season.select(
        "show_id", "season", "episode_count",
        _rank_by("episode_count").alias("rank_by_episodes"),
        _running_total("episode_count").alias("running_total_episodes"),
        round2(F.avg("episode_count").over(w_all)).alias("avg_episodes_per_season"),
    ).orderBy(F.col("show_id").asc_nulls_first(), F.col("season").asc_nulls_first())


def top_runtime_seasons(episodes_per_season: DataFrame, avg_runtime: DataFrame, k: int = 20) -> DataFrame:
    """Season breakdown of the shows ranked ``k`` or better by average runtime, ties included.

    The rank filter runs before the join, so only the top shows meet the season rows; the join
    strategy is left to adaptive execution, which broadcasts the filtered side when its
    measured size is small (ties can make it larger than ``k`` rows)."""
    top = avg_runtime.where(F.col("runtime_rank") <= k).select("show_id", "show_name", "avg_runtime")
    joined = episodes_per_season.join(top, "show_id", "inner")
    return joined.select(
        "show_id", "show_name", "season", "episode_count", "avg_runtime",
        _rank_by("episode_count").alias("season_rank"),
        _running_total("episode_count").alias("running_total"),
    ).orderBy(F.col("show_id").asc_nulls_first(), F.col("season").asc_nulls_first())


def report_show_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gold_frames(spark, data_dir)
    return show_totals(g["episodes_per_season"], g["avg_runtime_per_show"])


def report_season_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_windows(gold_frames(spark, data_dir)["episodes_per_season"])


def report_top_runtime_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gold_frames(spark, data_dir)
    return top_runtime_seasons(g["episodes_per_season"], g["avg_runtime_per_show"])


# Expected-result SQL (DuckDB) for the reports, over the gold reference SQL.
def _with_gold(body: str) -> str:
    from lakeshow.plans.gold import AVG_RUNTIME_PER_SHOW_BODY, EPISODES_PER_SEASON_BODY, _with_silver

    return _with_silver(
        f", episodes_per_season AS ({EPISODES_PER_SEASON_BODY}), "
        f"avg_runtime_per_show AS ({AVG_RUNTIME_PER_SHOW_BODY}) {body}"
    )


REPORT_SHOW_TOTALS_SQL = _with_gold("""
SELECT e.show_id, r.show_name, CAST(sum(e.episode_count) AS BIGINT) AS total_episodes,
       round(avg(r.avg_runtime)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg_runtime
FROM episodes_per_season e LEFT JOIN avg_runtime_per_show r ON e.show_id = r.show_id
GROUP BY e.show_id, r.show_name ORDER BY total_episodes DESC
""")

REPORT_SEASON_WINDOWS_SQL = _with_gold("""
SELECT show_id, season, episode_count,
       CAST(rank() OVER (PARTITION BY show_id ORDER BY episode_count DESC) AS INTEGER) AS rank_by_episodes,
       CAST(sum(episode_count) OVER (PARTITION BY show_id ORDER BY season NULLS FIRST) AS BIGINT) AS running_total_episodes,
       round(avg(episode_count) OVER (PARTITION BY show_id)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg_episodes_per_season
FROM episodes_per_season ORDER BY show_id NULLS FIRST, season NULLS FIRST
""")

REPORT_TOP_RUNTIME_SEASONS_SQL = _with_gold("""
SELECT e.show_id, t.show_name, e.season, e.episode_count, t.avg_runtime,
       CAST(rank() OVER (PARTITION BY e.show_id ORDER BY e.episode_count DESC) AS INTEGER) AS season_rank,
       CAST(sum(e.episode_count) OVER (PARTITION BY e.show_id ORDER BY e.season NULLS FIRST) AS BIGINT) AS running_total
FROM episodes_per_season e
JOIN (SELECT show_id, show_name, avg_runtime FROM avg_runtime_per_show WHERE runtime_rank <= 20) t
  ON e.show_id = t.show_id
ORDER BY e.show_id NULLS FIRST, e.season NULLS FIRST
""")
