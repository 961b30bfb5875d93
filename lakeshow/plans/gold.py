"""Gold layer: four ranked aggregates over the silver tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import round2
from lakeshow.operators.ranking import rank_in_group, rank_over_all
from lakeshow.operators.storage import Lakehouse
from lakeshow.plans.silver import silver_cast, silver_episodes, silver_shows
from lakeshow.sources.landed import CAST, EPISODES, SHOWS, read_raw

# Declared schema of the people ranking; the gate checks it before the table is published.
TOP_CAST_CONTRACT = "person_id bigint, person_name string, show_count bigint, cast_rank int"

# Gold tables and the columns each is clustered on, in build order.
GOLD_CLUSTERING = {
    "episodes_per_season": ["show_id", "season"],
    "avg_runtime_per_show": ["show_id"],
    "top_cast_members": ["person_id"],
    "most_common_genres": ["genre"],
}


def episodes_per_season(episodes: DataFrame) -> DataFrame:
    """Episodes per (show, season), dense-ranked by count within the show (most first)."""
    counts = episodes.groupBy("show_id", "season").agg(F.count("episode_id").alias("episode_count"))
    return rank_in_group(counts, ["show_id"], "episode_count", "season_rank", dense=True)


def avg_runtime_per_show(episodes: DataFrame, shows: DataFrame) -> DataFrame:
    """Rounded mean episode runtime per known show, with its name, ranked over all shows.

    The mean is computed and rounded before the join (so the join sees one row per show) and
    the rank is taken after it, so rounding ties share a rank and unknown shows take none."""
    means = episodes.groupBy("show_id").agg(round2(F.avg("runtime")).alias("avg_runtime"))
    names = shows.select("show_id", "show_name").dropDuplicates()
    joined = means.join(names, "show_id", "inner")
    return rank_over_all(joined, "avg_runtime", "runtime_rank").select(
        "show_id", "avg_runtime", "show_name", "runtime_rank"
    )


def top_cast_members(cast: DataFrame, group: Sequence[str] = ("person_id", "person_name")) -> DataFrame:
    """Distinct shows per person (grouped by ``group``), dense-ranked over everyone."""
    counts = cast.groupBy(*group).agg(F.count_distinct("show_id").alias("show_count"))
    return rank_over_all(counts, "show_count", "cast_rank", dense=True)


def most_common_genres(shows: DataFrame) -> DataFrame:
    """Distinct shows per genre (NULL genre is one group), dense-ranked."""
    counts = shows.groupBy("genre").agg(F.count_distinct("show_id").alias("show_count"))
    return rank_over_all(counts, "show_count", "genre_rank", dense=True)


def gold_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four gold results as lazy plans over the raw tables (nothing is written)."""
    eps = silver_episodes(read_raw(spark, data_dir, EPISODES))
    shows = silver_shows(read_raw(spark, data_dir, SHOWS))
    cast = silver_cast(read_raw(spark, data_dir, CAST))
    return {
        "episodes_per_season": episodes_per_season(eps),
        "avg_runtime_per_show": avg_runtime_per_show(eps, shows),
        "top_cast_members": top_cast_members(cast),
        "most_common_genres": most_common_genres(shows),
    }


def clustered(table: str, df: DataFrame) -> DataFrame:
    """Sort each file of a gold table on its lookup columns as it is written; adaptive
    execution sizes the files. Range clustering and Z-order across files are the separate
    optimize step, which reads the written table instead of re-running the aggregate."""
    return df.hint("rebalance").sortWithinPartitions(*GOLD_CLUSTERING[table])


def write_gold(lake: Lakehouse, table: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    lake.write(clustered(table, df), "gold", table)
    return lake.table("gold", table).select(*cols)


def build_gold_table(spark: SparkSession, data_dir: str, table: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return write_gold(lake, table, gold_frames(spark, data_dir)[table])


def build_episodes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold_table(spark, data_dir, "episodes_per_season")


def build_avg_runtime_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold_table(spark, data_dir, "avg_runtime_per_show")


def build_top_cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold_table(spark, data_dir, "top_cast_members")


def build_most_common_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold_table(spark, data_dir, "most_common_genres")


# Expected-result SQL (DuckDB) for the gold tables, built on the silver reference SQL.
def _with_silver(body: str) -> str:
    from lakeshow.plans.silver import SILVER_CAST_SQL, SILVER_EPISODES_SQL, SILVER_SHOWS_SQL

    return (
        f"WITH silver_episodes AS ({SILVER_EPISODES_SQL}), silver_shows AS ({SILVER_SHOWS_SQL}), "
        f"silver_cast AS ({SILVER_CAST_SQL}) {body}"
    )


EPISODES_PER_SEASON_BODY = """
SELECT show_id, season, count(episode_id) AS episode_count,
       CAST(dense_rank() OVER (PARTITION BY show_id ORDER BY count(episode_id) DESC) AS INTEGER) AS season_rank
FROM silver_episodes GROUP BY show_id, season
"""

AVG_RUNTIME_PER_SHOW_BODY = """
SELECT m.show_id, m.avg_runtime, n.show_name,
       CAST(rank() OVER (ORDER BY m.avg_runtime DESC NULLS LAST) AS INTEGER) AS runtime_rank
FROM (SELECT show_id, round(avg(runtime)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg_runtime
      FROM silver_episodes GROUP BY show_id) m
JOIN (SELECT DISTINCT show_id, show_name FROM silver_shows) n ON m.show_id = n.show_id
"""

TOP_CAST_MEMBERS_BODY = """
SELECT person_id, person_name, count(DISTINCT show_id) AS show_count,
       CAST(dense_rank() OVER (ORDER BY count(DISTINCT show_id) DESC) AS INTEGER) AS cast_rank
FROM silver_cast GROUP BY person_id, person_name
"""

MOST_COMMON_GENRES_BODY = """
SELECT genre, count(DISTINCT show_id) AS show_count,
       CAST(dense_rank() OVER (ORDER BY count(DISTINCT show_id) DESC) AS INTEGER) AS genre_rank
FROM silver_shows GROUP BY genre
"""

EPISODES_PER_SEASON_SQL = _with_silver(EPISODES_PER_SEASON_BODY)
AVG_RUNTIME_PER_SHOW_SQL = _with_silver(AVG_RUNTIME_PER_SHOW_BODY)
TOP_CAST_MEMBERS_SQL = _with_silver(TOP_CAST_MEMBERS_BODY)
MOST_COMMON_GENRES_SQL = _with_silver(MOST_COMMON_GENRES_BODY)
