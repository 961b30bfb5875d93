"""Silver layer: one clean, flat row per show and genre, per episode and per credit.

Current versions are picked with a keyed ``max_by`` aggregate (see ``operators.versions``);
nested fields are selected before that aggregate so the Parquet scan reads only those leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import key_from_path, trim_spaces
from lakeshow.operators.storage import Lakehouse
from lakeshow.operators.versions import latest_per_key
from lakeshow.sources.landed import CAST, EPISODES, SHOWS, read_raw

SHOW_VERSION_ORDER = ("updated", "landed_at")
EPISODE_VERSION_ORDER = ("landed_at",)

SILVER_SHOWS_COLUMNS = [
    "show_id", "show_name", "language", "type", "status", "premiered", "runtime", "genre",
    "rating_average", "network_id", "network_name", "webchannel_id", "webchannel_name",
]
SILVER_EPISODES_COLUMNS = [
    "show_id", "episode_id", "url", "episode_name", "season", "episode_number", "airdate",
    "runtime", "episode_type", "rating_average",
]
SILVER_CAST_COLUMNS = [
    "show_id", "person_id", "person_name", "gender", "country", "birthday", "character_name",
    "self", "voice",
]


def current_shows(shows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each show id's current version: highest ``updated``, then latest ``landed_at``.

    ``columns`` are columns or ``path AS alias`` expressions to carry (defaults to all)."""
    carried = columns or [c for c in shows.columns if c not in ("id",)]
    exprs = [F.expr(c) for c in carried]
    narrowed = shows.select("id", "updated", "landed_at", *[e for e, c in zip(exprs, carried) if c not in ("updated", "landed_at")])
    return latest_per_key(narrowed, "id", SHOW_VERSION_ORDER)


def silver_shows(shows: DataFrame) -> DataFrame:
    """One row per show id and distinct genre of its current version (NULL genre when none)."""
    cur = current_shows(
        shows,
        [
            "name", "language", "type", "status", "premiered", "runtime", "genres",
            "rating.average AS rating_average", "network.id AS network_id",
            "network.name AS network_name", "webChannel.id AS webchannel_id",
            "webChannel.name AS webchannel_name",
        ],
    )
    return cur.select(
        F.col("id").alias("show_id"),
        trim_spaces("name").alias("show_name"),
        F.coalesce("language", F.lit("Unknown")).alias("language"),
        "type", "status", "premiered", "runtime",
        F.explode_outer(F.array_distinct("genres")).alias("genre"),
        "rating_average", "network_id", "network_name", "webchannel_id", "webchannel_name",
    ).select(*SILVER_SHOWS_COLUMNS)


def current_episodes(episodes: DataFrame, columns: list[str]) -> DataFrame:
    """Each episode id's current version (latest ``landed_at``), carrying ``columns``."""
    narrowed = episodes.select("id", "landed_at", *[F.expr(c) for c in columns if c != "landed_at"])
    return latest_per_key(narrowed, "id", EPISODE_VERSION_ORDER)


def silver_episodes(episodes: DataFrame) -> DataFrame:
    """One row per episode id from its current version, with the show id of its landing file."""
    cur = current_episodes(
        episodes,
        ["url", "name", "season", "number", "airdate", "runtime", "type",
         "rating.average AS rating_average", "source_file"],
    )
    return cur.select(
        key_from_path("source_file", "episodes").alias("show_id"),
        F.col("id").alias("episode_id"),
        "url",
        F.col("name").alias("episode_name"),
        "season",
        F.col("number").alias("episode_number"),
        "airdate",
        "runtime",
        F.coalesce("type", F.lit("Unknown")).alias("episode_type"),
        "rating_average",
    )


def silver_cast(cast: DataFrame) -> DataFrame:
    """Every credit row with person, country and character fields flattened; no dedup."""
    return cast.select(
        key_from_path("source_file", "cast").alias("show_id"),
        F.col("person.id").alias("person_id"),
        F.col("person.name").alias("person_name"),
        F.col("person.gender").alias("gender"),
        F.col("person.country.name").alias("country"),
        F.col("person.birthday").alias("birthday"),
        F.col("character.name").alias("character_name"),
        "self",
        "voice",
    )


def build_silver_shows(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return lake.write(silver_shows(read_raw(spark, data_dir, SHOWS)), "silver", "shows")


def build_silver_episodes(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return lake.write(silver_episodes(read_raw(spark, data_dir, EPISODES)), "silver", "episodes")


def build_silver_cast(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return lake.write(silver_cast(read_raw(spark, data_dir, CAST)), "silver", "cast")


# Expected-result SQL (DuckDB, over the raw tables as views) stating what each silver table holds.
CURRENT_SHOWS_SQL = """
SELECT * FROM tv_shows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, landed_at DESC) = 1
"""

SILVER_SHOWS_SQL = f"""
WITH cur AS ({CURRENT_SHOWS_SQL})
SELECT DISTINCT id AS show_id, trim(name, ' ') AS show_name, coalesce(language, 'Unknown') AS language,
       type, status, premiered, runtime,
       unnest(CASE WHEN genres IS NULL OR len(genres) = 0 THEN [NULL::VARCHAR] ELSE genres END) AS genre,
       rating.average AS rating_average, network.id AS network_id, network.name AS network_name,
       webChannel.id AS webchannel_id, webChannel.name AS webchannel_name
FROM cur
"""

SILVER_EPISODES_SQL = r"""
WITH cur AS (
  SELECT * FROM tv_episodes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
)
SELECT TRY_CAST(NULLIF(regexp_extract(source_file, 'show_(\d+)_episodes', 1), '') AS BIGINT) AS show_id,
       id AS episode_id, url, name AS episode_name, season, number AS episode_number, airdate, runtime,
       coalesce(type, 'Unknown') AS episode_type, rating.average AS rating_average
FROM cur
"""

SILVER_CAST_SQL = r"""
SELECT TRY_CAST(NULLIF(regexp_extract(source_file, 'show_(\d+)_cast', 1), '') AS BIGINT) AS show_id,
       person.id AS person_id, person.name AS person_name, person.gender AS gender,
       person.country.name AS country, person.birthday AS birthday,
       "character".name AS character_name, self, voice
FROM tv_cast
"""
