"""Bronze layer: landed objects kept as they are, with lineage and the parent show id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshow.operators.storage import Lakehouse
from lakeshow.sources.landed import CAST, EPISODES, SHOWS, add_ingestion_metadata, read_raw, with_show_id


def bronze_shows(shows: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Every landed show row, unchanged, plus ``ingest_file_name`` and ``ingest_time``."""
    return add_ingestion_metadata(shows, "source_file", at)


def bronze_episodes(episodes: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Every landed episode row plus lineage and the ``show_id`` of its landing file."""
    return with_show_id(add_ingestion_metadata(episodes, "source_file", at), "episodes")


def bronze_cast(cast: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Every landed credit row plus lineage and the ``show_id`` of its landing file."""
    return with_show_id(add_ingestion_metadata(cast, "source_file", at), "cast")


def build_bronze_shows(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, at=None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return lake.write(bronze_shows(read_raw(spark, data_dir, SHOWS), at), "bronze", "shows")


def build_bronze_episodes(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, at=None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return lake.write(bronze_episodes(read_raw(spark, data_dir, EPISODES), at), "bronze", "episodes")


def build_bronze_cast(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, at=None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    return lake.write(bronze_cast(read_raw(spark, data_dir, CAST), at), "bronze", "cast")


# Expected-result SQL (DuckDB): landed episode rows with the show id of their landing file
# (the run-time lineage columns are left out).
BRONZE_EPISODE_ROWS_SQL = r"""
SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, 'show_(\d+)_episodes', 1), '') AS BIGINT) AS show_id
FROM tv_episodes
"""
