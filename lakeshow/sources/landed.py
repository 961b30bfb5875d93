"""Reading the landed raw tables and JSON landing directories, with lineage columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshow.functions.columns import key_from_path

# Raw tables as landed: one Parquet file (or directory) per table under a data folder.
SHOWS = "tv_shows"
EPISODES = "tv_episodes"
CAST = "tv_cast"
RESPONSES = "api_responses"
UPDATES = "show_updates"
NETWORKS = "tv_networks"

# Field contract of a raw episode object, as the landing job expects it.
EPISODE_CONTRACT = (
    "id bigint, url string, name string, season bigint, number bigint, airdate string, "
    "runtime bigint, type string, rating struct<average:double>"
)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed raw table from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def run_timestamp(at: dt.datetime | None = None) -> Column:
    """One timestamp for a whole run: a literal when given, else the query's start time."""
    return F.lit(at) if at is not None else F.current_timestamp()


def add_ingestion_metadata(
    df: DataFrame, file_col: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Add ``ingest_file_name`` and ``ingest_time``.

    ``file_col`` names a column already holding the landing file; without it the file comes
    from the scan's ``_metadata.file_path``, so call this straight after the read.
    """
    source = F.col(file_col) if file_col else F.col("_metadata.file_path")
    return df.withColumns({"ingest_file_name": source, "ingest_time": run_timestamp(at)})


def with_show_id(df: DataFrame, entity: str, path_col: str = "source_file") -> DataFrame:
    """Add ``show_id`` recovered from the landing path (NULL when the path does not match)."""
    return df.withColumn("show_id", key_from_path(path_col, entity))


def scan_json_dir(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False
) -> DataFrame:
    """Read a directory of JSON arrays, one row per element, with lineage attached.

    A fixed ``schema`` avoids inference surprises such as a field that is NULL everywhere.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return add_ingestion_metadata(reader.json(path))
