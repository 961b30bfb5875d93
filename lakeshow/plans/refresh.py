"""Whole-pipeline jobs: layout rewrites of the fact and gold tables, the layered refresh with a
run log (so a stopped run resumes without redoing finished layers), and the incremental silver
episodes build driven by a stored landing watermark."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import key_from_path
from lakeshow.operators.layout import compact_cluster, table_checksum, target_files, zorder
from lakeshow.operators.storage import Lakehouse
from lakeshow.operators.upsert import upsert
from lakeshow.operators.versions import latest_per_key
from lakeshow.plans import bronze, gold, silver
from lakeshow.plans.fact import cluster_fact, write_fact
from lakeshow.plans.silver import SILVER_EPISODES_COLUMNS
from lakeshow.sources.landed import CAST, EPISODES, SHOWS, read_raw

LAYER_TABLES = {
    "bronze": [("bronze", "shows", "bronze_shows"), ("bronze", "episodes", "bronze_episodes"),
               ("bronze", "cast", "bronze_cast")],
    "silver": [("silver", "shows", "silver_shows"), ("silver", "episodes", "silver_episodes"),
               ("silver", "cast", "silver_cast"), ("silver", "fact_show_data", "fact_show_data")],
    "gold": [("gold", t, t) for t in gold.GOLD_CLUSTERING],
}
LOG_TABLE = ("gold", "_refresh_log")
WATERMARK_TABLE = ("silver", "_watermarks")


# -- layout rewrites ---------------------------------------------------------------------------
def fact_rows_per_year(fact: DataFrame) -> DataFrame:
    """Fact rows, distinct shows and rows without cast per air year. Reading the partitioned
    table with a filter on airdate_year prunes to those partitions."""
    return fact.groupBy("airdate_year").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("show_id").alias("shows"),
        F.count(F.when(F.col("cast_name").isNull() & F.col("character_name").isNull(), 1)).alias("episodes_without_cast"),
    )


def optimize_gold(lake: Lakehouse, spark: SparkSession, tables: Sequence[str] = tuple(gold.GOLD_CLUSTERING)) -> DataFrame:
    """Compact and cluster gold tables, all by default, on their lookup columns, once each, checking that the rows
    are unchanged (same count and row-hash sum before and after)."""
    out = []
    for table in tables:
        cols = gold.GOLD_CLUSTERING[table]
        before = table_checksum(lake.table("gold", table)).first()
        files = target_files(lake.table("gold", table))
        layout = (lambda df, c=cols, n=files: zorder(df, c, n)) if len(cols) > 1 else (
            lambda df, c=cols, n=files: compact_cluster(df, c, n))
        lake.rewrite("gold", table, layout)
        after = table_checksum(lake.table("gold", table)).first()
        out.append((table, cols, after["rows"], tuple(before) != tuple(after)))
    return spark.createDataFrame(out, "table_name string, cluster_columns array<string>, row_count bigint, rows_changed boolean")


# -- layered refresh ------------------------------------------------------------------------
def _layer_frames(spark: SparkSession, data_dir: str, layer: str, lake: Lakehouse, at) -> dict[str, DataFrame]:
    if layer == "bronze":
        return {"shows": bronze.bronze_shows(read_raw(spark, data_dir, SHOWS), at),
                "episodes": bronze.bronze_episodes(read_raw(spark, data_dir, EPISODES), at),
                "cast": bronze.bronze_cast(read_raw(spark, data_dir, CAST), at)}
    if layer == "silver":
        shows = silver.silver_shows(lake.table("bronze", "shows"))
        eps = silver.silver_episodes(lake.table("bronze", "episodes"))
        cast = silver.silver_cast(lake.table("bronze", "cast"))
        return {"shows": shows, "episodes": eps, "cast": cast}
    eps, shows, cast = (lake.table("silver", t) for t in ("episodes", "shows", "cast"))
    return {"episodes_per_season": gold.episodes_per_season(eps),
            "avg_runtime_per_show": gold.avg_runtime_per_show(eps, shows),
            "top_cast_members": gold.top_cast_members(cast),
            "most_common_genres": gold.most_common_genres(shows)}


def _write_all(writes: list[Callable[[], object]]) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure after
    all have finished (each write is a version swap, so a failed one leaves its old table)."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def _write_layer(spark: SparkSession, data_dir: str, layer: str, lake: Lakehouse, at) -> None:
    frames = _layer_frames(spark, data_dir, layer, lake, at)
    if layer == "gold":
        _write_all([lambda t=t, df=df: gold.write_gold(lake, t, df) for t, df in frames.items()])
        split = [t for t in frames if len(lake.table("gold", t).inputFiles()) > 1]  # one file is clustered as written
        if split:
            optimize_gold(lake, spark, split)
        return
    _write_all([lambda t=t, df=df: lake.write(df, layer, t) for t, df in frames.items()])
    if layer == "silver":
        write_fact(lake, *(lake.table("silver", t) for t in ("episodes", "shows", "cast")), at)


def _finished_layers(lake: Lakehouse, run_id: str) -> set[str]:
    if not lake.exists(*LOG_TABLE):
        return set()
    log = lake.table(*LOG_TABLE).where(F.col("run_id") == run_id)
    return {r.layer for r in log.select("layer").distinct().collect()}


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_id: str | None = None,
    at: dt.datetime | None = None,
    on_layer_done: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild bronze, then silver (with the fact table), then gold, each layer only after the
    previous one succeeded. Finished layers are recorded in a run log; calling again with the
    same ``run_id`` skips them, so a stopped run resumes where it stopped. Every table is
    replaced by a version swap, so a stop never leaves a partial table visible."""
    lake = lake or Lakehouse(spark)
    run_id = run_id or uuid.uuid4().hex
    at = at or dt.datetime.now(dt.timezone.utc)
    for layer in ("bronze", "silver", "gold"):
        lake.create_namespace(layer)
    done = _finished_layers(lake, run_id)
    for layer in ("bronze", "silver", "gold"):
        if layer not in done:
            _write_layer(spark, data_dir, layer, lake, at)
            entry = spark.createDataFrame([(run_id, layer, dt.datetime.now(dt.timezone.utc))],
                                          "run_id string, layer string, finished_at timestamp")
            lake.write(entry, *LOG_TABLE, mode="append")
        if on_layer_done is not None:
            on_layer_done(layer)
    return table_row_counts(spark, lake)


def table_row_counts(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Row count of each pipeline table, one aggregate job for all of them."""
    counts = None
    for layer in ("bronze", "silver", "gold"):
        for ns, table, label in LAYER_TABLES[layer]:
            c = lake.table(ns, table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(label).alias("table_name"), "row_count")
            counts = c if counts is None else counts.unionByName(c)
    return counts


# -- incremental silver episodes ------------------------------------------------------------
def undo_refresh(lake: Lakehouse, at: dt.datetime) -> DataFrame:
    """Take all pipeline tables back together to what they held at ``at``, before a refresh that loaded bad data.
    Returns each table's rows before (``undone_rows``) and after. The landed data isn't needed."""
    tables = [(ns, table) for layer in LAYER_TABLES.values() for ns, table, _ in layer]
    undone = {r.table_name: r.row_count for r in table_row_counts(lake.spark, lake).collect()}
    lake.restore(tables, at)
    rows = [(r.table_name, undone[r.table_name], r.row_count) for r in table_row_counts(lake.spark, lake).collect()]
    return lake.spark.createDataFrame(rows, "table_name string, undone_rows bigint, restored_rows bigint")


def _episode_versions(episodes: DataFrame) -> DataFrame:
    cur = latest_per_key(
        episodes.select("id", "landed_at", "url", "name", "season", "number", "airdate", "runtime", "type",
                        F.col("rating.average").alias("rating_average"), "source_file"),
        "id", ["landed_at"])
    return cur.select(
        key_from_path("source_file", "episodes").alias("show_id"), F.col("id").alias("episode_id"), "url",
        F.col("name").alias("episode_name"), "season", F.col("number").alias("episode_number"), "airdate",
        "runtime", F.coalesce("type", F.lit("Unknown")).alias("episode_type"), "rating_average",
        F.col("landed_at").alias("version_at"))


def _read_watermark(lake: Lakehouse, job: str):
    if not lake.exists(*WATERMARK_TABLE):
        return None
    rows = lake.table(*WATERMARK_TABLE).where(F.col("job") == job).agg(F.max("watermark")).first()
    return rows[0]


def _newer_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    old = current.select(F.col("episode_id").alias("_id"), F.col("version_at").alias("_old"))
    j = updates.join(old, updates["episode_id"] == old["_id"], "left")
    return j.where(F.col("_old").isNull() | (F.col("version_at") > F.col("_old"))).drop("_id", "_old")


def incremental_silver_episodes(
    spark: SparkSession, episodes: DataFrame, lake: Lakehouse, job: str = "silver_episodes",
    until: dt.datetime | None = None,
) -> DataFrame:
    """Merge episode rows landed after the stored watermark (and before ``until``, if given)
    into the incremental silver episodes table by episode id, newest landing winning, then
    store the new watermark. Only the id buckets holding new versions are rewritten; a run
    with nothing new leaves table and watermark unchanged."""
    mark = _read_watermark(lake, job)
    batch = episodes
    if mark is not None:
        batch = batch.where(F.col("landed_at") > F.lit(mark))
    if until is not None:
        batch = batch.where(F.col("landed_at") < F.lit(until))
    new_mark = batch.agg(F.max("landed_at")).first()[0]
    if new_mark is None:
        return lake.table("silver", "episodes_incremental")
    upsert(lake, "silver", "episodes_incremental", _episode_versions(batch), ["episode_id"], prefer=_newer_versions)
    mark_row = spark.createDataFrame([(job, new_mark)], "job string, watermark timestamp")
    lake.write(mark_row, *WATERMARK_TABLE, mode="append")
    return lake.table("silver", "episodes_incremental")


REFRESH_SPLIT = dt.datetime(2025, 12, 2, tzinfo=dt.timezone.utc)


def build_refresh_since_watermark(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Run the incremental build three times: rows before the split, then everything after the
    stored watermark, then again with nothing new; return the table (equal to a full build)."""
    lake = lake or Lakehouse(spark, prefix=f"inc_{uuid.uuid4().hex[:8]}_")
    episodes = read_raw(spark, data_dir, EPISODES)
    incremental_silver_episodes(spark, episodes, lake, until=REFRESH_SPLIT)
    incremental_silver_episodes(spark, episodes, lake)
    incremental_silver_episodes(spark, episodes, lake)
    return lake.table("silver", "episodes_incremental").select(*SILVER_EPISODES_COLUMNS)


def build_cluster_fact_by_show(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    from lakeshow.plans.fact import build_fact_show_data

    lake = lake or Lakehouse(spark)
    build_fact_show_data(spark, data_dir, lake)
    return cluster_fact(lake)


def build_fact_rows_per_year(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    from lakeshow.plans.fact import build_fact_show_data

    lake = lake or Lakehouse(spark)
    return fact_rows_per_year(build_fact_show_data(spark, data_dir, lake))


def build_zorder_episodes_per_season(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    table = gold.build_gold_table(spark, data_dir, "episodes_per_season", lake)
    files = target_files(table)
    lake.rewrite("gold", "episodes_per_season", lambda df: zorder(df, ["show_id", "season"], files))
    return lake.table("gold", "episodes_per_season").select("show_id", "season", "episode_count", "season_rank")


def build_optimize_gold_tables(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    frames = gold.gold_frames(spark, data_dir)
    for table, df in frames.items():
        gold.write_gold(lake, table, df)
    return optimize_gold(lake, spark)


def build_refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_all_layers(spark, data_dir)


# Expected-result SQL (DuckDB) for the per-year fact counts and the refresh row counts.
def _rows_per_year_sql() -> str:
    from lakeshow.plans.fact import FACT_SHOW_DATA_ROWS_SQL

    return f"""
SELECT airdate_year, count(*) AS fact_rows, count(DISTINCT show_id) AS shows,
       count(*) FILTER (WHERE cast_name IS NULL AND character_name IS NULL) AS episodes_without_cast
FROM ({FACT_SHOW_DATA_ROWS_SQL}) GROUP BY airdate_year
"""


def _refresh_counts_sql() -> str:
    from lakeshow.plans.fact import FACT_SHOW_DATA_ROWS_SQL
    from lakeshow.plans.gold import (AVG_RUNTIME_PER_SHOW_SQL, EPISODES_PER_SEASON_SQL, MOST_COMMON_GENRES_SQL,
                                     TOP_CAST_MEMBERS_SQL)
    from lakeshow.plans.silver import SILVER_CAST_SQL, SILVER_EPISODES_SQL, SILVER_SHOWS_SQL

    parts = [("bronze_shows", "SELECT * FROM tv_shows"), ("bronze_episodes", "SELECT * FROM tv_episodes"),
             ("bronze_cast", "SELECT * FROM tv_cast"), ("silver_shows", SILVER_SHOWS_SQL),
             ("silver_episodes", SILVER_EPISODES_SQL), ("silver_cast", SILVER_CAST_SQL),
             ("fact_show_data", FACT_SHOW_DATA_ROWS_SQL), ("episodes_per_season", EPISODES_PER_SEASON_SQL),
             ("avg_runtime_per_show", AVG_RUNTIME_PER_SHOW_SQL), ("top_cast_members", TOP_CAST_MEMBERS_SQL),
             ("most_common_genres", MOST_COMMON_GENRES_SQL)]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in parts)


FACT_ROWS_PER_YEAR_SQL = _rows_per_year_sql()
REFRESH_ALL_LAYERS_SQL = _refresh_counts_sql()
