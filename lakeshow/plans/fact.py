"""The denormalised fact table: every episode paired with its show's genres and cast credits.

Each input is made distinct on the columns it contributes before the joins, so the join output
is already distinct and no shuffle of the fanned-out rows is needed. Shows whose fan-out
(episodes x genres x credits) exceeds a task budget are salted: their episodes are spread over
several sub-keys and their genre and cast rows are copied to each, so one very large show is
produced by many tasks instead of one. Genres and credits travel as lists beside their episode and
are unfolded last, so only rows of episodes are shuffled into the files they are written to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import year_or_unknown
from lakeshow.operators.layout import ROWS_PER_FILE, cluster_within_partitions, partition_files
from lakeshow.operators.skew import DEFAULT_ROWS_PER_TASK, SALT, replicate_rows, salt_plan, salt_rows
from lakeshow.operators.storage import Lakehouse, remove_own_dir, replace_buckets, scratch_dir
from lakeshow.plans.silver import silver_cast, silver_episodes, silver_shows
from lakeshow.sources.landed import CAST, EPISODES, SHOWS, read_raw, run_timestamp

FACT_COLUMNS = [
    "show_id", "show_name", "language", "genre", "season", "episode_name", "airdate", "runtime",
    "cast_name", "character_name", "airdate_year", "_created_at",
]


LISTED = 1000  # rows of a show that one list holds


def _lists(df: DataFrame, name: str) -> DataFrame:
    """The distinct rows of each show as lists ``name`` of about ``LISTED`` at most."""
    rows = df.where("show_id is not null").dropDuplicates()
    others = [c for c in df.columns if c != "show_id"]
    long = rows.groupBy("show_id").agg(F.ceil(F.count(F.lit(1)) / LISTED).alias("_lists")).where("_lists > 1")
    part = F.pmod(F.xxhash64(*others), F.coalesce("_lists", F.lit(1)))
    return rows.join(long, "show_id", "left").groupBy("show_id", part.alias("_part")).agg(
        F.collect_list(F.struct(*others)).alias(name)).drop("_part")


def episodes_with_lists(
    episodes: DataFrame,
    shows: DataFrame,
    cast: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Distinct silver episodes, each with lists of its show's genres and credits."""
    eps = episodes.select(
        "show_id", "season", "episode_name", "airdate", "runtime",
        year_or_unknown("airdate").alias("airdate_year"),
    )
    genres = shows.select("show_id", "show_name", "language", "genre")
    credits = cast.select("show_id", F.col("person_name").alias("cast_name"), "character_name")

    # Per-show fan-out estimate from three keyed counts (partial aggregates, one row per show).
    n_eps = eps.groupBy("show_id").agg(F.count(F.lit(1)).alias("_e"))
    n_gen = genres.groupBy("show_id").agg(F.count(F.lit(1)).alias("_g"))
    n_cast = credits.groupBy("show_id").agg(F.count(F.lit(1)).alias("_c"))
    weights = (
        n_eps.join(n_gen, "show_id", "left").join(n_cast, "show_id", "left")
        .withColumn("_w", F.col("_e") * F.greatest(F.coalesce("_g", F.lit(1)), F.lit(1))
                    * F.greatest(F.coalesce("_c", F.lit(1)), F.lit(1)))
    )
    plan = salt_plan(weights, ["show_id"], "_w", rows_per_task=rows_per_task, split_limit="_e")

    eps_salted = (
        salt_rows(eps, plan, ["show_id"], eps.columns)
        .repartition("show_id", SALT)
        .dropDuplicates()
    )
    genres_rep = replicate_rows(_lists(genres, "_genres"), plan, ["show_id"])
    credits_rep = replicate_rows(_lists(credits, "_credits"), plan, ["show_id"])
    return (
        eps_salted.join(genres_rep, ["show_id", SALT], "left")
        .join(credits_rep, ["show_id", SALT], "left")
        .drop(SALT)
    )


def unfold_lists(listed: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The fact rows of :func:`episodes_with_lists`: one for each genre and credit of an episode."""
    rows = listed.withColumn("_genre", F.explode_outer("_genres")).withColumn("_credit", F.explode_outer("_credits"))
    return rows.select("*", "_genre.*", "_credit.*").withColumn("_created_at", run_timestamp(at)).select(*FACT_COLUMNS)


def fact_show_data(
    episodes: DataFrame,
    shows: DataFrame,
    cast: DataFrame,
    at: dt.datetime | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Fact rows from silver episodes, shows and cast (distinct on the eleven data columns)."""
    return unfold_lists(episodes_with_lists(episodes, shows, cast, rows_per_task), at)


def fact_from_raw(spark: SparkSession, data_dir: str, at=None, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    return fact_show_data(
        silver_episodes(read_raw(spark, data_dir, EPISODES)),
        silver_shows(read_raw(spark, data_dir, SHOWS)),
        silver_cast(read_raw(spark, data_dir, CAST)),
        at,
        rows_per_task,
    )


def files_per_partition(lake: Lakehouse, layer: str, table: str, partition_cols: list[str]) -> DataFrame:
    """Files that each partition of a table has now."""
    rows = lake.spark.table(lake.version(layer, table)).select(*partition_cols, F.col("_metadata.file_path").alias("file"))
    return rows.groupBy(*partition_cols).agg(F.count_distinct("file").alias("files_now"))


def cluster_fact(lake: Lakehouse) -> DataFrame:
    """Lay out every air year of the fact table so that each of its files covers a range of shows. A year gets as many
    files as its rows fill and never more than it had. A year of one file is sorted by show as it is and stays;
    each of the others shows its old files until its new ones are complete."""
    parts = ["airdate_year"]
    now = files_per_partition(lake, "silver", "fact_show_data", parts).where("files_now > 1")
    years = [r[0] for r in now.select(*parts).collect()]  # a few hundred at most
    if years:
        rows = lake.table("silver", "fact_show_data").where(F.col("airdate_year").isin(years))
        replace_buckets(lake, cluster_within_partitions(rows, parts, ["show_id", "season"], partition_files(rows, parts, now)), "silver", "fact_show_data", years)
    return lake.table("silver", "fact_show_data").select(*FACT_COLUMNS)


def write_fact(lake: Lakehouse, episodes: DataFrame, shows: DataFrame, cast: DataFrame, at: dt.datetime | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the fact table partitioned by air year, each file of a year over a range of shows.

    Episodes are dealt to the files before their genres and credits are unfolded, so the many fact rows are
    neither shuffled nor written twice. A show that fills several files is spread over them."""
    scratch, year = scratch_dir(lake.spark, "fact-episodes"), ["airdate_year"]
    of = lambda lists: F.greatest(F.coalesce(F.size(lists), F.lit(0)), F.lit(1)).cast("bigint")
    episodes_with_lists(episodes, shows, cast).withColumn("_rows", of("_genres") * of("_credits")).write.parquet(scratch)
    listed = lake.spark.read.parquet(scratch)
    files = partition_files(listed, year, rows_per_file=rows_per_file, size="_rows")
    dealt = cluster_within_partitions(listed, year, ["show_id"], files, size="_rows")
    laid_out = unfold_lists(dealt, at).sortWithinPartitions("airdate_year", "show_id", "season")
    lake.write(laid_out, "silver", "fact_show_data", partition_by=["airdate_year"])
    remove_own_dir(lake.spark, scratch)
    return lake.table("silver", "fact_show_data").select(*FACT_COLUMNS)


def build_fact_show_data(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, at=None) -> DataFrame:
    raw = (read_raw(spark, data_dir, table) for table in (EPISODES, SHOWS, CAST))
    return write_fact(lake or Lakehouse(spark), *(silver(df) for silver, df in zip((silver_episodes, silver_shows, silver_cast), raw)), at)


# Expected-result SQL (DuckDB) for the fact rows, without the run timestamp.
def _fact_sql() -> str:
    from lakeshow.plans.silver import SILVER_CAST_SQL, SILVER_EPISODES_SQL, SILVER_SHOWS_SQL

    return rf"""
WITH silver_episodes AS ({SILVER_EPISODES_SQL}), silver_shows AS ({SILVER_SHOWS_SQL}), silver_cast AS ({SILVER_CAST_SQL}),
e AS (SELECT *, regexp_extract(trim(airdate, ' '), '^(\d{{4}})(?:-(\d{{1,2}})(?:-(\d{{1,2}}))?)?$', ['y', 'm', 'd']) AS p
      FROM silver_episodes)
SELECT DISTINCT e.show_id, s.show_name, s.language, s.genre, e.season, e.episode_name, e.airdate, e.runtime,
       c.person_name AS cast_name, c.character_name,
       CAST(coalesce(year(try_strptime(
         CASE WHEN p.y <> '' THEN p.y || '-' || lpad(coalesce(nullif(p.m, ''), '1'), 2, '0') || '-'
              || lpad(coalesce(nullif(p.d, ''), '1'), 2, '0') END, '%Y-%m-%d')), 9999) AS INTEGER) AS airdate_year
FROM e LEFT JOIN silver_shows s ON s.show_id = e.show_id LEFT JOIN silver_cast c ON c.show_id = e.show_id
"""


FACT_SHOW_DATA_ROWS_SQL = _fact_sql()
