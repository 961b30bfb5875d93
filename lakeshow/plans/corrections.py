"""Changes to the silver tables carried through to the tables built from them.

Re-fetched responses and shows that left the list both change some shows only. Their rows in the fact table
lie in some years, and only those years are written anew. The gold tables are aggregates over everything and
small; they are built again. Nothing is written where nothing changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import key_from_path
from lakeshow.operators.storage import Lakehouse, replace_buckets, scratch_dir
from lakeshow.plans import gold
from lakeshow.plans.bronze import BRONZE_EPISODE_ROWS_SQL
from lakeshow.plans.fact import FACT_SHOW_DATA_ROWS_SQL, fact_show_data
from lakeshow.plans.gold import EPISODES_PER_SEASON_SQL
from lakeshow.plans.refetch import refetched_cast_rows, refetched_episode_rows
from lakeshow.plans.refresh import refresh_all_layers
from lakeshow.plans.silver import SILVER_CAST_COLUMNS, SILVER_CAST_SQL, SILVER_EPISODES_COLUMNS, SILVER_EPISODES_SQL
from lakeshow.sources import api
from lakeshow.sources.landed import CAST, EPISODES, RESPONSES, SHOWS, read_raw

APPLIED = ("silver", "_applied_responses")  # when the responses now in the silver tables were fetched
LANDED_ENTITIES = (SHOWS, EPISODES, CAST)


def _save(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _of(df: DataFrame, shows: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose show, null included, is (``left_semi``) or isn't (``left_anti``) in ``shows``."""
    return df.join(shows.select(F.col("show_id").alias("_show")), F.col("show_id").eqNullSafe(F.col("_show")), how)


def replace_fact_rows(lake: Lakehouse, shows: DataFrame, rows: DataFrame | None = None) -> None:
    """Make ``rows`` the fact rows of ``shows`` (none by default), rewriting the years that hold or get any."""
    fact = lake.table("silver", "fact_show_data")
    years = _of(fact, shows, "left_semi").select("airdate_year")
    if rows is not None:
        rows = _save(rows, "fact-rows")
        years = years.union(rows.select("airdate_year"))
    touched = [r[0] for r in years.distinct().collect()]  # air years: a few hundred at most
    if touched:
        kept = _of(fact.where(F.col("airdate_year").isin(touched)), shows, "left_anti")
        kept = kept if rows is None else kept.unionByName(rows)
        laid_out = kept.hint("rebalance", "airdate_year").sortWithinPartitions("airdate_year", "show_id", "season")
        replace_buckets(lake, laid_out, "silver", "fact_show_data", touched)


def rebuild_gold(lake: Lakehouse) -> None:
    episodes, shows, cast = (lake.table("silver", t) for t in ("episodes", "shows", "cast"))
    for table, df in {"episodes_per_season": gold.episodes_per_season(episodes), "avg_runtime_per_show": gold.avg_runtime_per_show(episodes, shows),
                      "top_cast_members": gold.top_cast_members(cast), "most_common_genres": gold.most_common_genres(shows)}.items():
        gold.write_gold(lake, table, df)


# -- re-fetched responses ---------------------------------------------------------------------
def _applied(lake: Lakehouse, entity: str) -> DataFrame:
    """Ids and fetch times merged into the current silver table of ``entity``; none if it was rebuilt since."""
    log = lake.table(*APPLIED) if lake.exists(*APPLIED) else lake.spark.createDataFrame([], "entity string, id bigint, fetched_at timestamp, into string")
    return log.where((F.col("entity") == entity) & (F.col("into") == lake.version("silver", entity)[-16:])).select("id", F.col("fetched_at").alias("known_at"))


def apply_refetch(lake: Lakehouse, responses: DataFrame, at: dt.datetime | None = None) -> bool:
    """Merge re-fetched episodes and cast into the silver tables and carry the changes through to the fact and
    gold tables. Returns whether anything changed.

    An episode takes the re-fetched values if they are newer than its landed ones; a show with a usable cast
    response takes those credits. Responses no newer than those already applied change nothing, so a second
    run writes nothing. The log of applied responses is written last: a run that stopped is done again in full."""
    episodes, cast = lake.table("silver", "episodes"), lake.table("silver", "cast")
    known = {entity: _applied(lake, entity) for entity in ("episodes", "cast")}
    incoming = refetched_episode_rows(api.parse_episode_elements(api.refetched(responses, "episodes")))
    landed = lake.table("bronze", "episodes").select("id", F.col("landed_at").alias("known_at"))
    seen = landed.join(incoming.select(F.col("episode_id").alias("id")), "id", "left_semi").union(known["episodes"]).groupBy("id").agg(F.max("known_at").alias("known_at"))
    newer = incoming.join(seen, F.col("episode_id") == F.col("id"), "left").where("known_at is null or version_at > known_at")
    newer = _save(newer.select(*SILVER_EPISODES_COLUMNS, "version_at"), "refetched-episodes")

    usable = responses.where((F.col("endpoint") == "cast") & api.is_usable())
    times = usable.groupBy(api.url_show_id().alias("show_id")).agg(F.max("fetched_at").alias("fetched_at")).where("show_id is not null")
    recast = _save(times.join(known["cast"], F.col("show_id") == F.col("id"), "left").where("known_at is null or fetched_at > known_at").select("show_id", "fetched_at"), "recast")
    credits = refetched_cast_rows(responses)[1].join(recast, "show_id", "left_semi").select(*SILVER_CAST_COLUMNS)

    new_episodes, new_cast = (bool(df.limit(1).count()) for df in (newer, recast))
    if not (new_episodes or new_cast):
        return False
    ids = newer.select("episode_id")
    changed = _save(newer.select("show_id").union(episodes.join(ids, "episode_id", "left_semi").select("show_id")).union(recast.select("show_id")).distinct(), "changed-shows")
    if new_episodes:
        episodes = lake.write(episodes.join(ids, "episode_id", "left_anti").select(*SILVER_EPISODES_COLUMNS).unionByName(newer.drop("version_at")), "silver", "episodes")
    if new_cast:
        cast = lake.write(_of(cast, recast, "left_anti").select(*SILVER_CAST_COLUMNS).unionByName(credits), "silver", "cast")
    replace_fact_rows(lake, changed, fact_show_data(_of(episodes, changed, "left_semi"), _of(lake.table("silver", "shows"), changed, "left_semi"), _of(cast, changed, "left_semi"), at))
    rebuild_gold(lake)
    log = None
    for entity, times in (("episodes", newer.select(F.col("episode_id").alias("id"), F.col("version_at").alias("known_at"))), ("cast", recast.toDF("id", "known_at"))):
        rows = known[entity].union(times).groupBy("id").agg(F.max("known_at").alias("fetched_at"))
        rows = rows.select(F.lit(entity).alias("entity"), "id", "fetched_at", F.lit(lake.version("silver", entity)[-16:]).alias("into"))
        log = rows if log is None else log.unionByName(rows)
    lake.write(log, *APPLIED)
    return True


def gold_rows(lake: Lakehouse) -> DataFrame:
    """All rows of the gold tables in one shape (id, label, value, rank), and the fact table's rows per year."""
    of = lambda layer, table, *cols: lake.table(layer, table).select(
        F.lit(table).alias("table_name"), *[F.expr(c).cast(t).alias(n) for c, (n, t) in zip(cols, (("id", "bigint"), ("label", "string"), ("value", "double"), ("rank", "int")))])
    years = lake.table("silver", "fact_show_data").groupBy("airdate_year").count()
    parts = [of("gold", "episodes_per_season", "show_id", "season", "episode_count", "season_rank"), of("gold", "avg_runtime_per_show", "show_id", "show_name", "avg_runtime", "runtime_rank"),
             of("gold", "top_cast_members", "person_id", "person_name", "show_count", "cast_rank"), of("gold", "most_common_genres", "null", "genre", "show_count", "genre_rank"),
             years.select(F.lit("fact_show_data"), F.lit(None).cast("bigint"), F.col("airdate_year").cast("string"), F.col("count").cast("double"), F.lit(None).cast("int"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def build_apply_refetch_to_gold(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """A full refresh, then the re-fetched responses on top of it."""
    lake = lake or Lakehouse(spark)
    refresh_all_layers(spark, data_dir, lake)
    apply_refetch(lake, read_raw(spark, data_dir, RESPONSES))
    return gold_rows(lake)


# -- changes for those who follow the gold tables ----------------------------------------------
IDENTITY = ("table_name", "id", "label")


def gold_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of :func:`gold_rows` that only one of two states has or whose value or rank differs. Grouping both
    states by identity, in which NULLs are equal, takes one shuffle."""
    held = F.struct("value", "rank")
    both = old.select(*IDENTITY, held.alias("old"), F.lit(None).alias("new")).unionByName(new.select(*IDENTITY, F.lit(None).alias("old"), held.alias("new")))
    both = both.groupBy(*IDENTITY).agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select(*IDENTITY, change.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
                       F.col("old.rank").alias("old_rank"), F.col("new.rank").alias("new_rank"))


def follow_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the old state brought up to date from the changes alone."""
    news = changes.select(*IDENTITY, F.struct(F.lit(1).alias("turn"), "change", F.col("new_value").alias("value"), F.col("new_rank").alias("rank")).alias("last"))
    olds = rows.select(*IDENTITY, F.struct(F.lit(0).alias("turn"), F.lit("").alias("change"), "value", "rank").alias("last"))
    latest = olds.unionByName(news).groupBy(*IDENTITY).agg(F.max("last").alias("last")).where("last.change <> 'delete'")
    return latest.select(*IDENTITY, "last.value", "last.rank")


def build_publish_gold_changes(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Apply the re-fetched responses, write what they changed in the gold tables as ``gold.changes`` and keep the
    follower's copy ``gold.followed_rows`` up to date with it."""
    lake = lake or Lakehouse(spark)
    refresh_all_layers(spark, data_dir, lake)
    followed = lake.write(gold_rows(lake).where("table_name <> 'fact_show_data'"), "gold", "followed_rows")
    apply_refetch(lake, read_raw(spark, data_dir, RESPONSES))
    changes = lake.write(gold_changes(followed, gold_rows(lake).where("table_name <> 'fact_show_data'")), "gold", "changes")
    lake.write(follow_changes(followed, changes), "gold", "followed_rows")
    return changes


# -- shows that left the list -----------------------------------------------------------------
PURGED = (("bronze", "episodes", "bronze_episodes"), ("bronze", "cast", "bronze_cast"), ("silver", "episodes", "silver_episodes"),
          ("silver", "cast", "silver_cast"), ("silver", "fact_show_data", "fact_show_data"), ("gold", "episodes_per_season", "episodes_per_season"))


def removed_shows(lake: Lakehouse) -> DataFrame:
    """Shows with bronze episodes or cast that are no longer in the show list."""
    children = lake.table("bronze", "episodes").select("show_id").union(lake.table("bronze", "cast").select("show_id")).where("show_id is not null").distinct()
    return children.join(lake.table("bronze", "shows").select(F.col("id").alias("show_id")), "show_id", "left_anti")


def purge_removed_shows(lake: Lakehouse) -> DataFrame:
    """Delete all rows of removed shows from the six tables that hold their episodes and credits, and rank people
    anew. Returns ``table_name``, ``show_id`` and ``rows_removed``. Rows without a show stay; tables that hold no
    removed show aren't written."""
    shows = _save(removed_shows(lake), "removed-shows")
    counts = None
    for layer, table, label in PURGED:
        rows = _of(lake.table(layer, table), shows, "left_semi").groupBy("show_id").agg(F.count(F.lit(1)).alias("rows_removed"))
        rows = rows.select(F.lit(label).alias("table_name"), "show_id", "rows_removed")
        counts = rows if counts is None else counts.unionByName(rows)
    counts = _save(counts, "purged")
    holding = {r[0] for r in counts.select("table_name").distinct().collect()}
    for layer, table, label in PURGED:
        if label == "fact_show_data" and label in holding:
            replace_fact_rows(lake, shows)
        elif label in holding:
            lake.rewrite(layer, table, lambda df: _of(df, shows, "left_anti"))
    if "silver_cast" in holding:
        gold.write_gold(lake, "top_cast_members", gold.top_cast_members(lake.table("silver", "cast")))
    return counts


def purge_landing(lake: Lakehouse, source: str, target: str) -> None:
    """Copy the landed tables of folder ``source`` to the new folder ``target`` without the episodes and cast of shows
    that the landed show list lacks. Jobs that read ``target`` from then on never see them again."""
    spark = lake.spark
    listed = read_raw(spark, source, SHOWS).select(F.col("id").alias("show_id"))
    for table in LANDED_ENTITIES:
        rows = read_raw(spark, source, table)
        if table != SHOWS:
            keyed = rows.withColumn("show_id", key_from_path("source_file", "episodes" if table == EPISODES else "cast"))
            gone = keyed.select("show_id").where("show_id is not null").distinct().join(listed, "show_id", "left_anti")
            rows = _of(keyed, gone, "left_anti").drop("show_id")
        rows.write.parquet(f"{target}/{table}.parquet")


def build_purge_removed_shows(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, landing: str | None = None) -> DataFrame:
    """Build all tables, then purge them and a copy of the landed data, at ``landing`` or in scratch space."""
    lake = lake or Lakehouse(spark)
    refresh_all_layers(spark, data_dir, lake)
    purge_landing(lake, data_dir, landing or scratch_dir(spark, "purged-landing"))
    return purge_removed_shows(lake)


# Expected-result SQL (DuckDB): rows of shows that left the list, per table.
def _purged_sql() -> str:
    episodes = BRONZE_EPISODE_ROWS_SQL
    cast = r"SELECT TRY_CAST(NULLIF(regexp_extract(source_file, 'show_(\d+)_cast', 1), '') AS BIGINT) AS show_id FROM tv_cast"
    tables = {"bronze_episodes": episodes, "bronze_cast": cast, "silver_episodes": SILVER_EPISODES_SQL, "silver_cast": SILVER_CAST_SQL,
              "fact_show_data": FACT_SHOW_DATA_ROWS_SQL, "episodes_per_season": EPISODES_PER_SEASON_SQL}
    removed = f"SELECT show_id FROM ({episodes}) UNION SELECT show_id FROM ({cast}) EXCEPT SELECT id FROM tv_shows"
    return f"WITH removed AS ({removed})\n" + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, show_id, count(*) AS rows_removed FROM ({sql}) WHERE show_id IN (FROM removed) GROUP BY show_id" for name, sql in tables.items())


PURGE_REMOVED_SHOWS_SQL = _purged_sql()
