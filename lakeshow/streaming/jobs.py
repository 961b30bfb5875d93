"""Streaming jobs. Each reads a landing directory of Parquet files as a stream (new files are
new input), keeps its progress in a checkpoint directory, and can be stopped and restarted:
restarted queries continue from the checkpoint without losing or repeating input.

``run`` drives a query with an available-now trigger (process what has landed, then stop),
which is how a scheduled incremental job runs; a long-running deployment would pass a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeshow.functions.columns import epoch_hour, key_from_path, lenient_date
from lakeshow.operators.storage import Lakehouse
from lakeshow.plans.refetch import PARSED_EPISODE_COLUMNS
from lakeshow.sources import api
from lakeshow.operators.upsert import BUCKET, upsert


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``source_dir`` (oldest files first);
    ``files_per_batch`` limits how many one micro-batch takes."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- bronze ingest -------------------------------------------------------------------------
def ingest_bronze_episodes(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append landed episode rows, with the show id of their landing file, to a Parquet sink.
    The file sink commits each micro-batch in its own log, so rows land exactly once."""
    out = stream.withColumn("show_id", key_from_path("source_file", "episodes"))
    return (out.writeStream.format("parquet").option("path", sink_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())


# -- keyed running aggregates ----------------------------------------------------------------
def _to_keyed_table(lake: Lakehouse, layer: str, table: str, keys: list[str]):
    def write(batch: DataFrame, _batch_id: int) -> None:
        upsert(lake, layer, table, batch, keys)
    return write


def episode_counts_query(stream: DataFrame, lake: Lakehouse, checkpoint_dir: str, table: str = "stream_episode_ids") -> StreamingQuery:
    """Running per (show, episode id) row counts and latest landing, kept in streaming state
    and upserted into a keyed table after every micro-batch (update mode)."""
    keyed = stream.select(key_from_path("source_file", "episodes").alias("show_id"), "id", "landed_at")
    agg = keyed.groupBy("show_id", "id").agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("last_landed_at"))
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_to_keyed_table(lake, "silver", table, ["show_id", "id"]))
            .trigger(availableNow=True).start())


def episode_counts(per_episode: DataFrame) -> DataFrame:
    """Per show: distinct episodes, rows and latest landing, from the keyed table."""
    return per_episode.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("rows").cast("bigint").alias("rows"),
        F.max("last_landed_at").alias("last_landed_at"))


def landing_hourly_query(stream: DataFrame, lake: Lakehouse, checkpoint_dir: str, table: str = "stream_hourly_ids") -> StreamingQuery:
    """Running per (landing hour, episode id) counts in streaming state, upserted per batch."""
    keyed = stream.select(epoch_hour("landed_at").alias("window_start"), "id")
    agg = keyed.groupBy("window_start", "id").agg(F.count(F.lit(1)).alias("rows"))
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_to_keyed_table(lake, "silver", table, ["window_start", "id"]))
            .trigger(availableNow=True).start())


def landing_hourly(per_hour_id: DataFrame) -> DataFrame:
    """Per one-hour landing window: rows and distinct episode ids."""
    return per_hour_id.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("episodes")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "rows", "episodes")


# -- latest show state ----------------------------------------------------------------------
LATEST_SHOW_COLUMNS = ["id", "name", "status", "updated", "landed_at"]


def _newer_only(current: DataFrame, updates: DataFrame) -> DataFrame:
    cur = current.select(F.col("id").alias("_id"), F.struct("updated", "landed_at").alias("_cur"))
    j = updates.join(cur, updates["id"] == cur["_id"], "left")
    return j.where(F.col("_cur").isNull() | (F.struct("updated", "landed_at") > F.col("_cur"))).drop("_id", "_cur")


def latest_show_state_query(stream: DataFrame, lake: Lakehouse, checkpoint_dir: str, table: str = "stream_latest_shows") -> StreamingQuery:
    """Upsert each micro-batch's newest version per show into the state table; a stored row is
    only replaced by a strictly newer (updated, landed_at) version, whatever the arrival order."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        newest = batch.groupBy("id").agg(F.max_by(F.struct(*LATEST_SHOW_COLUMNS[1:]), F.struct("updated", "landed_at")).alias("v"))
        rows = newest.select("id", *[F.col("v").getField(c).alias(c) for c in LATEST_SHOW_COLUMNS[1:]])
        upsert(lake, "silver", table, rows, ["id"], prefer=_newer_only)
    return (stream.select(*LATEST_SHOW_COLUMNS).writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write).trigger(availableNow=True).start())


# -- re-fetch parsing -------------------------------------------------------------------------
def refetch_parsing_query(stream: DataFrame, lake: Lakehouse, checkpoint_dir: str,
                          winners: str = "stream_refetch_winners", quarantine: str = "stream_refetch_quarantine") -> StreamingQuery:
    """Per micro-batch: unusable responses go to a quarantine table; each url's newest usable
    response replaces the url's stored winner when newer. Parsed rows are derived from the
    winners, so a later usable body replaces the elements of the earlier one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        episodes = batch.where(F.col("endpoint") == "episodes")
        bad = api.response_quarantine(episodes).withColumn("batch_id", F.lit(batch_id))
        upsert(lake, "bronze", quarantine, bad, ["fetch_id"])
        best = api.latest_usable(episodes, ["url"]).select("url", "fetch_id", "fetched_at", "body")

        def newer(current: DataFrame, updates: DataFrame) -> DataFrame:
            cur = current.select(F.col("url").alias("_u"), F.struct("fetched_at", "fetch_id").alias("_cur"))
            j = updates.join(cur, updates["url"] == cur["_u"], "left")
            return j.where(F.col("_cur").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_cur"))).drop("_u", "_cur")
        upsert(lake, "bronze", winners, best, ["url"], prefer=newer)
    return (stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
            .trigger(availableNow=True).start())


def parsed_winners(winners: DataFrame) -> DataFrame:
    keyed = winners.drop(BUCKET).withColumn("show_id", api.url_show_id())
    return api.parse_episode_elements(keyed).select(*PARSED_EPISODE_COLUMNS)


# -- watermark and late data --------------------------------------------------------------
def late_episode_counts_query(stream: DataFrame, lake: Lakehouse, checkpoint_dir: str, lateness: str = "30 days",
                              window: str = "7 days", table: str = "stream_air_weeks") -> StreamingQuery:
    """Running episode counts per landing day and air-date week, upserted after every micro-batch.

    The watermark is on the landing time: rows whose landing day ended more than ``lateness``
    before the latest landing seen are dropped as late, however old or new their air date is,
    and the state of such days is released. Every count is in the table as soon as its batch
    ends, so no week waits for later input."""
    dated = stream.select("landed_at", lenient_date("airdate").cast("timestamp").alias("air_ts"), "id").where(
        F.col("air_ts").isNotNull())
    aired = dated.select("landed_at", F.window("air_ts", window).alias("aired"), "id")
    agg = (aired.withWatermark("landed_at", lateness).groupBy(F.window("landed_at", "1 day").alias("landed"), "aired")
           .agg(F.count(F.lit(1)).alias("episodes"), F.hll_sketch_agg("id").alias("ids")))
    out = agg.select(F.col("landed.start").alias("landed_day"), F.col("aired.start").alias("window_start"),
                     F.col("aired.end").alias("window_end"), "episodes", "ids")
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_to_keyed_table(lake, "silver", table, ["landed_day", "window_start"]))
            .trigger(availableNow=True).start())


def late_episode_counts(per_landing_day: DataFrame) -> DataFrame:
    """Per air-date week: episode rows and about how many distinct episodes they are."""
    return per_landing_day.groupBy("window_start", "window_end").agg(
        F.sum("episodes").cast("bigint").alias("episodes"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"))
