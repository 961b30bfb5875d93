"""Show versions over time: the current version per show, a validity-interval history and the
shows whose update feed is ahead of what was landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshow.operators.storage import Lakehouse, replace_buckets
from lakeshow.operators.upsert import BUCKET, DEFAULT_BUCKETS, bucket_of
from lakeshow.sources.landed import SHOWS, UPDATES, read_raw

HISTORY_COLUMNS = ["show_id", "valid_from", "valid_to", "is_current", "status", "name"]


def current_show_versions(shows: DataFrame) -> DataFrame:
    """One row per show id: its current version's fields, how many versions were landed and
    when it was first landed. A single keyed aggregate, no window."""
    version = F.struct("updated", "landed_at")
    fields = F.struct("name", "status", "premiered", "ended", F.col("rating.average").alias("rating_average"),
                      "updated", "landed_at")
    agg = shows.groupBy("id").agg(
        F.max_by(fields, version).alias("_cur"),
        F.count_distinct("updated", "landed_at").alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
    )
    return agg.select(
        "id", *[F.col("_cur").getField(c).alias(c) for c in
                ["name", "status", "premiered", "ended", "rating_average", "updated", "landed_at"]],
        "versions", "first_landed_at",
    )


def show_versions(shows: DataFrame) -> DataFrame:
    """Distinct (show, updated) versions, valued from the latest landing of each."""
    agg = shows.groupBy(F.col("id").alias("show_id"), "updated").agg(
        F.max_by(F.struct("status", "name"), "landed_at").alias("_v")
    )
    return agg.select("show_id", F.timestamp_seconds("updated").alias("valid_from"), "_v.status", "_v.name")


def close_intervals(versions: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid until the show's next version starts.
    The window runs per show over its versions only (a handful of rows each)."""
    w = Window.partitionBy("show_id").orderBy("valid_from")
    return versions.select(
        "show_id", "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("valid_from").over(w).isNull().alias("is_current"),
        "status", "name",
    )


def merge_history(history: DataFrame | None, shows: DataFrame) -> DataFrame:
    """Merge show rows landed after the history's last load into it: a version landed again
    takes the newer landing's values, new versions are inserted, and the open intervals they
    follow are closed. Merging the same rows twice changes nothing."""
    incoming = show_versions(shows)
    if history is None:
        return close_intervals(incoming)
    known = history.select("show_id", "valid_from", "status", "name")
    kept = known.join(incoming.select("show_id", "valid_from"), ["show_id", "valid_from"], "left_anti")
    return close_intervals(kept.unionByName(incoming))


def show_status_history(shows: DataFrame) -> DataFrame:
    return merge_history(None, shows).select(*HISTORY_COLUMNS)


def build_show_status_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None,
    split_at: dt.datetime = dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Build the history table from rows landed before ``split_at``, merge the later rows into
    it, then merge them again (which changes nothing), and return the table.

    The table is partitioned by a hash bucket of the show; a merge rewrites only the buckets
    holding shows with newly landed versions."""
    lake = lake or Lakehouse(spark)
    shows = read_raw(spark, data_dir, SHOWS).select("id", "updated", "landed_at", "status", "name")
    cut = F.lit(split_at)
    first = merge_history(None, shows.where(F.col("landed_at") < cut)).select(*HISTORY_COLUMNS)
    lake.write(first.withColumn(BUCKET, bucket_of(["show_id"], DEFAULT_BUCKETS)), "silver", "show_status_history",
               partition_by=[BUCKET])
    later = shows.where(F.col("landed_at") >= cut)
    touched = [r[0] for r in later.select(bucket_of(["id"], DEFAULT_BUCKETS)).distinct().collect()]
    for _ in range(2):
        current = lake.table("silver", "show_status_history").where(F.col(BUCKET).isin(touched)).drop(BUCKET)
        merged = merge_history(current, later).select(*HISTORY_COLUMNS).withColumn(
            BUCKET, bucket_of(["show_id"], DEFAULT_BUCKETS))
        replace_buckets(lake, merged, "silver", "show_status_history", touched)
    return lake.table("silver", "show_status_history").select(*HISTORY_COLUMNS)


def shows_to_refetch(updates: DataFrame, shows: DataFrame) -> DataFrame:
    """Shows whose feed time is newer than their newest landed version, or never landed."""
    feed = updates.groupBy("show_id").agg(F.max("updated").alias("feed_updated"))
    landed = shows.groupBy(F.col("id").alias("show_id")).agg(F.max("updated").alias("landed_updated"))
    joined = feed.join(landed, "show_id", "left")
    reason = F.when(F.col("landed_updated").isNull(), "new").when(
        F.col("feed_updated") > F.col("landed_updated"), "changed")
    return joined.select("show_id", "feed_updated", "landed_updated", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def build_current_show_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_show_versions(read_raw(spark, data_dir, SHOWS))


def build_shows_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return shows_to_refetch(read_raw(spark, data_dir, UPDATES), read_raw(spark, data_dir, SHOWS))


CURRENT_SHOW_VERSIONS_SQL = """
WITH agg AS (
  SELECT id, arg_max({'name': name, 'status': status, 'premiered': premiered, 'ended': ended,
                      'rating_average': rating.average, 'updated': updated, 'landed_at': landed_at},
                     (updated, landed_at)) AS c,
         count(DISTINCT (updated, landed_at)) AS versions, min(landed_at) AS first_landed_at
  FROM tv_shows GROUP BY id)
SELECT id, c.name, c.status, c.premiered, c.ended, c.rating_average, c.updated, c.landed_at,
       versions, first_landed_at FROM agg
"""

SHOW_STATUS_HISTORY_SQL = """
WITH v AS (
  SELECT id AS show_id, updated, arg_max({'status': status, 'name': name}, landed_at) AS x
  FROM tv_shows GROUP BY id, updated)
SELECT show_id, to_timestamp(updated) AS valid_from,
       lead(to_timestamp(updated)) OVER (PARTITION BY show_id ORDER BY updated) AS valid_to,
       lead(updated) OVER (PARTITION BY show_id ORDER BY updated) IS NULL AS is_current,
       x.status, x.name FROM v
"""

SHOWS_TO_REFETCH_SQL = """
WITH f AS (SELECT show_id, max(updated) AS feed_updated FROM show_updates GROUP BY show_id),
     l AS (SELECT id AS show_id, max(updated) AS landed_updated FROM tv_shows GROUP BY id)
SELECT f.show_id, feed_updated, landed_updated,
       CASE WHEN landed_updated IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM f LEFT JOIN l ON f.show_id = l.show_id
WHERE landed_updated IS NULL OR feed_updated > landed_updated
"""
