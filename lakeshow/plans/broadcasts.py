"""Programme guide of the networks: when each episode is on air, and what else runs at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import key_from_path
from lakeshow.operators.sequence import with_running_sums
from lakeshow.plans.silver import CURRENT_SHOWS_SQL, current_episodes, current_shows
from lakeshow.sources.landed import EPISODES, SHOWS, read_raw

LONGEST = 1440  # minutes; longer runtimes are errors
_AIRSTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def network_broadcasts(shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Start and end of every episode that a network showed at a known time for a plausible runtime."""
    networks = current_shows(shows, ["network.id AS network_id"]).where("network_id is not null").select(F.col("id").alias("show_id"), "network_id")
    starts = F.when(F.col("airstamp").rlike(_AIRSTAMP), F.try_to_timestamp("airstamp", F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    current = current_episodes(episodes, ["airstamp", "runtime", "source_file"]).select(
        F.col("id").alias("episode_id"), key_from_path("source_file", "episodes").alias("show_id"), starts.alias("starts_at"), "runtime")
    aired = current.where(F.col("starts_at").isNotNull() & F.col("runtime").between(1, LONGEST))
    return aired.join(networks, "show_id").select(
        "network_id", "episode_id", "show_id", "starts_at", F.timestamp_seconds(F.unix_seconds("starts_at") + 60 * F.col("runtime")).alias("ends_at"))


def with_overlaps(broadcasts: DataFrame, ranges: int | None = None) -> DataFrame:
    """``broadcasts`` with the number of others of the same network on air at some time of each.

    Those that start before one ends, less those that have ended when it starts, are on air with it. Both
    numbers are running counts over all starts and ends in order of time, so no two broadcasts are paired."""
    carried = F.struct("show_id", "starts_at", "ends_at").alias("about")
    events = broadcasts.select("network_id", "episode_id", carried, F.inline(F.array(
        F.struct(F.col("ends_at").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
        F.struct(F.col("starts_at").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")))))
    # At the same instant ends come first, as one that ends just as another starts doesn't overlap it.
    counted = with_running_sums(events, ["network_id"], ["at", "started", "episode_id"], ["started", "ended"], ranges=ranges)
    overlaps = F.sum(F.when(F.col("started") == 0, F.col("sum_started")).otherwise(-F.col("sum_ended"))) - 1
    return counted.groupBy("network_id", "episode_id", "about").agg(overlaps.alias("overlaps")).select("network_id", "episode_id", "about.*", "overlaps")


def build_network_broadcast_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_overlaps(network_broadcasts(read_raw(spark, data_dir, SHOWS), read_raw(spark, data_dir, EPISODES)))


NETWORK_BROADCAST_GUIDE_SQL = rf"""
WITH shows AS ({CURRENT_SHOWS_SQL}),
cur AS (SELECT * FROM tv_episodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1),
keyed AS (SELECT id AS episode_id, runtime, TRY_CAST(NULLIF(regexp_extract(source_file, 'show_(\d+)_episodes', 1), '') AS BIGINT) AS show_id,
                 CASE WHEN regexp_full_match(airstamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d') THEN TRY_CAST(airstamp AS TIMESTAMPTZ) END AS starts_at
          FROM cur),
aired AS (SELECT s.network.id AS network_id, episode_id, show_id, starts_at, starts_at + to_minutes(k.runtime) AS ends_at
          FROM keyed k JOIN shows s ON s.id = k.show_id WHERE s.network.id IS NOT NULL AND starts_at IS NOT NULL AND k.runtime BETWEEN 1 AND 1440)
SELECT a.*, (SELECT count(*) FROM aired b WHERE b.network_id = a.network_id AND b.episode_id <> a.episode_id
             AND b.starts_at < a.ends_at AND b.ends_at > a.starts_at) AS overlaps
FROM aired a
"""
