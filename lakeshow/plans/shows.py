"""Show-level analytics over current show versions and silver shows: channels, countries,
languages and genres, ratings, schedules, lifetimes, premiere cohorts and a title index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import iso_date, year_prefix
from lakeshow.functions.text import fold_case_nfkc, word_tokens
from lakeshow.operators.ranking import rank_over_all
from lakeshow.plans.silver import current_shows, silver_shows
from lakeshow.sources.landed import NETWORKS, SHOWS, read_raw


def shows_per_network(silver: DataFrame) -> DataFrame:
    """Distinct shows per network and per web channel, dense-ranked within each kind."""
    nets = silver.where(F.col("network_id").isNotNull()).select(
        F.lit("network").alias("kind"), F.col("network_id").alias("channel_id"),
        F.col("network_name").alias("channel_name"), "show_id")
    webs = silver.where(F.col("webchannel_id").isNotNull()).select(
        F.lit("webChannel").alias("kind"), F.col("webchannel_id").alias("channel_id"),
        F.col("webchannel_name").alias("channel_name"), "show_id")
    counts = nets.unionByName(webs).groupBy("kind", "channel_id").agg(
        F.max("channel_name").alias("channel_name"), F.count_distinct("show_id").alias("shows"))
    return rank_over_all(counts, "shows", "channel_rank", dense=True, within=["kind"]).select(
        "kind", "channel_id", "channel_name", "shows", "channel_rank")


def shows_per_country(shows: DataFrame, networks: DataFrame) -> DataFrame:
    """Distinct current shows per country of their network (else web channel), with share."""
    cur = current_shows(shows, ["network.id AS network_id", "webChannel.id AS webchannel_id"])
    ref = networks.select("kind", "id", "country_name").dropDuplicates(["kind", "id"])
    net = ref.where(F.col("kind") == "network").select(F.col("id").alias("network_id"), F.col("country_name").alias("_nc"))
    web = ref.where(F.col("kind") == "webChannel").select(F.col("id").alias("webchannel_id"), F.col("country_name").alias("_wc"))
    j = cur.join(net, "network_id", "left").join(web, "webchannel_id", "left")
    country = F.when(F.col("network_id").isNotNull(), F.col("_nc")).otherwise(F.col("_wc"))
    per = j.groupBy(country.alias("country_name")).agg(F.count_distinct("id").alias("shows"))
    total = cur.agg(F.count(F.lit(1))).scalar()
    return per.select("country_name", "shows", (F.col("shows") / total).alias("share"))


def shows_by_language_genre(silver: DataFrame) -> DataFrame:
    """Distinct shows per (language, genre), with their share of the language's shows."""
    pair = silver.groupBy("language", "genre").agg(F.count_distinct("show_id").alias("shows"))
    lang = silver.groupBy("language").agg(F.count_distinct("show_id").alias("_lang"))
    return pair.join(lang, "language").select(
        "language", "genre", "shows", (F.col("shows") / F.col("_lang")).alias("language_share"))


def rating_by_genre(silver: DataFrame) -> DataFrame:
    """Shows, rated shows, mean and best rating per genre (each show counted once)."""
    per_show = silver.select("genre", "show_id", "rating_average").dropDuplicates(["genre", "show_id"])
    return per_show.groupBy("genre").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count("rating_average").alias("rated_shows"),
        F.avg("rating_average").alias("avg_rating"),
        F.max("rating_average").alias("max_rating"),
    )


def genre_pairs(silver: DataFrame) -> DataFrame:
    """How many shows hold each pair of genres, with lift over independence.

    A show's genres are few (bounded by the genre vocabulary), so pairs are built per show
    from its genre array; the per-genre counts and the show total join back as small tables."""
    g = silver.where(F.col("genre").isNotNull()).select("show_id", "genre").distinct()
    per_show = g.groupBy("show_id").agg(F.array_sort(F.collect_set("genre")).alias("gs"))
    idx = F.sequence(F.lit(0), F.size("gs") - 1)
    pairs = per_show.select(F.explode(F.flatten(F.transform(
        idx, lambda i: F.transform(F.slice("gs", i + 2, F.size("gs")), lambda b: F.struct(
            F.element_at("gs", i + 1).alias("genre_a"), b.alias("genre_b"))))
    )).alias("p")).select("p.genre_a", "p.genre_b")
    counts = pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("shows"))
    per_genre = g.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    total = g.agg(F.count_distinct("show_id")).scalar()
    a = per_genre.select(F.col("genre").alias("genre_a"), F.col("n").alias("_na"))
    b = per_genre.select(F.col("genre").alias("genre_b"), F.col("n").alias("_nb"))
    return counts.join(a, "genre_a").join(b, "genre_b").select(
        "genre_a", "genre_b", "shows",
        (F.col("shows") * total / (F.col("_na") * F.col("_nb"))).cast("double").alias("lift"))


def schedule_day_load(shows: DataFrame) -> DataFrame:
    """Running shows and their networks per scheduled weekday and time slot."""
    cur = current_shows(shows, ["status", "schedule", "network.id AS network_id"]).where(
        F.col("status") == "Running")
    slot = F.when(F.col("schedule.time") != "", F.col("schedule.time"))
    days = cur.select("id", "network_id", slot.alias("slot"),
                      F.explode(F.array_distinct("schedule.days")).alias("day"))
    return days.groupBy("day", "slot").agg(
        F.count_distinct("id").alias("shows"), F.count_distinct("network_id").alias("networks"))


def ended_show_lifetimes(shows: DataFrame) -> DataFrame:
    """Run length of each ended show with full premiere and end dates."""
    cur = current_shows(shows, ["status", "premiered", "ended"]).where(F.col("status") == "Ended")
    d = cur.select(F.col("id").alias("show_id"), iso_date("premiered").alias("premiered"),
                   iso_date("ended").alias("ended")).where(F.col("premiered").isNotNull() & F.col("ended").isNotNull())
    return d.select("show_id", "premiered", "ended",
                    F.date_diff("ended", "premiered").cast("int").alias("lifetime_days"),
                    (F.floor(F.year("premiered") / 10) * 10).cast("int").alias("premiere_decade"))


def premiere_year_cohorts(shows: DataFrame) -> DataFrame:
    """Shows, rated shows and mean rating per premiere year and current status."""
    cur = current_shows(shows, ["status", "premiered", "rating.average AS rating_average"])
    return cur.groupBy(year_prefix("premiered").alias("premiere_year"), "status").agg(
        F.count_distinct("id").alias("shows"),
        F.count("rating_average").alias("rated"),
        F.avg("rating_average").alias("mean_rating"),
    )


def title_search_index(shows: DataFrame) -> DataFrame:
    """Inverted index: each title token (after Unicode and case folding) to its show ids."""
    cur = current_shows(shows, ["name"]).where(F.col("name").isNotNull())
    toks = cur.select("id", F.explode(F.array_distinct(word_tokens(fold_case_nfkc(F.col("name"))))).alias("token"))
    agg = toks.groupBy("token").agg(F.array_sort(F.collect_set("id")).alias("show_ids"))
    return agg.select("token", "show_ids", F.size("show_ids").cast("bigint").alias("shows"))


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_shows(read_raw(spark, data_dir, SHOWS))


def build_shows_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return shows_per_network(_silver(spark, data_dir))


def build_shows_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return shows_per_country(read_raw(spark, data_dir, SHOWS), read_raw(spark, data_dir, NETWORKS))


def build_shows_by_language_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return shows_by_language_genre(_silver(spark, data_dir))


def build_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_by_genre(_silver(spark, data_dir))


def build_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_pairs(_silver(spark, data_dir))


def build_schedule_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_day_load(read_raw(spark, data_dir, SHOWS))


def build_ended_show_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ended_show_lifetimes(read_raw(spark, data_dir, SHOWS))


def build_premiere_year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return premiere_year_cohorts(read_raw(spark, data_dir, SHOWS))


def build_title_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_search_index(read_raw(spark, data_dir, SHOWS))


# Expected-result SQL (DuckDB) for the exact show analytics.
def _over_shows(body: str) -> str:
    from lakeshow.plans.silver import CURRENT_SHOWS_SQL, SILVER_SHOWS_SQL

    return f"WITH silver_shows AS ({SILVER_SHOWS_SQL}), cur AS ({CURRENT_SHOWS_SQL}) {body}"


SHOWS_PER_NETWORK_SQL = _over_shows("""
, c AS (
  SELECT kind, channel_id, max(channel_name) AS channel_name, count(DISTINCT show_id) AS shows FROM (
    SELECT 'network' AS kind, network_id AS channel_id, network_name AS channel_name, show_id
    FROM silver_shows WHERE network_id IS NOT NULL
    UNION ALL
    SELECT 'webChannel', webchannel_id, webchannel_name, show_id FROM silver_shows WHERE webchannel_id IS NOT NULL)
  GROUP BY kind, channel_id)
SELECT kind, channel_id, channel_name, shows,
       CAST(dense_rank() OVER (PARTITION BY kind ORDER BY shows DESC) AS INTEGER) AS channel_rank FROM c
""")

SHOWS_PER_COUNTRY_SQL = _over_shows("""
, r AS (SELECT DISTINCT ON (kind, id) kind, id, country_name FROM tv_networks),
  x AS (SELECT cur.id, CASE WHEN cur.network.id IS NOT NULL THEN n.country_name ELSE w.country_name END AS country_name
        FROM cur LEFT JOIN r n ON n.kind = 'network' AND n.id = cur.network.id
                 LEFT JOIN r w ON w.kind = 'webChannel' AND w.id = cur.webChannel.id)
SELECT country_name, count(DISTINCT id) AS shows, count(DISTINCT id) / (SELECT count(*) FROM cur) AS share
FROM x GROUP BY country_name
""")

SHOWS_BY_LANGUAGE_GENRE_SQL = _over_shows("""
SELECT language, genre, count(DISTINCT show_id) AS shows,
       count(DISTINCT show_id) / any_value(l.n) AS language_share
FROM silver_shows JOIN (SELECT language AS lang, count(DISTINCT show_id) AS n FROM silver_shows GROUP BY 1) l
  ON l.lang = silver_shows.language
GROUP BY language, genre
""")

RATING_BY_GENRE_SQL = _over_shows("""
SELECT genre, count(*) AS shows, count(rating_average) AS rated_shows, avg(rating_average) AS avg_rating,
       max(rating_average) AS max_rating
FROM (SELECT DISTINCT genre, show_id, rating_average FROM silver_shows) GROUP BY genre
""")

GENRE_PAIRS_SQL = _over_shows("""
, g AS (SELECT DISTINCT show_id, genre FROM silver_shows WHERE genre IS NOT NULL),
  n AS (SELECT genre, count(*) AS c FROM g GROUP BY genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS shows,
       count(*) * (SELECT count(DISTINCT show_id) FROM g) / (any_value(na.c) * any_value(nb.c)) AS lift
FROM g a JOIN g b ON a.show_id = b.show_id AND a.genre < b.genre
JOIN n na ON na.genre = a.genre JOIN n nb ON nb.genre = b.genre
GROUP BY a.genre, b.genre
""")

SCHEDULE_DAY_LOAD_SQL = _over_shows("""
SELECT day, slot, count(DISTINCT id) AS shows, count(DISTINCT network_id) AS networks FROM (
  SELECT DISTINCT id, unnest(schedule.days) AS day, nullif(schedule.time, '') AS slot, network.id AS network_id
  FROM cur WHERE status = 'Running')
GROUP BY day, slot
""")

ENDED_SHOW_LIFETIMES_SQL = _over_shows(r"""
, d AS (SELECT id AS show_id,
          CASE WHEN regexp_full_match(premiered, '\d{4}-\d{2}-\d{2}') THEN try_strptime(premiered, '%Y-%m-%d')::DATE END AS p,
          CASE WHEN regexp_full_match(ended, '\d{4}-\d{2}-\d{2}') THEN try_strptime(ended, '%Y-%m-%d')::DATE END AS e
        FROM cur WHERE status = 'Ended')
SELECT show_id, p AS premiered, e AS ended, CAST(e - p AS INTEGER) AS lifetime_days,
       CAST(floor(year(p) / 10) * 10 AS INTEGER) AS premiere_decade
FROM d WHERE p IS NOT NULL AND e IS NOT NULL
""")

PREMIERE_YEAR_COHORTS_SQL = _over_shows(r"""
SELECT CASE WHEN regexp_matches(premiered, '^\d{4}') THEN CAST(substr(premiered, 1, 4) AS INTEGER) END AS premiere_year,
       status, count(DISTINCT id) AS shows, count(rating.average) AS rated, avg(rating.average) AS mean_rating
FROM cur GROUP BY 1, 2
""")
