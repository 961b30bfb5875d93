"""Episode analytics over silver episodes: air years, watch time, season date ranges, gaps
and hiatuses, weekdays, best episodes, numbering gaps, plain-text summaries, runtime
quantiles and a stratified sample."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import iso_date, year_or_unknown
from lakeshow.functions.text import html_to_text
from lakeshow.operators.ranking import top_k_with_ties
from lakeshow.operators.sequence import with_previous
from lakeshow.operators.similarity import similar_pairs
from lakeshow.plans.silver import current_episodes, silver_episodes
from lakeshow.sources.landed import EPISODES, read_raw

WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def episodes_by_air_year(eps: DataFrame) -> DataFrame:
    """Episodes, distinct shows and summed minutes per air year (9999 for undated)."""
    return eps.groupBy(year_or_unknown("airdate").alias("year")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("show_id").alias("shows"),
        F.coalesce(F.sum("runtime"), F.lit(0)).cast("bigint").alias("runtime_minutes"),
    )


def binge_minutes_per_show(eps: DataFrame) -> DataFrame:
    """Per show: episodes, summed runtime, episodes of unknown length and distinct seasons."""
    return eps.where(F.col("show_id").isNotNull()).groupBy("show_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.coalesce(F.sum("runtime"), F.lit(0)).cast("bigint").alias("minutes"),
        F.count(F.when(F.col("runtime").isNull(), 1)).alias("unknown_runtime"),
        F.count_distinct("season").alias("seasons"),
    )


def season_date_ranges(eps: DataFrame) -> DataFrame:
    """First and last valid air date, episodes and undated episodes per show and season."""
    d = iso_date("airdate")
    return eps.where(F.col("show_id").isNotNull()).withColumn("_d", d).groupBy("show_id", "season").agg(
        F.min("_d").alias("first_airdate"),
        F.max("_d").alias("last_airdate"),
        F.count(F.lit(1)).alias("episodes"),
        F.count(F.when(F.col("_d").isNull(), 1)).alias("undated"),
    )


def dated_episodes(eps: DataFrame) -> DataFrame:
    return eps.where(F.col("show_id").isNotNull()).select(
        "show_id", "episode_id", iso_date("airdate").alias("airdate")).where(F.col("airdate").isNotNull())


def airing_gaps(eps: DataFrame, ranges: int | None = None) -> DataFrame:
    """Days since the show's previous dated episode (by air date, then episode id)."""
    prev = with_previous(dated_episodes(eps), ["show_id"], ["airdate", "episode_id"], ["airdate"], ranges=ranges)
    return prev.select("show_id", "episode_id", "airdate",
                       F.date_diff("airdate", "prev_airdate").cast("int").alias("gap_days"))


def show_hiatuses(eps: DataFrame, min_days: int = 365, ranges: int | None = None) -> DataFrame:
    """Breaks of at least ``min_days`` between consecutive dated episodes of a show."""
    prev = with_previous(dated_episodes(eps), ["show_id"], ["airdate", "episode_id"], ["airdate"],
                         position="_pos", ranges=ranges)
    gap = F.date_diff("airdate", "prev_airdate")
    return prev.where(gap >= min_days).select(
        "show_id", F.col("prev_airdate").alias("gap_start"), F.col("airdate").alias("gap_end"),
        gap.cast("int").alias("gap_days"), (F.col("_pos") - 1).cast("bigint").alias("episodes_before"))


def episodes_by_weekday(eps: DataFrame) -> DataFrame:
    """Episodes and shows per weekday of valid air dates (English day names)."""
    d = iso_date("airdate")
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return eps.withColumn("_d", d).where(F.col("_d").isNotNull()).groupBy(
        F.element_at(names, F.dayofweek("_d")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count_distinct("show_id").alias("shows"))


def top_episodes_per_show(eps: DataFrame, k: int = 3) -> DataFrame:
    """Each show's ``k`` best-rated episodes, ties included."""
    rated = eps.where(F.col("show_id").isNotNull() & F.col("rating_average").isNotNull()).select(
        "show_id", "episode_id", "episode_name", "rating_average")
    return top_k_with_ties(rated, ["show_id"], "rating_average", k, "rating_rank").select(
        "show_id", "episode_id", "episode_name", "rating_average", "rating_rank")


def episode_numbering_gaps(eps: DataFrame, ranges: int | None = None) -> DataFrame:
    """Episode numbers missing inside each numbered season: every number between consecutive
    present numbers (and below the first) is emitted, one gap range at a time."""
    numbered = eps.where(
        F.col("show_id").isNotNull() & (F.col("season") >= 1) & (F.col("episode_number") >= 1)
    ).select("show_id", "season", F.col("episode_number").alias("number")).distinct()
    prev = with_previous(numbered, ["show_id", "season"], ["number"], ["number"], ranges=ranges)
    lo = F.coalesce(F.col("prev_number"), F.lit(0)) + 1
    hi = F.col("number") - 1
    gaps = prev.where(hi >= lo)
    return gaps.select("show_id", "season", F.explode(F.sequence(lo, hi)).alias("missing_number"))


def summary_plain_text(episodes: DataFrame) -> DataFrame:
    """Plain text and word and character counts of each current episode's HTML summary."""
    cur = current_episodes(episodes, ["summary"]).where(F.col("summary").isNotNull())
    plain = html_to_text(F.col("summary"))
    out = cur.select(F.col("id").alias("episode_id"), plain.alias("plain_text"))
    return out.select(
        "episode_id", "plain_text",
        F.when(F.col("plain_text") == "", F.lit(0)).otherwise(F.size(F.split("plain_text", " "))).cast("int").alias("words"),
        F.length("plain_text").cast("int").alias("chars"),
    )


def summary_shingles(plain: DataFrame) -> DataFrame:
    """Distinct three-word shingles of each lower-cased plain-text summary (summaries under
    three words are skipped). One regular expression finds the overlapping word triples, so
    the text is scanned once per row."""
    low = F.lower("plain_text")
    grams = F.regexp_extract_all(low, F.lit(r"(?<=^| )(?=([^ ]+ [^ ]+ [^ ]+))"), 1)
    return plain.select("episode_id", F.array_distinct(grams).alias("shingles")).where(F.size("shingles") > 0)


def near_duplicate_summaries(episodes: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of different episodes whose summary shingle sets have Jaccard >= ``threshold``,
    found by an exact prefix-filtered similarity join (no all-pairs comparison)."""
    pairs = similar_pairs(summary_shingles(summary_plain_text(episodes)), threshold, "episode_id", "shingles")
    return pairs.select(F.col("a").alias("episode_a"), F.col("b").alias("episode_b"), "similarity")


def approx_runtime_quantiles(eps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of runtime per episode type.
    Quantile sketches merge map-side, so a large type is summarised without a sort."""
    return eps.where(F.col("runtime").isNotNull()).groupBy("episode_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("runtime", [0.5, 0.9], accuracy).alias("_q"),
    ).select("episode_type", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))


def sample_episodes_by_show(
    eps: DataFrame, fraction: float = 0.01, seed: int | None = None, ranges: int | None = None
) -> DataFrame:
    """Exactly max(1, ceil(n * fraction)) uniformly chosen episodes of every show.

    Each row gets a pseudo-random key from a hash of its id and a per-run seed (stable under
    task retry); a show keeps its k smallest keys, by their positions in the show."""
    seed = random.randrange(1 << 30) if seed is None else seed
    base = eps.where(F.col("show_id").isNotNull()).select(
        "show_id", "episode_id", "episode_name", "season", "airdate", "runtime", "rating_average")
    keyed = base.withColumn("_u", F.xxhash64("episode_id", F.lit(seed)))
    placed = with_previous(keyed, ["show_id"], ["_u", "episode_id"], ["_u"], position="_r", ranges=ranges)
    sizes = base.groupBy("show_id").agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * F.lit(fraction))).alias("_k"))
    return placed.join(sizes, "show_id").where(F.col("_r") <= F.col("_k")).select(*base.columns)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_episodes(read_raw(spark, data_dir, EPISODES))


def build_episodes_by_air_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes_by_air_year(_silver(spark, data_dir))


def build_binge_minutes_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return binge_minutes_per_show(_silver(spark, data_dir))


def build_season_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_date_ranges(_silver(spark, data_dir))


def build_airing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return airing_gaps(_silver(spark, data_dir))


def build_show_hiatuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_hiatuses(_silver(spark, data_dir))


def build_episodes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes_by_weekday(_silver(spark, data_dir))


def build_top_episodes_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_episodes_per_show(_silver(spark, data_dir))


def build_episode_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_numbering_gaps(_silver(spark, data_dir))


def build_near_duplicate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_summaries(read_raw(spark, data_dir, EPISODES))


def build_summary_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_plain_text(read_raw(spark, data_dir, EPISODES))


def build_approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_runtime_quantiles(_silver(spark, data_dir))


def build_sample_episodes_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_episodes_by_show(_silver(spark, data_dir))


# Expected-result SQL (DuckDB) for the exact episode analytics, over the silver episodes SQL.
def _over_silver(body: str) -> str:
    from lakeshow.plans.silver import SILVER_EPISODES_SQL

    dated = (r"dated AS (SELECT show_id, episode_id, TRY_STRPTIME(airdate, '%Y-%m-%d')::DATE AS airdate "
             r"FROM silver_episodes WHERE show_id IS NOT NULL AND regexp_full_match(airdate, '\d{4}-\d{2}-\d{2}'))")
    lenient = (r"lenient AS (SELECT *, regexp_extract(trim(airdate, ' '), '^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?$', "
               r"['y', 'm', 'd']) AS p FROM silver_episodes)")
    return f"WITH silver_episodes AS ({SILVER_EPISODES_SQL}), {dated}, {lenient} {body}"


EPISODES_BY_AIR_YEAR_SQL = _over_silver("""
SELECT CAST(coalesce(year(try_strptime(
         CASE WHEN p.y <> '' THEN p.y || '-' || lpad(coalesce(nullif(p.m, ''), '1'), 2, '0') || '-'
              || lpad(coalesce(nullif(p.d, ''), '1'), 2, '0') END, '%Y-%m-%d')), 9999) AS INTEGER) AS year,
       count(*) AS episodes, count(DISTINCT show_id) AS shows,
       CAST(coalesce(sum(runtime), 0) AS BIGINT) AS runtime_minutes
FROM lenient GROUP BY 1
""")

BINGE_MINUTES_PER_SHOW_SQL = _over_silver("""
SELECT show_id, count(*) AS episodes, CAST(coalesce(sum(runtime), 0) AS BIGINT) AS minutes,
       count(*) FILTER (WHERE runtime IS NULL) AS unknown_runtime, count(DISTINCT season) AS seasons
FROM silver_episodes WHERE show_id IS NOT NULL GROUP BY show_id
""")

SEASON_DATE_RANGES_SQL = _over_silver(r"""
SELECT show_id, season, min(d) AS first_airdate, max(d) AS last_airdate, count(*) AS episodes,
       count(*) FILTER (WHERE d IS NULL) AS undated
FROM (SELECT *, CASE WHEN regexp_full_match(airdate, '\d{4}-\d{2}-\d{2}')
                     THEN TRY_STRPTIME(airdate, '%Y-%m-%d')::DATE END AS d
      FROM silver_episodes WHERE show_id IS NOT NULL)
GROUP BY show_id, season
""")

AIRING_GAPS_SQL = _over_silver("""
SELECT show_id, episode_id, airdate,
       CAST(airdate - lag(airdate) OVER (PARTITION BY show_id ORDER BY airdate, episode_id) AS INTEGER) AS gap_days
FROM dated WHERE airdate IS NOT NULL
""")

SHOW_HIATUSES_SQL = _over_silver("""
SELECT show_id, prev AS gap_start, airdate AS gap_end, CAST(airdate - prev AS INTEGER) AS gap_days,
       CAST(pos - 1 AS BIGINT) AS episodes_before
FROM (SELECT show_id, airdate,
             lag(airdate) OVER (PARTITION BY show_id ORDER BY airdate, episode_id) AS prev,
             row_number() OVER (PARTITION BY show_id ORDER BY airdate, episode_id) AS pos
      FROM dated WHERE airdate IS NOT NULL)
WHERE airdate - prev >= 365
""")

EPISODES_BY_WEEKDAY_SQL = _over_silver(r"""
SELECT dayname(d) AS weekday, count(*) AS episodes, count(DISTINCT show_id) AS shows
FROM (SELECT *, CASE WHEN regexp_full_match(airdate, '\d{4}-\d{2}-\d{2}')
                     THEN TRY_STRPTIME(airdate, '%Y-%m-%d')::DATE END AS d FROM silver_episodes)
WHERE d IS NOT NULL GROUP BY 1
""")

TOP_EPISODES_PER_SHOW_SQL = _over_silver("""
SELECT * FROM (
  SELECT show_id, episode_id, episode_name, rating_average,
         CAST(rank() OVER (PARTITION BY show_id ORDER BY rating_average DESC) AS INTEGER) AS rating_rank
  FROM silver_episodes WHERE show_id IS NOT NULL AND rating_average IS NOT NULL)
WHERE rating_rank <= 3
""")

EPISODE_NUMBERING_GAPS_SQL = _over_silver("""
, g AS (SELECT show_id, season, max(episode_number) AS m FROM silver_episodes
           WHERE show_id IS NOT NULL AND season >= 1 AND episode_number >= 1 GROUP BY show_id, season)
SELECT g.show_id, g.season, n AS missing_number
FROM g, range(1, g.m + 1) r(n)
WHERE NOT EXISTS (SELECT 1 FROM silver_episodes e WHERE e.show_id = g.show_id AND e.season = g.season
                  AND e.episode_number = n)
""")

SUMMARY_PLAIN_TEXT_SQL = r"""
WITH cur AS (SELECT * FROM tv_episodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1),
t AS (
  SELECT id AS episode_id,
         trim(regexp_replace(
           replace(replace(replace(replace(replace(replace(
             regexp_replace(summary, '<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', chr(160)), '&amp;', '&'),
           '[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]+', ' ', 'g'), ' ') AS plain_text
  FROM cur WHERE summary IS NOT NULL)
SELECT episode_id, plain_text,
       CAST(CASE WHEN plain_text = '' THEN 0 ELSE len(string_split(plain_text, ' ')) END AS INTEGER) AS words,
       CAST(length(plain_text) AS INTEGER) AS chars
FROM t
"""
