"""Re-fetched API responses: landing the newest usable body per key, typed parsing with a
quarantine, fetch diagnostics, and merging the re-fetched rows into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.operators.storage import Lakehouse, replace_buckets, scratch_dir
from lakeshow.operators.upsert import BUCKET, DEFAULT_BUCKETS, bucket_of, upsert
from lakeshow.operators.versions import latest_per_key
from lakeshow.plans.silver import SILVER_CAST_COLUMNS, SILVER_EPISODES_COLUMNS, silver_cast
from lakeshow.functions.columns import key_from_path
from lakeshow.sources import api
from lakeshow.sources.landed import CAST, EPISODES, RESPONSES, read_raw, scan_json_dir

PARSED_EPISODE_COLUMNS = ["show_id", "fetch_id", "fetched_at", "id", "url", "name", "season", "number", "type",
                          "airdate", "airtime", "runtime", "rating_average"]
PARSED_CAST_COLUMNS = ["show_id", "fetch_id", "fetched_at", "person_id", "person_name", "character_id",
                       "character_name", "self", "voice"]
CAST_BUCKETS = 64


def parse_refetched_episodes(responses: DataFrame) -> DataFrame:
    return api.parse_episode_elements(api.refetched(responses, "episodes")).select(*PARSED_EPISODE_COLUMNS)


def parse_refetched_cast(responses: DataFrame) -> DataFrame:
    return api.parse_cast_elements(api.refetched(responses, "cast")).select(*PARSED_CAST_COLUMNS)


def _write_quarantine(lake: Lakehouse, responses: DataFrame, endpoint: str) -> None:
    bad = api.response_quarantine(responses.where(F.col("endpoint") == endpoint))
    lake.write(bad, "bronze", f"quarantine_{endpoint}_responses")


def build_parse_refetched_episodes(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    responses = read_raw(spark, data_dir, RESPONSES)
    _write_quarantine(lake, responses, "episodes")
    return parse_refetched_episodes(responses)


def build_parse_refetched_cast(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or Lakehouse(spark)
    responses = read_raw(spark, data_dir, RESPONSES)
    _write_quarantine(lake, responses, "cast")
    return parse_refetched_cast(responses)


def build_response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.response_quarantine(read_raw(spark, data_dir, RESPONSES))


def build_fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.fetch_retry_outcomes(read_raw(spark, data_dir, RESPONSES))


def build_api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.api_error_rates(read_raw(spark, data_dir, RESPONSES))


def build_land_show_responses(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land the newest usable body per (endpoint, show) as that key's raw file and return what
    was landed. Keys without a usable response keep any file landed earlier."""
    landing_dir = landing_dir or scratch_dir(spark, "landing")
    chosen = api.landed_responses(read_raw(spark, data_dir, RESPONSES))
    api.land_bodies(chosen, landing_dir)
    return chosen.select("endpoint", "show_id", "fetch_id", "fetched_at", "elements")


# Schema of a landed episode object as the landing reader expects it (a fixed schema keeps a
# field that is NULL in every file from being inferred as a string).
LANDED_EPISODE_SCHEMA = (
    "id bigint, url string, name string, season bigint, number bigint, type string, airdate string, "
    "airtime string, airstamp string, runtime bigint, rating struct<average:double>, summary string"
)


def scan_landed_episodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the landed episode bodies back: one row per array element, with the landing file
    and load time as lineage and the show id from the landing key."""
    # Each landed file holds exactly one JSON document, so it is read whole (multi-line).
    rows = scan_json_dir(spark, f"{landing_dir.rstrip('/')}/endpoint=episodes", LANDED_EPISODE_SCHEMA, multiline=True)
    return rows.withColumn("show_id", F.regexp_extract("ingest_file_name", r"/show_id=(\d+)/", 1).try_cast("bigint"))


def build_scan_landed_episodes(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land the newest usable re-fetched bodies, then scan the episodes landing area as JSON."""
    landing_dir = landing_dir or scratch_dir(spark, "landing")
    api.land_bodies(api.landed_responses(read_raw(spark, data_dir, RESPONSES)), landing_dir)
    return scan_landed_episodes(spark, landing_dir)


# -- merging re-fetched episodes into silver --------------------------------------------------
def _episodes_with_version(episodes: DataFrame) -> DataFrame:
    cur = latest_per_key(
        episodes.select("id", "landed_at", "url", "name", "season", "number", "airdate", "runtime", "type",
                        F.col("rating.average").alias("rating_average"), "source_file"),
        "id", ["landed_at"])
    return cur.select(
        key_from_path("source_file", "episodes").alias("show_id"), F.col("id").alias("episode_id"), "url",
        F.col("name").alias("episode_name"), "season", F.col("number").alias("episode_number"), "airdate",
        "runtime", F.coalesce("type", F.lit("Unknown")).alias("episode_type"), "rating_average",
        F.lit("landed").alias("source"), F.col("landed_at").alias("version_at"))


def refetched_episode_rows(parsed: DataFrame) -> DataFrame:
    """One re-fetched row per episode id: the last element within a response, the latest
    response across responses, mapped to silver columns."""
    rows = parsed.where(F.col("id").isNotNull())
    latest = latest_per_key(rows, "id", ["fetched_at", "fetch_id", "_pos"])
    return latest.select(
        "show_id", F.col("id").alias("episode_id"), "url", F.col("name").alias("episode_name"), "season",
        F.col("number").alias("episode_number"), "airdate", "runtime",
        F.coalesce("type", F.lit("Unknown")).alias("episode_type"), "rating_average",
        F.lit("refetched").alias("source"), F.col("fetched_at").alias("version_at"))


def merge_episodes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by episode id: an incoming row wins when it is newer than the current version."""
    cols = SILVER_EPISODES_COLUMNS + ["source", "version_at"]
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in cols])
    i = incoming.select(*[F.col(x).alias(f"i_{x}") for x in cols])
    j = c.join(i, F.col("c_episode_id") == F.col("i_episode_id"), "full_outer")
    take_new = F.col("c_episode_id").isNull() | (
        F.col("i_episode_id").isNotNull() & (F.col("i_version_at") > F.col("c_version_at")))
    return j.select(*[F.when(take_new, F.col(f"i_{x}")).otherwise(F.col(f"c_{x}")).alias(x) for x in cols])


def _newer_than_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    old = current.select(F.col("episode_id").alias("_id"), F.col("version_at").alias("_old"))
    j = updates.join(old, updates["episode_id"] == old["_id"], "left")
    return j.where(F.col("_old").isNull() | (F.col("version_at") > F.col("_old"))).drop("_id", "_old")


def build_merge_refetched_episodes(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write silver episodes, then merge the re-fetched episodes into it in place twice (the
    second merge changes nothing): only id buckets holding newer rows are rewritten."""
    lake = lake or Lakehouse(spark)
    lake.write(upsert_ready(_episodes_with_version(read_raw(spark, data_dir, EPISODES))), "silver", "episodes_merged",
               partition_by=[BUCKET])
    incoming = refetched_episode_rows(
        api.parse_episode_elements(api.refetched(read_raw(spark, data_dir, RESPONSES), "episodes")))
    for _ in range(2):
        upsert(lake, "silver", "episodes_merged", incoming, ["episode_id"], prefer=_newer_than_current)
    return lake.table("silver", "episodes_merged").select(*SILVER_EPISODES_COLUMNS, "source")


def upsert_ready(df: DataFrame) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(["episode_id"], DEFAULT_BUCKETS))


# -- replacing re-fetched cast ----------------------------------------------------------------
def refetched_cast_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shows with a usable cast re-fetch, their re-fetched credits as silver cast rows)."""
    chosen = api.refetched(responses, "cast")
    shows = chosen.select("show_id").where(F.col("show_id").isNotNull()).distinct()
    rows = api.parse_cast_elements(chosen).where(F.col("show_id").isNotNull()).select(
        *SILVER_CAST_COLUMNS, F.lit("refetched").alias("source"))
    return shows, rows


def replace_cast(current: DataFrame, shows: DataFrame, rows: DataFrame) -> DataFrame:
    kept = current.join(shows, "show_id", "left_anti")
    return kept.unionByName(rows.select(*current.columns))


def _bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("show_bucket", F.coalesce(F.pmod(F.xxhash64("show_id"), F.lit(CAST_BUCKETS)), F.lit(-1)).cast("int"))


def replace_cast_in_place(lake: Lakehouse, table: str, shows: DataFrame, rows: DataFrame) -> None:
    """Make ``rows`` the credits of ``shows`` in a silver cast table bucketed by show. A show
    without rows is left with no credits; only the buckets that hold such shows are rewritten."""
    affected = [r[0] for r in _bucket(shows).select("show_bucket").distinct().collect()]  # at most CAST_BUCKETS
    current = lake.table("silver", table).where(F.col("show_bucket").isin(affected)).drop("show_bucket")
    replace_buckets(lake, _bucket(replace_cast(current, shows, rows)), "silver", table, affected)


def build_replace_refetched_cast(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Write silver cast bucketed by show, then replace the credits of every show with a usable
    re-fetch: only the buckets holding such shows are rewritten."""
    lake = lake or Lakehouse(spark)
    base = silver_cast(read_raw(spark, data_dir, CAST)).withColumn("source", F.lit("landed"))
    lake.write(_bucket(base), "silver", "cast_replaced", partition_by=["show_bucket"])
    shows, rows = refetched_cast_rows(read_raw(spark, data_dir, RESPONSES))
    replace_cast_in_place(lake, "cast_replaced", shows, rows)
    return lake.table("silver", "cast_replaced").select(*SILVER_CAST_COLUMNS, "source")


# Expected-result SQL (DuckDB) for the response views.
_USABLE = r"""r AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS tb,
                 TRY_CAST(NULLIF(regexp_extract(url, '/shows/(\d+)/(?:episodes|cast)', 1), '') AS BIGINT) AS show_id
          FROM api_responses),
u AS (SELECT * FROM r WHERE status = 200 AND CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END)"""

RESPONSE_QUARANTINE_SQL = r"""
SELECT fetch_id, url, endpoint, status, fetched_at,
       CASE WHEN status <> 200 THEN 'http_error'
            WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
            ELSE 'unparseable' END AS reason
FROM api_responses
WHERE NOT (status = 200 AND CASE WHEN json_valid(regexp_replace(body, '^\s+|\s+$', '', 'g'))
                                 THEN json_type(regexp_replace(body, '^\s+|\s+$', '', 'g')) = 'ARRAY' ELSE false END)
"""

LAND_SHOW_RESPONSES_SQL = f"""
WITH {_USABLE}
SELECT endpoint, show_id, fetch_id, fetched_at, CAST(json_array_length(tb) AS INTEGER) AS elements
FROM u QUALIFY row_number() OVER (PARTITION BY endpoint, show_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def _typed(path: str, kind: str) -> str:
    kinds = {"bigint": "('BIGINT', 'UBIGINT')", "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
             "string": "('VARCHAR')", "boolean": "('BOOLEAN')"}[kind]
    cast = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN"}[kind]
    return f"CASE WHEN json_type(e, '{path}') IN {kinds} THEN TRY_CAST(e ->> '{path}' AS {cast}) END"


_EPISODE_COLS = ", ".join(
    [f"{_typed('$.' + n, k)} AS {n}" for n, k in
     [("id", "bigint"), ("url", "string"), ("name", "string"), ("season", "bigint"), ("number", "bigint"),
      ("type", "string"), ("airdate", "string"), ("airtime", "string"), ("runtime", "bigint")]]
    + [f"{_typed('$.rating.average', 'double')} AS rating_average"])

_CAST_COLS = ", ".join(
    f"{_typed(p, k)} AS {n}" for p, n, k in
    [("$.person.id", "person_id", "bigint"), ("$.person.name", "person_name", "string"),
     ("$.character.id", "character_id", "bigint"), ("$.character.name", "character_name", "string"),
     ("$.self", "self", "boolean"), ("$.voice", "voice", "boolean")])


def _parsed_sql(endpoint: str, cols: str) -> str:
    return f"""
WITH {_USABLE},
w AS (SELECT * FROM u WHERE endpoint = '{endpoint}'
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
x AS (SELECT show_id, fetch_id, fetched_at, unnest(json_extract(tb, '$[*]')) AS e FROM w)
SELECT show_id, fetch_id, fetched_at, {cols} FROM x
"""


PARSE_REFETCHED_EPISODES_SQL = _parsed_sql("episodes", _EPISODE_COLS)
PARSE_REFETCHED_CAST_SQL = _parsed_sql("cast", _CAST_COLS)

FETCH_RETRY_OUTCOMES_SQL = f"""
WITH {_USABLE},
o AS (SELECT r.*, (status = 200 AND CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END) AS ok FROM r),
f AS (SELECT url, min((fetched_at, fetch_id)) FILTER (WHERE ok) AS first_ok FROM o GROUP BY url)
SELECT o.url, count(*) AS attempts, arg_max(status, (fetched_at, fetch_id)) AS final_status, bool_or(ok) AS succeeded,
       count(*) FILTER (WHERE f.first_ok IS NULL OR (fetched_at, fetch_id) < f.first_ok) AS failed_before_success,
       CAST(epoch(max(fetched_at)) - epoch(min(fetched_at)) AS BIGINT) AS span_seconds
FROM o JOIN f ON o.url = f.url GROUP BY o.url
"""

API_ERROR_RATES_SQL = """
SELECT endpoint, date_trunc('hour', fetched_at) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status <> 200) AS errors, count(*) FILTER (WHERE status = 429) AS throttled,
       (count(*) FILTER (WHERE status <> 200)) / count(*) AS error_rate
FROM api_responses GROUP BY 1, 2
"""
