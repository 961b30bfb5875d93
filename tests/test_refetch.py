import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshow.plans import refetch as R
from lakeshow.sources.landed import RESPONSES, read_raw
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("fn,sql", [
    (R.build_response_quarantine, R.RESPONSE_QUARANTINE_SQL),
    (R.build_parse_refetched_episodes, R.PARSE_REFETCHED_EPISODES_SQL),
    (R.build_parse_refetched_cast, R.PARSE_REFETCHED_CAST_SQL),
    (R.build_fetch_retry_outcomes, R.FETCH_RETRY_OUTCOMES_SQL),
    (R.build_api_error_rates, R.API_ERROR_RATES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_against_sql(spark, env, fn, sql):
    d, con = env
    assert_same_rows(fn(spark, d), con, sql)


def test_land_show_responses_writes_one_file_per_key(spark, env, tmp_path):
    d, con = env
    landing = str(tmp_path / "landing")
    landed = R.build_land_show_responses(spark, d, landing)
    assert_same_rows(landed, con, R.LAND_SHOW_RESPONSES_SQL)
    rows = landed.collect()
    for r in rows:
        key_dir = os.path.join(landing, f"endpoint={r.endpoint}", f"show_id={r.show_id}")
        files = [f for f in os.listdir(key_dir) if f.startswith("part-")]
        assert len(files) == 1
        back = spark.read.text(os.path.join(key_dir, files[0]), wholetext=True).first()[0]
        assert back.strip().startswith("[")


def test_refresh_since_watermark_equals_full_build(spark):
    from lakeshow.plans.refresh import build_refresh_since_watermark
    from lakeshow.plans.silver import SILVER_EPISODES_SQL

    d = data_dir("odd")
    assert_same_rows(build_refresh_since_watermark(spark, d), duck(d), SILVER_EPISODES_SQL)


def test_landing_round_trip_through_json_scan(spark, tmp_path):
    d = data_dir("odd")
    landing = str(tmp_path / "landing")
    scanned = R.build_scan_landed_episodes(spark, d, landing)
    parsed = R.parse_refetched_episodes(read_raw(spark, d, RESPONSES))
    landed = R.build_land_show_responses(spark, d, str(tmp_path / "again"))
    want_per_show = {r.show_id: r.elements for r in landed.where("endpoint = 'episodes'").collect()}
    got_per_show = {r.show_id: r.n for r in scanned.groupBy("show_id").agg(F.count("*").alias("n")).collect()}
    assert got_per_show == {k: v for k, v in want_per_show.items() if v > 0}
    assert scanned.where(F.col("ingest_file_name").isNull() | F.col("ingest_time").isNull()).count() == 0
    # Well-typed ids read back the same through the JSON reader and the typed parser.
    assert Counter(r.id for r in scanned.collect() if r.id is not None) == Counter(
        r.id for r in parsed.collect() if r.id is not None)
