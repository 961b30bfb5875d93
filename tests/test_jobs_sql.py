import pytest
from pyspark.sql import functions as F

from lakeshow.operators.storage import Lakehouse
from lakeshow.plans import bronze, contracts, gold, refresh
from lakeshow.plans.silver import SILVER_CAST_SQL
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def env():
    d = data_dir("odd")
    return d, duck(d)


def test_bronze_rows_and_one_run_time(spark, env):
    d, con = env
    table = bronze.build_bronze_episodes(spark, d, Lakehouse(spark, prefix="jobs_"))
    assert table.select("ingest_time").distinct().count() == 1
    assert table.where(F.col("ingest_file_name") != F.col("source_file")).count() == 0
    assert_same_rows(table.drop("ingest_file_name", "ingest_time"), con, bronze.BRONZE_EPISODE_ROWS_SQL)


def test_append_landed_episodes(spark, env):
    d, con = env
    assert_same_rows(contracts.build_append_landed_episodes(spark, d, Lakehouse(spark, prefix="jobs_")), con,
                     bronze.BRONZE_EPISODE_ROWS_SQL)


def test_cast_evolved_and_strict(spark, env):
    d, con = env
    lake = Lakehouse(spark, prefix="jobs_")
    evolved = contracts.build_silver_cast_evolved(spark, d, lake)
    assert evolved.columns[-1] == "person_uid"
    assert_same_rows(evolved, con, contracts.SILVER_CAST_EVOLVED_SQL)
    assert_same_rows(contracts.build_silver_cast_strict_write(spark, d, lake), con, SILVER_CAST_SQL)


def test_schema_check_and_gate(spark, env):
    d, con = env
    assert_same_rows(contracts.build_gold_schema_check(spark, d), con, contracts.GOLD_SCHEMA_CHECK_SQL)
    lake = Lakehouse(spark, prefix="gate_")
    assert_same_rows(contracts.build_gold_schema_gate(spark, d, lake), con, contracts.GOLD_SCHEMA_GATE_SQL)
    assert lake.exists("gold", "top_cast_members") and not lake.exists("gold", "top_cast_members_uid")


def test_fact_rows_per_year(spark, env):
    d, con = env
    assert_same_rows(refresh.build_fact_rows_per_year(spark, d, Lakehouse(spark, prefix="jobs_")), con,
                     refresh.FACT_ROWS_PER_YEAR_SQL)


def test_refresh_counts_and_zorder(spark, env):
    d, con = env
    lake = Lakehouse(spark, prefix="jobs_refresh_")
    assert_same_rows(refresh.refresh_all_layers(spark, d, lake), con, refresh.REFRESH_ALL_LAYERS_SQL)
    assert_same_rows(refresh.build_zorder_episodes_per_season(spark, d, lake), con, gold.EPISODES_PER_SEASON_SQL)
    optimized = refresh.optimize_gold(lake, spark).collect()
    assert [r.table_name for r in optimized] == list(gold.GOLD_CLUSTERING)
    assert not any(r.rows_changed for r in optimized)
