"""Re-fetched responses and removed shows, carried through to the gold tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshow.operators.storage import Lakehouse
from lakeshow.plans import corrections, gold
from lakeshow.plans.fact import fact_show_data
from lakeshow.plans.refresh import LAYER_TABLES, refresh_all_layers
from lakeshow.plans.silver import silver_cast, silver_episodes, silver_shows
from lakeshow.sources.landed import EPISODES, read_raw
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def versions(lake):
    return {(ns, t): lake.version(ns, t) for tables in LAYER_TABLES.values() for ns, t, _ in tables}


def test_followers_of_gold_changes_reach_the_new_state(spark):
    d, lake = data_dir("odd"), Lakehouse(spark, prefix="follow_")
    changes = corrections.build_publish_gold_changes(spark, d, lake)
    state = corrections.gold_rows(lake).where("table_name <> 'fact_show_data'")
    assert rows(lake.table("gold", "followed_rows")) == rows(state)
    assert {r.change for r in changes.select("change").distinct().collect()} >= {"insert", "update"}
    assert corrections.gold_changes(state, state).count() == 0


def test_gold_changes_by_hand(spark):
    schema = "table_name string, id long, label string, value double, rank int"
    old = spark.createDataFrame([("t", 1, "a", 1.0, 1), ("t", None, "b", None, 2), ("t", 3, None, 2.0, 3), ("t", 4, "d", 4.0, 4)], schema)
    new = spark.createDataFrame([("t", 1, "a", 1.0, 2), ("t", None, "b", None, 2), ("t", 4, "d", None, 4), ("t", 4, "e", 4.0, 4)], schema)
    changes = corrections.gold_changes(old, new)
    assert rows(changes) == Counter([("t", 1, "a", "update", 1.0, 1.0, 1, 2), ("t", 3, None, "delete", 2.0, None, 3, None),
                                     ("t", 4, "d", "update", 4.0, None, 4, 4), ("t", 4, "e", "insert", None, 4.0, None, 4)])
    assert rows(corrections.follow_changes(old, changes)) == rows(new)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_removed_shows_leave_every_table_for_good(spark, sf, tmp_path):
    d, landing = data_dir(sf), str(tmp_path / "landing")
    lake = Lakehouse(spark, prefix=f"purge_{sf.replace('.', '')}_")
    purged = corrections.build_purge_removed_shows(spark, d, lake, landing)
    assert_same_rows(purged, duck(d), corrections.PURGE_REMOVED_SHOWS_SQL)
    before = versions(lake)
    assert corrections.purge_removed_shows(lake).count() == 0 and versions(lake) == before
    assert lake.table("bronze", "episodes").where("show_id is null").count() == read_raw(spark, d, EPISODES).where(~F.col("source_file").rlike(r"show_\d+_episodes")).count()
    people = rows(lake.table("gold", "top_cast_members"))
    assert people == rows(gold.top_cast_members(lake.table("silver", "cast")))
    again = Lakehouse(spark, prefix=f"purge_again_{sf.replace('.', '')}_")
    refresh_all_layers(spark, landing, again)
    assert corrections.removed_shows(again).count() == 0 and rows(again.table("gold", "top_cast_members")) == people
