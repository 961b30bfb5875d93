"""Table replacement and in-place merges, stopped at each step: readers see old or new rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshow.operators import storage
from lakeshow.operators.storage import Lakehouse, replace_buckets
from lakeshow.operators.upsert import BUCKET, upsert
from lakeshow.plans.refetch import _bucket, replace_cast_in_place


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("step", ["CREATE TABLE", "RECOVER PARTITIONS", "CREATE OR REPLACE VIEW"])
def test_stopped_overwrite_shows_old_rows(spark, monkeypatch, step):
    lake = Lakehouse(spark, prefix=f"stop_{step[:3].lower()}_{len(step)}_")
    df = spark.range(6).withColumn("p", (F.col("id") % 2).cast("int"))
    lake.write(df, "silver", "t", partition_by=["p"])
    run = type(spark).sql

    def stop(self, query, *args, **kwargs):
        if step in query:
            raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stop)
        with pytest.raises(RuntimeError):
            lake.write(df.where("id > 3"), "silver", "t", partition_by=["p"])
    assert rows(lake.table("silver", "t")) == rows(df)
    lake.write(df.where("id > 3"), "silver", "t", partition_by=["p"])
    assert rows(lake.table("silver", "t")) == [(4, 0), (5, 1)]


def test_stopped_merge_keeps_every_bucket_whole(spark, monkeypatch):
    lake = Lakehouse(spark, prefix="merge_stop_")
    old = spark.range(40).withColumn("v", F.lit("old"))
    new = spark.range(60).withColumn("v", F.lit("new"))
    upsert(lake, "silver", "t", old, ["id"], buckets=4)
    run, seen = type(spark).sql, []

    def stop(self, query, *args, **kwargs):
        if "SET LOCATION" in query:
            seen.append(query)
            if len(seen) == 3:
                raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stop)
        with pytest.raises(RuntimeError):
            upsert(lake, "silver", "t", new, ["id"], buckets=4)
    state = lake.table("silver", "t")
    assert state.where("id < 40").count() == 40
    assert state.groupBy(BUCKET).agg(F.count_distinct("v").alias("n")).where("n > 1").count() == 0
    upsert(lake, "silver", "t", new, ["id"], buckets=4)
    assert rows(lake.table("silver", "t").select("id", "v")) == rows(new)


def test_merge_adds_and_empties_buckets(spark):
    lake = Lakehouse(spark, prefix="buckets_")
    df = spark.createDataFrame([(1, 0), (2, 1)], "id int, b int")
    lake.write(df, "silver", "t", partition_by=["b"])
    replace_buckets(lake, spark.createDataFrame([(3, 2)], "id int, b int"), "silver", "t", [1, 2])
    assert rows(lake.table("silver", "t")) == [(1, 0), (3, 2)]


def test_show_with_an_empty_cast_loses_its_credits(spark):
    lake = Lakehouse(spark, prefix="empty_cast_")
    cast = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "show_id long, cast_name string")
    lake.write(_bucket(cast), "silver", "credits", partition_by=["show_bucket"])
    replace_cast_in_place(lake, "credits", cast.select("show_id").where("show_id = 1").distinct(), cast.limit(0))
    assert rows(lake.table("silver", "credits").select("show_id", "cast_name")) == [(2, "c")]


def test_append_with_new_columns_shows_them(spark):
    lake = Lakehouse(spark, prefix="grow_")
    lake.write(spark.range(1), "silver", "t")
    lake.write(spark.range(1, 2).withColumn("v", F.lit(7)), "silver", "t", mode="append", policy="merge")
    assert rows(lake.table("silver", "t").orderBy("id").select("id", F.coalesce("v", F.lit(0)))) == [(0, 0), (1, 7)]


@pytest.mark.parametrize("table", ["hourly_ids", "url_list", "token_counts", "secret_x", "password_resets"])
def test_tables_whose_names_spark_would_hide(spark, table):
    lake = Lakehouse(spark, prefix="hidden_")
    lake.write(spark.range(2), "silver", table)
    lake.write(spark.range(2, 3), "silver", table, mode="append")
    assert rows(lake.table("silver", table)) == [(0,), (1,), (2,)]
    upsert(lake, "silver", f"{table}_keyed", spark.range(4), ["id"], buckets=2)
    upsert(lake, "silver", f"{table}_keyed", spark.range(3, 6), ["id"], buckets=2)
    assert rows(lake.table("silver", f"{table}_keyed").select("id")) == [(i,) for i in range(6)]


def test_expired_versions_free_their_storage_and_kept_ones_stay_readable(spark, tmp_path):
    day = [dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)]
    lake = Lakehouse(spark, root=str(tmp_path), prefix="expire_", clock=lambda: day[0])
    for i in range(5):
        day[0] += dt.timedelta(days=3)
        lake.write(spark.range(i + 1), "silver", "shows")
        lake.write(spark.range(1), "silver", "shows_other")
    folders = {f.name for f in (tmp_path / "expire_silver.db" / "shows").iterdir()}
    found = lake.expire_versions("silver", "shows", dt.timedelta(days=6))
    # Replaced 9, 6, 3 and 0 days ago; exactly the retention time is kept.
    assert [v.removed for v in found] == [True, False, False, False, False] and len(folders) == 5
    left = {f.name for f in (tmp_path / "expire_silver.db" / "shows").iterdir()}
    assert left == {v.folder.rsplit("/", 1)[1] for v in found[1:]}
    assert [spark.table(v.name).count() for v in found[1:]] == [2, 3, 4, 5]
    assert lake.expire_versions("silver", "shows", dt.timedelta(days=6)) == found[1:]
    day[0] += dt.timedelta(days=400)
    assert [v.removed for v in lake.expire_versions("silver", "shows", dt.timedelta(days=6))] == [True, True, True, False]
    assert lake.table("silver", "shows").count() == 5 and len(lake.versions("silver", "shows_other")) == 5


def test_replaced_buckets_are_freed_and_versions_of_other_runs_stay(spark, tmp_path, monkeypatch):
    day = [dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)]
    lake = Lakehouse(spark, root=str(tmp_path), prefix="sweep_", clock=lambda: day[0])
    upsert(lake, "silver", "t", spark.range(40), ["id"], buckets=4)
    for _ in range(3):
        upsert(lake, "silver", "t", spark.range(20, 60), ["id"], buckets=4)
    files = lambda: sum(1 for f in (tmp_path / "sweep_silver.db").rglob("*.parquet"))
    before, state = files(), rows(lake.table("silver", "t"))
    lake.expire_versions("silver", "t", dt.timedelta(days=1))
    assert files() == before
    day[0] += dt.timedelta(days=2)
    lake.expire_versions("silver", "t", dt.timedelta(days=1))
    assert files() == len(lake.table("silver", "t").inputFiles()) < before and rows(lake.table("silver", "t")) == state
    lake.write(spark.range(1), "silver", "t")
    day[0] += dt.timedelta(days=2)
    monkeypatch.setattr(storage._Made, "folder", {})
    before = files()
    assert [v.removed for v in lake.expire_versions("silver", "t", dt.timedelta(days=1))] == [False, False] and files() == before
