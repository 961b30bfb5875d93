"""Physical-plan, layout and failure checks: pruning, pushdown, partition pruning, join
strategy, clustered file layout and safe replacement of tables."""

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshow.operators.layout import compact_cluster, zorder
from lakeshow.operators.storage import IterationStore, Lakehouse
from lakeshow.plans import episodes as E
from lakeshow.plans import fact, refresh, reports
from lakeshow.plans.silver import silver_episodes
from lakeshow.sources.landed import EPISODES, read_raw
from tests.conftest import data_dir


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark):
    eps = silver_episodes(read_raw(spark, data_dir(), EPISODES))
    text = plan_text(E.episodes_by_weekday(eps))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("url", "name:", "summary", "airstamp", "rating"):
        assert unused not in schema
    assert "airdate" in schema and "source_file" in schema


def test_filter_is_pushed_to_the_scan(spark):
    raw = read_raw(spark, data_dir(), EPISODES)
    text = plan_text(raw.where(F.col("landed_at") > F.lit("2025-12-20").cast("timestamp")).select("id"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "landed_at" in pushed


def test_fact_table_prunes_year_partitions(spark):
    lake = Lakehouse(spark, prefix="plans_")
    table = fact.build_fact_show_data(spark, data_dir("sf0.001"), lake)
    filtered = refresh.fact_rows_per_year(table.where(F.col("airdate_year") == 9999))
    text = plan_text(filtered)
    assert "PartitionFilters" in text and "airdate_year" in text.split("PartitionFilters")[1].splitlines()[0]
    whole = {r.airdate_year: r for r in refresh.fact_rows_per_year(table).collect()}
    assert [tuple(r) for r in filtered.collect()] == [tuple(whole[9999])]


def test_top_runtime_join_is_broadcast_once_sizes_are_known(spark):
    df = reports.report_top_runtime_seasons(spark, data_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df, "simple")


def _files_touched(df, cond):
    return df.where(cond).select(F.input_file_name()).distinct().count()


def test_zorder_skips_files_on_either_column(spark, tmp_path):
    grid = spark.range(0, 256 * 64).select((F.col("id") % 256).alias("a"), (F.col("id") / 256).cast("long").alias("b"))
    paths = {}
    for name, laid in [("z", zorder(grid, ["a", "b"], files=16)),
                       ("by_a", compact_cluster(grid, ["a"], files=16)),
                       ("by_b", compact_cluster(grid, ["b"], files=16))]:
        paths[name] = str(tmp_path / name)
        laid.write.parquet(paths[name])
    read = {k: spark.read.parquet(v) for k, v in paths.items()}
    for k, df in read.items():
        assert df.count() == grid.count()
    z_a = _files_touched(read["z"], F.col("a") == 17)
    z_b = _files_touched(read["z"], F.col("b") == 17)
    assert z_a < _files_touched(read["by_b"], F.col("a") == 17)
    assert z_b < _files_touched(read["by_a"], F.col("b") == 17)


def test_cluster_fact_keeps_rows_and_narrows_show_ranges(spark):
    lake = Lakehouse(spark, prefix="cluster_")
    before = fact.build_fact_show_data(spark, data_dir("sf0.001"), lake)
    before_rows = before.collect()

    def layout(df):
        per_file = df.select("airdate_year", "show_id", F.input_file_name().alias("f")).groupBy("airdate_year", "f").agg(
            F.min("show_id").alias("lo"), F.max("show_id").alias("hi")).collect()
        files, overlap = {}, 0
        for r in per_file:
            files.setdefault(r.airdate_year, []).append((r.lo, r.hi))
        for ranges in files.values():
            for i, (lo1, hi1) in enumerate(ranges):
                for lo2, hi2 in ranges[i + 1:]:
                    overlap += int(lo1 is not None and lo2 is not None and lo1 <= hi2 and lo2 <= hi1)
        return {y: len(v) for y, v in files.items()}, overlap

    files_before, overlap_before = layout(before)
    after = refresh.cluster_fact(lake)
    files_after, overlap_after = layout(after)
    assert Counter(map(tuple, after.collect())) == Counter(map(tuple, before_rows))
    assert all(files_after[y] <= files_before[y] for y in files_after)
    assert overlap_after <= overlap_before


def test_failed_overwrite_keeps_old_table(spark):
    lake = Lakehouse(spark, prefix="failsafe_")
    good = spark.range(5).withColumn("v", F.col("id") * 2)
    lake.write(good, "silver", "t")
    # ANSI mode makes this cast fail while the new version is being written.
    bad = spark.range(5).withColumn("v", F.lit("not a number").cast("int"))
    with pytest.raises(Exception):
        lake.write(bad, "silver", "t")
    assert sorted(tuple(r) for r in lake.table("silver", "t").collect()) == sorted(tuple(r) for r in good.collect())


def test_partitioned_overwrite_reads_back_after_swap(spark):
    lake = Lakehouse(spark, prefix="swap_")
    df = spark.range(20).withColumn("p", (F.col("id") % 3).cast("int"))
    lake.write(df, "gold", "parts", partition_by=["p"])
    lake.write(df.where("id < 10"), "gold", "parts", partition_by=["p"])
    assert lake.table("gold", "parts").count() == 10


def test_iteration_store_keeps_only_the_latest_round(spark):
    import os

    store = IterationStore(spark, "rounds-test")
    first = store.save(spark.range(3))
    first_path = first.inputFiles()[0]
    second = store.save(first.withColumn("id", F.col("id") + 10))
    assert sorted(r.id for r in second.collect()) == [10, 11, 12]
    assert not os.path.exists(first_path.removeprefix("file:"))
