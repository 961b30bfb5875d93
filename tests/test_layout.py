"""Layouts of partitioned tables with several files each, and of text in any script."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshow.operators.layout import cluster_within_partitions, partition_files, value_bounds, value_rank, zorder
from lakeshow.operators.storage import Lakehouse
from lakeshow.plans.fact import write_fact


def ranges(path, spark, partition, column):
    """Lowest and highest value of each file, by partition."""
    rows = spark.read.parquet(path).groupBy(partition, F.col("_metadata.file_path")).agg(F.min(column), F.max(column)).collect()
    out = defaultdict(list)
    for r in rows:
        out[r[0]].append((r[2], r[3]))
    return {k: sorted(v) for k, v in out.items()}


def test_partitions_keep_their_files_and_part_the_shows(spark, tmp_path):
    # One show has a third of all rows; one partition has no year.
    rows = spark.range(60_000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id") % 500).alias("show_id"),
                                      F.when(F.col("id") < 50_000, 2000 + (F.col("id") > 40_000).cast("int")).alias("year"))
    rows.repartition(6).write.partitionBy("year").parquet(str(tmp_path / "before"))
    before = ranges(str(tmp_path / "before"), spark, "year", "show_id")
    now = spark.createDataFrame([(k, len(v)) for k, v in before.items()], "year int, files_now int")
    files = partition_files(rows, ["year"], now, rows_per_file=5_000)
    assert {r.year: r.files for r in files.collect()} == {2000: 6, 2001: 2, None: 2}
    cluster_within_partitions(rows, ["year"], ["show_id"], files).write.partitionBy("year").parquet(str(tmp_path / "after"))
    after = ranges(str(tmp_path / "after"), spark, "year", "show_id")
    overlaps = lambda found: sum(a[1] > b[0] for v in found.values() for a, b in zip(v, v[1:]))
    assert all(len(after[y]) <= len(before[y]) for y in before) and overlaps(after) == 0 < overlaps(before)
    back = spark.read.parquet(str(tmp_path / "after")).select(*rows.columns)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, rows.collect()))
    largest = spark.read.parquet(str(tmp_path / "after")).groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    assert largest < 20_000


@pytest.mark.parametrize("values", [["é", "a", "日本", "\U0001F600", "～", "", "Z"] * 9, [f"https://example.test/a/long/common/prefix/{i:04}" for i in range(300)], list(range(50)), [None, None], []])
def test_ranks_follow_the_order_of_whole_values(spark, values):
    kind = "string" if not values or not isinstance(values[0], int) else "int"
    df = spark.createDataFrame([(v,) for v in values + [None]], f"v {kind}")
    bounds = value_bounds(df, "v", 64)
    ranked = df.select("v", value_rank("v", bounds).alias("r")).orderBy("v").collect()
    assert [r.r for r in ranked] == [0 if r.v is None else 1 + sum(b < r.v for b in bounds) for r in ranked]
    assert [r.r for r in ranked] == sorted(r.r for r in ranked) and len({r.r for r in ranked}) >= min(len(set(values) - {None}), 40)


def test_zorder_of_text_skips_files(spark, tmp_path):
    names = F.concat(F.lit("общее начало названия "), F.lpad((F.col("id") % 128).cast("string"), 4, "0"))
    rows = spark.range(128 * 128).select(names.alias("name"), F.floor(F.col("id") / 128).alias("n"))
    zorder(rows, ["name", "n"], files=16).write.parquet(str(tmp_path / "z"))
    found = spark.read.parquet(str(tmp_path / "z"))
    touched = lambda cond: found.where(cond).select(F.input_file_name()).distinct().count()
    assert found.count() == 128 * 128 and touched(F.col("name").endswith("0017")) <= 8 and touched(F.col("n") == 17) <= 8


def test_fact_rows_are_not_shuffled(spark, tmp_path):
    # One show of 40 episodes, 1200 credits and two genres, made up for the test: 96,000 rows from 40 episodes.
    episodes = spark.range(40).select(F.lit(1).cast("long").alias("show_id"), F.lit(1).cast("long").alias("season"), F.concat(F.lit("Part "), "id").alias("episode_name"),
                                      F.when(F.col("id") < 30, "2001-05-06").otherwise("2002").alias("airdate"), F.lit(30).cast("long").alias("runtime"))
    shows = spark.createDataFrame([(1, "Show", "English", g) for g in ("Drama", None)], "show_id long, show_name string, language string, genre string")
    cast = spark.range(1200).select(F.lit(1).cast("long").alias("show_id"), F.col("id").cast("string").alias("person_name"), F.lit(None).cast("string").alias("character_name"))
    lake = Lakehouse(spark, root=str(tmp_path), prefix="unshuffled_")
    shuffled = []
    write = lake.write
    lake.write = lambda df, *args, **kwargs: shuffled.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *args, **kwargs)
    table = write_fact(lake, episodes, shows, cast, rows_per_file=20_000)
    above = shuffled[0][:shuffled[0].rindex("Generate explode")]
    assert "Repartition" not in above and "Rebalance" not in above
    assert table.count() == table.distinct().count() == 40 * 2 * 1200
    files = table.select("airdate_year", F.input_file_name().alias("file")).distinct().groupBy("airdate_year").count()
    assert {r[0]: r[1] > 1 for r in files.collect()} == {2001: True, 2002: True}
