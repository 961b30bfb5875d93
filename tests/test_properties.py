"""Property tests: the scalable operators give the same rows as their plain single-window or
unsalted forms, on generated data with ties, NULLs and one very hot key."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshow.operators.ranking import rank_over_all, top_k_with_ties
from lakeshow.operators.sequence import with_previous
from lakeshow.plans.fact import fact_show_data

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

scores = st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=40)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(scores, st.booleans())
def test_rank_over_all_equals_window(spark, values, dense):
    df = spark.createDataFrame(list(enumerate(values)), "id int, s int")
    w = Window.orderBy(F.col("s").desc_nulls_last())
    plain = df.withColumn("r", (F.dense_rank() if dense else F.rank()).over(w).cast("int"))
    assert rows(rank_over_all(df, "s", "r", dense=dense).select("id", "s", "r")) == rows(plain)


events = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 50)), min_size=1, max_size=60)


@SETTINGS
@given(events)
def test_with_previous_equals_lag(spark, data):
    # Group 1 is large: more ranges than groups cut it into several.
    df = spark.createDataFrame([(g, t, i) for i, (g, t) in enumerate(data)] + [(1, t, 1000 + t) for t in range(30)],
                               "g int, t int, i int")
    w = Window.partitionBy("g").orderBy("t", "i")
    plain = df.withColumn("prev_t", F.lag("t").over(w)).withColumn("pos", F.row_number().over(w))
    got = with_previous(df, ["g"], ["t", "i"], ["t"], position="pos", ranges=9)
    assert rows(got.select("g", "t", "i", "prev_t", "pos")) == rows(plain.select("g", "t", "i", "prev_t", "pos"))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=50),
       st.integers(1, 3))
def test_top_k_with_ties_equals_rank_filter(spark, data, k):
    df = spark.createDataFrame([(g, s, i) for i, (g, s) in enumerate(data)], "g int, s int, i int").where("s is not null")
    w = Window.partitionBy("g").orderBy(F.col("s").desc())
    plain = df.withColumn("r", F.rank().over(w).cast("int")).where(F.col("r") <= k)
    got = top_k_with_ties(df, ["g"], "s", k, "r")
    assert rows(got.select("g", "s", "i", "r")) == rows(plain.select("g", "s", "i", "r"))


@SETTINGS
@given(st.integers(1, 40), st.integers(0, 3), st.integers(0, 6))
def test_salted_fact_equals_plain_join(spark, n_eps, n_genres, n_cast):
    # Made-up silver rows: show 1 is large; show 2 is small; one episode has no show.
    eps = [(1, e % 3, f"E{e % 7}", None, 30) for e in range(n_eps)] + [(2, 1, "x", "2020-01-01", 10), (None, 1, "y", None, None)]
    shows = [(1, "One", "English", f"G{g}") for g in range(n_genres)] + [(2, "Two", "Unknown", None)]
    cast = [(1, f"P{c % 4}", f"C{c}") for c in range(n_cast)]
    e = spark.createDataFrame(eps, "show_id bigint, season bigint, episode_name string, airdate string, runtime bigint")
    s = spark.createDataFrame(shows, "show_id bigint, show_name string, language string, genre string")
    c = spark.createDataFrame(cast, "show_id bigint, person_name string, character_name string")
    salted = fact_show_data(e, s, c, rows_per_task=3).drop("_created_at")
    plain = fact_show_data(e, s, c, rows_per_task=10**9).drop("_created_at")
    assert rows(salted) == rows(plain)
    brute = (e.join(s, "show_id", "left").join(c.withColumnRenamed("person_name", "cast_name"), "show_id", "left")
             .select(*[x for x in plain.columns if x != "airdate_year"]).distinct())
    assert rows(plain.drop("airdate_year")) == rows(brute)
