import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshow.functions import columns as C
from lakeshow.functions.text import html_to_text, title_key, word_tokens


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_key_from_path(spark):
    paths = ["raw/episodes/show_82_episodes.json", "raw/episodes/show_82_episodes (1).json",
             "raw/episodes/SHOW_82_EPISODES.json", "raw/episodes/show__episodes.json",
             "raw/episodes/backfill/episodes_legacy.json", "raw/cast/show_7_cast.json.tmp",
             "raw/episodes/show_99999999999999999999_episodes.json", None]
    got = [r[0] for r in one_col(spark, paths).select(C.key_from_path("v", "episodes")).collect()]
    assert got == [82, 82, None, None, None, None, None, None]
    assert one_col(spark, ["raw/cast/show_7_cast.json.tmp"]).select(C.key_from_path("v", "cast")).first()[0] == 7


def test_lenient_year(spark):
    values = ["2019-03-04", "2019-7-4", " 2019-07 ", "2019", "2019-02-30", "2019/03/04", "not aired", "", None,
              "2019-03-04T10:00", "2020-02-29", "2021-02-29"]
    got = [r[0] for r in one_col(spark, values).select(C.year_or_unknown("v")).collect()]
    assert got == [2019, 2019, 2019, 2019, 9999, 9999, 9999, 9999, 9999, 9999, 2020, 9999]


def test_iso_date(spark):
    values = ["2019-03-04", "2019-7-4", "2019-02-30", "2019-07", " 2019-03-04", None]
    got = [r[0] for r in one_col(spark, values).select(C.iso_date("v")).collect()]
    assert got == [dt.date(2019, 3, 4), None, None, None, None, None]


def test_trim_spaces_only(spark):
    values = ["  Alpha ", "\tTab\t", " nbsp ", " in  ner ", ""]
    got = [r[0] for r in one_col(spark, values).select(C.trim_spaces("v")).collect()]
    assert got == ["Alpha", "\tTab\t", " nbsp ", "in  ner", ""]


def test_round_half_up_of_shortest_decimal(spark):
    got = [r[0] for r in one_col(spark, [1.005, 2.675, 43.333333, -1.005, None], "double").select(C.round2("v")).collect()]
    assert got == [1.01, 2.68, 43.33, -1.01, None]


def test_year_prefix(spark):
    got = [r[0] for r in one_col(spark, ["2020-01-05", "2020", "20-01", "abcd", None]).select(C.year_prefix("v")).collect()]
    assert got == [2020, 2020, None, None, None]


def test_is_blank(spark):
    got = [r[0] for r in one_col(spark, ["", "   ", "\t\n", " x ", None]).select(C.is_blank("v")).collect()]
    assert got == [True, True, True, False, None]


def test_epoch_hour_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 2, 13, 45, 10),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        a = df.select(F.unix_seconds(C.epoch_hour("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert a % 3600 == 0


def test_html_to_text(spark):
    # Made-up summaries with tags, entities and odd white space.
    values = ["<p>Tom &amp; Jerry</p>", "<b>A</b>\n\n<i>B</i>", "&lt;b&gt;kept&lt;/b&gt;", "&amp;lt;", "x&nbsp;y", "<br/>", "a < b"]
    got = [r[0] for r in one_col(spark, values).select(html_to_text(F.col("v"))).collect()]
    assert got == ["Tom & Jerry", "A B", "<b>kept</b>", "&lt;", "x y", "", "a < b"]


def test_title_folding_and_tokens(spark):
    values = ["ＦＵＬＬ  Width", "Straße", "Émile's Café!", None]
    df = one_col(spark, values)
    keys = [r[0] for r in df.select(title_key(F.col("v"))).collect()]
    assert keys == ["full width", "strasse", "émile's café!", None]
    toks = [r[0] for r in df.select(word_tokens(title_key(F.col("v")))).collect()]
    assert toks[:3] == [["full", "width"], ["strasse"], ["émile", "s", "café"]]


def test_composite_key(spark):
    # Made-up ids and names.
    df = spark.createDataFrame([(100, "Ann"), (102, None), (None, "Bo"), (None, None)], "a bigint, b string")
    assert [r[0] for r in df.select(C.composite_key("a", "b")).collect()] == ["100_Ann", "102", "Bo", ""]


def test_running_total_shares_ties(spark):
    df = spark.createDataFrame([(1, 1, 2), (1, 1, 3), (1, 2, 1), (1, None, 4)], "show_id int, season int, n int")
    w = Window.partitionBy("show_id").orderBy(F.col("season").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    got = sorted((r.season or 0, r.t) for r in df.select("season", F.sum("n").over(w).alias("t")).collect())
    assert got == [(0, 4), (1, 9), (1, 9), (2, 10)]


@pytest.mark.parametrize("bad", ["", "abc", "2019-13-01"])
def test_try_cast_and_dates_never_fail(spark, bad):
    row = one_col(spark, [bad]).select(F.col("v").try_cast("bigint"), C.lenient_date("v"), C.iso_date("v")).first()
    assert tuple(row) == (None, None, None)
