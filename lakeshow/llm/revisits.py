"""Resolution of "not modified" revisits in web archives.

A crawler that gets a 304 answer stores a revisit record without a body. Its content is that of
the latest earlier full response for the same canonical URL, provided the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer may renew; all others describe the stored body and stay.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie", "vary")
SLICE = "day"


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment or user; an empty path is /."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    parts = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?@]*@)?([^/?:]*)(:\d+)?(.*)$"
    part = lambda k: F.regexp_extract(url, parts, k)
    scheme, port, path = F.lower(part(1)), part(3), part(4)
    port = F.when(((scheme == "http") & (port == ":80")) | ((scheme == "https") & (port == ":443")), "").otherwise(port)
    path = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    return F.when(url.rlike(parts), F.concat(scheme, F.lit("://"), F.lower(part(2)), port, path)).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records`` (record_id, kind 'response' or 'revisit', url, captured_at,
    status, headers with lower-case names): ``refers_to``, the response that holds its content,
    the merged ``headers`` and an ``outcome``.

    Outcomes: 'resolved'; 'unvalidated' if neither record has a validator the other has too;
    'changed' if an entity tag, or without one the modification time, differs; 'missing' without an
    earlier full response (status 200). Only the first two have ``refers_to``. Equal times go by
    record_id, responses first. Records without a URL or time find nothing.

    The last response is looked up within the day first, then among the last ones of earlier days,
    so that a URL captured very often is no single task's work."""
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id", "captured_at", "headers", canonical_url(F.col("url")).alias("url"), F.date_trunc(SLICE, "captured_at").alias("slice"), (~full).alias("revisit"))
    # Only what a revisit must know of a response goes through the windows.
    known = F.when(~F.col("revisit") & F.col("url").isNotNull() & F.col("captured_at").isNotNull(), F.struct("record_id", "headers"))
    order = Window.partitionBy("url", "slice").orderBy("captured_at", "revisit", "record_id")
    rows = rows.withColumn("near", F.last(known, True).over(order))
    last = rows.where("not revisit").groupBy("url", "slice").agg(F.max_by("near", F.struct("captured_at", "record_id")).alias("last"))
    slices = rows.select("url", "slice").distinct().join(last, ["url", "slice"], "left")
    before = F.last("last", True).over(Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("url", "slice", before.alias("before")).where("before is not null")
    found = rows.where("revisit").join(slices, ["url", "slice"], "left").withColumn("base", F.coalesce("near", "before"))
    own, stored = F.coalesce("headers", F.create_map().cast("map<string,string>")), F.coalesce("base.headers", F.create_map().cast("map<string,string>"))
    # Weak and strong tags of one version count as equal.
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    same = F.coalesce(tag(own) == tag(stored), own["last-modified"] == stored["last-modified"])
    outcome = F.when(F.col("base").isNull(), "missing").when(same.isNull(), "unvalidated").when(same, "resolved").otherwise("changed")
    renewed = F.map_filter(own, lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    usable = F.col("outcome").isin("resolved", "unvalidated")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.when(usable, F.col("base.record_id")).alias("refers_to"), F.when(usable, merged).otherwise(own).alias("headers"))
