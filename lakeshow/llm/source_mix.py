"""Mixing sources to target weights: how often each document enters a training mix.

Sources get their share of the mix by weight, up to a limit of repeats. A source's share makes a
fractional number of copies for each of its documents. Those fractions become whole numbers by
pivotal rounding: two documents meet, and words move from one to the other, in a direction drawn so
that expectations hold, until the copies of one are whole. The other one goes on. So the words of a
source never change in total, and each document's copies are right on average.

Documents meet in groups of bounded size. What is left of each group, one document, meets others in
the next round, until one is left for each source. The few documents that are large for their source are
settled before, each against all smaller ones, so that what is left over in the end is small.

All draws come from hashes of ids, so a mix can be made again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshow.llm.scratch import save

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
SHARE = 1.5  # size of the mix, as a part of all words
MOST_COPIES = 2
GROUP = 64  # documents that meet in one group
LARGE = 200  # documents with more than one in so many of their source's words are settled first


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with each one's ``target`` words.

    The mix is ``share`` of all words. Sources share it by weight, in the order of their names, none last; what
    exceeds ``most`` times a source's size goes to the others by weight, until no source exceeds it."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # Sources full at the smallest rate come first. Each rate is what would be left if all before it were
    # full. The first that its source can take is the right one; later ones are smaller.
    by = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = by.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rated = weighed.withColumn("rate", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    open_rate = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(every)
    return rated.withColumn("target", F.least(F.col("limit"), F.coalesce(open_rate * F.col("weight"), F.col("limit")))).select(*sources.columns, "target")


def _draw(*ids: str) -> str:
    """A number from 0 to 1 that depends on the ids alone."""
    return f"(pmod(xxhash64({', '.join(ids)}), 1048576) + 0.5D) / 1048576"


# One document (``x``: id, size, part of a further copy from 0 to 1) after another meets the one that is still open (``acc.open``).
# ``m``: the words that could move to the open one or from it, and which way they go; ``both``: parts afterwards, one of them whole.
_MEET = f"""
transform(transform(transform(array(struct(
    least((1 - acc.open.part) * acc.open.size, x.part * x.size) as gain,
    least(acc.open.part * acc.open.size, (1 - x.part) * x.size) as loss)),
  m -> struct(m.gain, m.loss, {_draw('acc.open.id', 'x.id', 'acc.open.part')} * (m.gain + m.loss) < m.loss as gains)),
  m -> if(m.gains,
    if((1 - acc.open.part) * acc.open.size <= x.part * x.size,
       struct(1D as open, greatest(0D, x.part - m.gain / x.size) as other, true as settled),
       struct(least(1D, acc.open.part + m.gain / acc.open.size) as open, 0D as other, false as settled)),
    if(acc.open.part * acc.open.size <= (1 - x.part) * x.size,
       struct(0D as open, least(1D, x.part + m.loss / x.size) as other, true as settled),
       struct(greatest(0D, acc.open.part - m.loss / acc.open.size) as open, 1D as other, false as settled)))),
  both -> if(both.settled,
    struct(struct(x.id as id, x.size as size, both.other as part) as open, struct(acc.open.id as id, acc.open.size as size, both.open as part) as done),
    struct(struct(acc.open.id as id, acc.open.size as size, both.open as part) as open, struct(x.id as id, x.size as size, both.other as part) as done)))[0]
"""
_ROUND = f"""
aggregate(slice(items, 2, size(items)), struct(items[0] as open, slice(items, 1, 0) as done),
  (acc, x) -> transform(array({_MEET}), r -> struct(r.open as open, concat(acc.done, array(r.done)) as done))[0])
"""
# A large document meets the pool of all smaller ones, which share the missing words evenly: words move until its own
# copy is whole. If the pool can't give or take as many, the choice nearer to the missing words is left.
_SETTLE = f"""
aggregate(large, struct(missing as missing, room as room, slice(large, 1, 0) as done),
  (acc, x) -> transform(array(
      case when acc.missing <= 0 then 0D when acc.missing >= acc.room then 1D
           when acc.missing < x.size and acc.missing > acc.room - x.size then if(2 * acc.missing >= acc.room, 1D, 0D)
           when acc.missing < x.size then 0D when acc.missing > acc.room - x.size then 1D
           else if({_draw('x.id')} < acc.missing / acc.room, 1D, 0D) end),
    c -> struct(acc.missing - c * x.size as missing, acc.room - x.size as room, concat(acc.done, array(struct(x.size as size, x.id as id, c as part))) as done))[0])
"""


def pivotal_copies(parts: DataFrame, group: int = GROUP) -> DataFrame:
    """``parts`` (source, id, size above 0, part from 0 to 1) with ``part`` 0 or 1. The sizes of those with 1 add up
    to about the sum of size times part of each source; they miss it by less than one document's size."""
    settled = None
    open_ = parts
    while True:
        groups = open_.groupBy("source").count().withColumn("groups", F.ceil(F.col("count") / group)).select("source", "groups")
        groups = groups.where("groups > 1").select(F.col("source").alias("_source"), "groups")
        placed = open_.join(groups, F.col("source").eqNullSafe(F.col("_source")), "left")
        placed = placed.withColumn("_group", F.expr("pmod(xxhash64(id, 7), coalesce(groups, 1))"))
        # Documents of similar size are neighbours, so that little is left open between them.
        items = F.array_sort(F.collect_list(F.struct(F.col("size"), F.col("id"), F.col("part"))))
        met = placed.groupBy("source", "_group").agg(F.transform(items, lambda x: F.struct(x["id"], x["size"], x["part"])).alias("items"))
        met = save(met.select("source", "_group", F.expr(_ROUND).alias("r")).select("source", "_group", "r.open", "r.done"), "mix")
        done = met.select("source", F.explode("done").alias("d")).select("source", "d.*")
        settled = done if settled is None else settled.unionByName(done)
        open_ = met.select("source", "open.*")
        if not met.where("_group > 0").limit(1).count():
            break
    last = open_.withColumn("part", F.expr(f"if({_draw('id', '3')} < part, 1D, 0D)"))
    return settled.unionByName(last)


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Per row of ``docs`` its doc_id, ``size``, ``source_size`` and ``target`` (words of its source in all and in the
    mix) and ``taken``, the words of its own that the mix takes, repeats counted: a whole multiple of its size.

    ``size`` gives a row's words; null counts as 0, and such rows are taken 0 words of. Rows without a source are a
    source of their own, the last. Repeated rows are each taken by themselves. Long texts count by their words
    alone. An empty table gives no rows."""
    rows = save(docs.select("doc_id", "source", F.coalesce(size.cast("long"), F.lit(0)).alias("size")).withColumn("id", F.monotonically_increasing_id()), "sizes")
    # Equal rows stay apart, but draws must not depend on how Spark deals rows out.
    copy = F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy("id"))
    rows = save(rows.select("doc_id", "source", "size", F.xxhash64("doc_id", "source", copy).alias("id")), "sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = save(sources.withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "targets")
    known = sources.select(F.col("source").alias("_source"), "source_size", "target", F.floor("copies").alias("whole"), (F.col("copies") - F.floor("copies")).alias("part"))
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    open_ = placed.where("size > 0 and part > 0")
    large = open_.where(f"size * {LARGE} > source_size").groupBy("source").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct(F.col("size").cast("double").alias("size"), "id", "part")))).alias("large"), F.first("source_size").cast("double").alias("room"), (F.first("part") * F.first("source_size")).alias("missing"))
    large = save(large.select(F.col("source").alias("_source"), F.expr(_SETTLE).alias("r")), "large")
    rest = open_.where(f"size * {LARGE} <= source_size").join(large.select("_source", "r.missing", "r.room"), F.col("source").eqNullSafe(F.col("_source")), "left")
    even = F.when(F.col("room").isNull(), F.col("part")).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("missing") / F.col("room"))))
    drawn = pivotal_copies(rest.select("source", "id", F.col("size").cast("double").alias("size"), even.alias("part")))
    more = drawn.where("part = 1").select("id").unionByName(large.select(F.explode("r.done").alias("d")).where("d.part = 1").select("d.id"))
    taken = placed.join(more.withColumn("_more", F.lit(1)), "id", "left")
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.coalesce("_more", F.lit(0)))).cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` the mix takes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), F.regexp_count("text", F.lit(WORD)))
