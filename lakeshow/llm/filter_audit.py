"""How quality filters interact: what each of five removes in every order in which they can be applied.

Word counts come from a sparse document-term matrix. Texts are counted block by block, each block with
a dictionary of its own. The words of all blocks get numbers in one global dictionary, for which each
word moves once per block, not once per occurrence. Every block is then a shard of the matrix in
compressed sparse rows: for each row its global word numbers and their counts. A row's sum is its
number of words, its nonzero entries are its distinct words. A long text takes several rows in
different shards; only for these are word numbers compared across shards.

Documents then shrink to counts by part, filters failed and labels, from which every order follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshow.llm.scratch import save
from lakeshow.llm.shingles import text_bytes

FILTERS = "ABCDE"
FEWEST_WORDS = 200  # A: fewer words
DISTINCT = 50  # B: a smaller percentage of distinct words
CAPITALS = 3  # C: a larger percentage of the letters A-Z among all characters
SYMBOLS = "#$%&*|"  # D: any of these; E: the text of an earlier document
SHARD = 1 << 23  # bytes of text in one shard; longer texts are cut between words
TERMS = 1 << 23  # more than the words of a shard

# Bytes that begin a character, with capitals and symbols apart, and those that go on with one.
_KINDS = np.zeros(256, np.uint8)
_KINDS[128:192] = 1
_KINDS[65:91] = 2
_KINDS[[ord(x) for x in SYMBOLS]] = 3
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

ABOUT = "row:long,doc_id:long,part:string,print:string"
SHARDS = f"shard long, words array<string>, rows array<struct<about:struct<{ABOUT}>,chars:long,capitals:long,symbols:long,cut:boolean>>, starts array<int>, terms array<int>, counts array<int>"


def _cuts(data: np.ndarray, start: int, end: int) -> list[int]:
    """Where to cut a text into pieces of about a shard, each at white space; a longer word stays whole."""
    cuts = [start]
    while end - cuts[-1] > SHARD:
        at = cuts[-1] + SHARD
        while at < end:
            space = np.flatnonzero(_SPACE[data[at:min(end, at + 4096)]])
            if len(space):
                at += int(space[0])
                break
            at = min(end, at + 4096)
        cuts.append(at)
    return [*cuts, end] if cuts[-1] < end or len(cuts) == 1 else cuts


def sparse_rows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts and, in compressed sparse rows, which of them each text holds how often."""
    split = pc.ascii_split_whitespace(texts)
    words, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")
    codes = words.filter(real).dictionary_encode()
    width = max(1, len(codes.dictionary))
    entries, counts = np.unique(row[real.to_numpy(zero_copy_only=False)] * width + codes.indices.to_numpy(), return_counts=True)
    return codes.dictionary, np.searchsorted(entries // width, np.arange(len(texts) + 1)), entries % width, counts


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together while their texts fit in one shard. A word has an entry in every shard that holds it, so
    half-filled shards would mean many more entries."""
    held, size = [], 0
    for batch in batches:
        offsets = text_bytes(batch.column(1))[1]
        own = int(offsets[-1] - offsets[0])
        if held and size + own > SHARD:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += own
    if held:
        yield pa.concat_batches(held)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 18
    for batch in _filled(batches):
        data, offsets = text_bytes(batch.column(1))
        pieces = []
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            cuts = _cuts(data, start, end)
            pieces += [(i, a, b, len(cuts) > 2) for a, b in zip(cuts[:-1], cuts[1:])]
        first = 0
        while first < len(pieces):
            last = first + 1
            while last < len(pieces) and pieces[last][2] - pieces[first][1] <= SHARD:
                last += 1
            row, start, end, cut = zip(*pieces[first:last])
            texts = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(np.array([*start, end[-1]], np.int64)), pa.py_buffer(data))
            words, starts, terms, counts = sparse_rows(texts)
            kinds = np.array([np.bincount(_KINDS[data[a:b]], minlength=4) for a, b in zip(start, end)])
            rows = pa.StructArray.from_arrays([batch.column(0).take(pa.array(row)), *(pa.array(x) for x in (kinds.sum(1) - kinds[:, 1], kinds[:, 2], kinds[:, 3])), pa.array(cut)], names=["about", "chars", "capitals", "symbols", "cut"])
            values = [words.cast(pa.string()), rows, *(pa.array(x.astype(np.int32)) for x in (starts, terms, counts))]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in values)], ["shard", "words", "rows", "starts", "terms", "counts"])
            number, first = number + 1, last


def _row_sums(shard: pa.Table, numbered: pa.Table) -> pa.Table:
    """Sum and number of entries of every row of a shard, with the numbers of its words where the text has more rows.
    ``numbered`` has the global number of each term of the shard."""
    rows, starts, terms, counts = (shard.column(c).combine_chunks().flatten() for c in ("rows", "starts", "terms", "counts"))
    starts, before = starts.to_numpy(), np.concatenate([[0], np.cumsum(counts.to_numpy())])
    columns = np.zeros(len(numbered), np.int64)
    columns[numbered.column("term").to_numpy()] = numbered.column("number").to_numpy()
    numbers = [None] * len(rows)
    for i in np.flatnonzero(rows.field("cut").to_numpy(zero_copy_only=False)):
        numbers[i] = columns[terms.to_numpy()[starts[i]:starts[i + 1]]]
    return pa.Table.from_arrays([*rows.flatten()[:4], pa.array(before[starts[1:]] - before[starts[:-1]]), pa.array(np.diff(starts).astype(np.int64)), pa.array(numbers, pa.list_(pa.int64()))],
                                ["about", "chars", "capitals", "symbols", "n_words", "n_distinct", "numbers"])


def text_counts(texts: DataFrame) -> DataFrame:
    """``about`` and how many characters, capitals A-Z, symbols, words and distinct words each of ``texts`` (about, text) has."""
    shards = save(texts.select("about", "text").mapInArrow(_shards, SHARDS), "shards", group_rows=2)
    # A word's global number is that of its first entry in any shard's dictionary.
    entries = shards.select("shard", F.posexplode("words").alias("term", "word")).select("word", (F.col("shard") * TERMS + F.col("term")).alias("entry"))
    numbered = entries.select("entry", F.min("entry").over(Window.partitionBy("word")).alias("number"))
    numbered = numbered.select(F.expr(f"entry div {TERMS}").alias("shard"), F.expr(f"entry % {TERMS}").alias("term"), "number")
    # Which words an entry stands for matters only where a text has several rows; other shards leave that behind.
    terms = F.when(F.exists("rows", lambda r: r["cut"]), F.col("terms")).alias("terms")
    matrix = shards.select("shard", "rows", "starts", terms, "counts")
    # A shard meets its numbers as plain rows, which Spark sorts and spills, not as one value in memory.
    sums = matrix.groupBy("shard").cogroup(numbered.groupBy("shard")).applyInArrow(
        _row_sums, f"about struct<{ABOUT}>, chars long, capitals long, symbols long, n_words long, n_distinct long, numbers array<long>")
    sums = save(sums, "sums")
    whole = sums.where("numbers is null").drop("numbers")
    cut = sums.where("numbers is not null")
    distinct = cut.select("about.row", F.explode("numbers").alias("number")).distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_distinct"))
    added = cut.groupBy("about").agg(*[F.sum(c).alias(c) for c in ("chars", "capitals", "symbols", "n_words")]).withColumn("row", F.col("about.row"))
    return whole.unionByName(added.join(distinct, "row", "left").drop("row").na.fill(0, ["n_distinct"]))


KINDS = ["part", "failed", "good", "toxic"]


def filter_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` fail which filters: ``part``, ``failed`` (bit i for the i-th filter),
    ``good``, ``toxic`` and ``n``.

    ``docs`` has doc_id, text and lang. Null texts count as empty, a null lang as an empty string. A text is a copy
    if a row of smaller doc_id has the same; rows without doc_id come after all others. Repeated rows count as
    often as they come. A document is good or toxic if any of its rows in ``labels`` says so. Long texts are
    counted whole, in pieces. An empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    about = F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("print"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    fails = [F.col("n_words") < FEWEST_WORDS, 100 * F.col("n_distinct") < DISTINCT * F.col("n_words"), 100 * F.col("capitals") > CAPITALS * F.col("chars"), F.col("symbols") > 0]
    failed = sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(fails)), F.lit(0))
    counted = text_counts(docs.select(about.alias("about"), text.alias("text"))).select("about.*", failed.alias("failed")).join(known, "doc_id", "left")
    counted = counted.na.fill(False, ["good", "toxic"])
    # Copies shrink to one row of each kind before all of a text meet. Those of the smallest id are originals.
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    by_id = counted.groupBy("print", "doc_id", *KINDS).agg(F.count(F.lit(1)).alias("n"))
    by_kind = by_id.groupBy("print", *KINDS).agg(F.sum("n").alias("n"), F.min(order).alias("own"), F.min_by("n", order).alias("n_own"))
    by_text = by_kind.groupBy("print").agg(F.min("own").alias("first"), F.collect_list(F.struct(*KINDS, "n", "own", "n_own")).alias("kinds"))
    kinds = by_text.select("first", F.inline("kinds")).withColumn("originals", F.expr("if(own = first, n_own, 0)"))
    return kinds.select("part", "good", "toxic", F.expr(f"inline(array(struct(failed, originals as n), struct(failed + {1 << 4} as failed, n - originals as n)))")).groupBy(*KINDS).agg(F.sum("n").alias("n"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: documents kept after it, removed by it, failing its filter but
    removed before (``redundant``), failing no other (``unique_fails``), good and toxic ones removed by it, and the
    filter's removals summed over all orders (``shapley``). Parts have all rows, zeros included."""
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = ", ".join(f"struct('{''.join(order)}' as filter_order, {i + 1} as step, {bit[f]} as own, {sum(bit[x] for x in order[:i])} as before)"
                      for order in permutations(FILTERS) for i, f in enumerate(order))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "n")).alias("kinds"))
    number = lambda test, n="x.n": F.expr(f"aggregate(kinds, 0L, (sum, x) -> sum + if({test}, {n}, 0L))")
    removed = "(x.failed & own) > 0 and (x.failed & before) = 0"
    # Of the orders, a filter comes first among the k filters that a document fails in one of k.
    orders = len(list(permutations(FILTERS)))
    return parts.select("part", "kinds", F.expr(f"inline(array({steps}))")).select(
        "part", "filter_order", "step", number("(x.failed & (own | before)) = 0").alias("kept"), number(removed).alias("removed"),
        number("(x.failed & own) > 0 and (x.failed & before) > 0").alias("redundant"), number("x.failed = own").alias("unique_fails"),
        number(f"{removed} and x.good").alias("good_lost"), number(f"{removed} and x.toxic").alias("toxic_lost"),
        number("(x.failed & own) > 0", f"x.n * {orders} div bit_count(x.failed)").alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all orders over the whole ``documents`` table, by language."""
    return audit_orders(filter_counts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")))
