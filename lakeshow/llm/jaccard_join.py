"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Every document becomes a set of shingles in one global order: most frequent first, then by
hash. Similar sets must share some of their last, rarest elements, as only so many may be
missing, so candidates meet on those. Bounds from how many are shared and how many elements are
left behind a shared one discard most, and so does a small sketch of each set, in which two sets
differ in at most as many bits as in elements. The others are verified in a prefix tree: the ordered
sets compared with one leader are walked in tree order, sets with the same beginning share the
overlap counted for it, and a branch is left as soon as the elements remaining below it cannot
reach the overlap needed.

Groups of copies cost no quadratic work. Equal sets count once. Where many sets share an
element, each is first compared with a few leaders; only sets still apart afterwards are compared
with each other. The order comes from counts of frequent shingles; any order gives the same
result, so those counts may be incomplete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshow.llm.components import components
from lakeshow.llm.scratch import save
from lakeshow.llm.shingles import mix, shingle_rows

PERCENT = 75
ORDERED = 1 << 18  # frequent shingles with a place of their own in the global order
ALL_PAIRS = 16  # sets sharing an element that are all compared at once
LEADERS = 10  # of more sets, those that all others are compared with first
SALTED = 100_000  # sets sharing an element that one task takes
SHARE = 12  # similar sets have at least one in so many of their elements in common among the rarest
ELEMENTS = pa.schema([("e", pa.int64()), ("salt", pa.int32()), ("k", pa.int64()), ("n", pa.int32()), ("place", pa.int32()), ("spread", pa.bool_())])


def _fingerprint(hashes: np.ndarray) -> int:
    """A 64-bit key of a set: equal sets have equal keys."""
    if not len(hashes):
        return 0
    return int(mix(hashes.sum(dtype=np.uint64, keepdims=True) * np.uint64(3) ^ np.bitwise_xor.reduce(hashes))[0].view(np.int64))


def sketch(hashes: np.ndarray) -> bytes:
    """One bit for each group of hashes: whether the set holds an odd number of them. There are
    at least two bits for each element, and a power of two, so that sketches can be folded."""
    bits = max(512, 1 << (2 * len(hashes)).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound, from two sketches, of how many elements only one of the sets holds."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum())


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values in a sorted array."""
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return start, np.diff(np.append(start, len(values)))


def _summaries(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its set's size, fingerprint and sketch; per batch, without an id, the shingles that
    many different sets of the batch hold, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, sketches, sets = [], [], [], {}
            for hashes in shingle_rows(batch.column(1), words):
                sizes.append(len(hashes))
                prints.append(_fingerprint(hashes))
                sketches.append(sketch(hashes))
                sets[prints[-1]] = hashes
            every = np.sort(np.concatenate(list(sets.values()) or [np.zeros(0, np.uint64)]))
            start, count = _runs(every)
            many = count >= max(4, len(sets) // 500)
            ids = pa.concat_arrays([batch.column(0).cast(pa.int64()), pa.nulls(int(many.sum()), pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.concatenate([sizes, count[many]]).astype(np.int64)), pa.array(np.concatenate([np.array(prints, np.int64), every[start[many]].view(np.int64)])),
                 pa.array(sketches + [None] * int(many.sum()), pa.binary())], ["id", "n", "k", "sketch"])

    return run


def ordered_codes(hashes: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The set in global order: a rank byte (small: frequent) above 56 bits of hash, ascending."""
    ranks = np.full(len(hashes), 255, np.uint64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        found = frequent[at] == hashes
        ranks[found] = rank[at[found]]
    return np.sort((ranks << np.uint64(56)) | (hashes >> np.uint64(8)))


def _rare_elements(words: int, percent: int, frequent: np.ndarray, rank: np.ndarray, most: np.ndarray):
    """For each set, once per batch, its rarest elements with their place counted from the rarest:
    as many as similar sets may lack and a share more, so that similar sets have that share in
    common there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for hashes in shingle_rows(batch.column(0), words):
                if len(hashes) and (k := _fingerprint(hashes)) not in sets:
                    n = len(hashes)
                    sets[k] = n, ordered_codes(hashes, frequent, rank)[::-1][:n - -(-percent * n // 100) + 1 + n // SHARE]
            lengths = np.array([len(x) for _, x in sets.values()], np.int64)
            e = np.concatenate([x for _, x in sets.values()] or [np.zeros(0, np.uint64)])
            k = np.repeat(np.array(list(sets), np.int64), lengths)
            place = np.arange(len(e)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            salts = most[(e >> np.uint64(56)).astype(np.int64)]
            salt = (k & 0x7FFFFFFF) % salts
            n = np.repeat(np.array([n for n, _ in sets.values()], np.int32), lengths)
            yield pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)), pa.array(salt.astype(np.int32)), pa.array(k), pa.array(n), pa.array(place.astype(np.int32)), pa.array(salts > 1)], ELEMENTS.names)

    return run


def _partition(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of a whole partition of elements, sorted, each set once per element."""
    columns = [[np.zeros(0, kind.to_pandas_dtype())] for kind in ELEMENTS.types]
    for batch in batches:
        for kept, column in zip(columns, batch.columns):
            kept.append(column.to_numpy(zero_copy_only=False))
    out = [np.concatenate(x) for x in columns]
    columns.clear()  # one copy of a partition is enough
    order = np.lexsort((out[2], out[0]))
    for i, x in enumerate(out):
        out[i] = x[order]
    new = np.ones(len(order), bool)
    new[1:] = (out[0][1:] != out[0][:-1]) | (out[2][1:] != out[2][:-1])
    return [x[new] for x in out]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements that several sets hold; one spread over tasks may be shared elsewhere, whichever
    its salt is here."""
    columns = _partition(batches)
    if len(columns[0]):
        start, count = _runs(columns[0])
        keep = np.repeat(count > 1, count) | columns[5]
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], ELEMENTS.names)


def _meetings(percent: int):
    """In one partition: pairs of sets that share elements, with how many (``n``), how many they need
    and whether one leaves enough behind it; every pair of a few sets, or each set with the leaders
    of many. ``e`` is null there; other rows are the members of the latter with their element."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e, _, k, n, place, spread = _partition(batches)
        if not len(e):
            return
        start, count = _runs(e)
        length, at = np.repeat(count, count), np.arange(len(e)) - np.repeat(start, count)
        few = [np.flatnonzero((length <= ALL_PAIRS) & (at >= step)) for step in range(1, ALL_PAIRS)]
        a, b = np.concatenate([x - step for step, x in enumerate(few, 1)]), np.concatenate(few)
        fits = (100 + percent) * np.minimum(n[a] - place[a], n[b] - place[b]).astype(np.int64) >= percent * (n[a].astype(np.int64) + n[b])
        large = np.flatnonzero(length > ALL_PAIRS)
        chosen = np.concatenate([np.repeat(start + q, count)[large] for q in range(LEADERS)])
        leader, many = np.minimum(chosen, np.tile(large, LEADERS)), np.maximum(chosen, np.tile(large, LEADERS))
        leader, many = leader[leader < many], many[leader < many]
        near = 100 * np.minimum(n[leader], n[many]).astype(np.int64) >= percent * np.maximum(n[leader], n[many]).astype(np.int64)
        leader, many = leader[near], many[near]
        need = np.concatenate([1 + np.minimum(n[a], n[b]) // SHARE, np.zeros(len(many), np.int64)])
        pairs = np.stack([np.concatenate([k[a], k[leader]]), np.concatenate([k[b], k[many]]), need], 1)
        pairs, which, shared = np.unique(pairs, axis=0, return_inverse=True, return_counts=True) if len(pairs) else (pairs, np.zeros(0, np.int64), np.zeros(0, np.int64))
        fit = np.bincount(which.ravel(), np.concatenate([fits, np.ones(len(many))]), len(pairs)) > 0
        members = (length > ALL_PAIRS) | spread
        k, n, place = k[members], n[members], place[members]
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(e[members])]), pa.array(np.concatenate([pairs[:, 0], k])), pa.array(np.concatenate([pairs[:, 1], place])),
             pa.array(np.concatenate([shared, n]).astype(np.int32)), pa.array(np.concatenate([pairs[:, 2], 0 * n]).astype(np.int32)), pa.array(np.concatenate([fit, n > 0]))],
            ["e", "a", "b", "n", "need", "fits"])

    return run


def tree_overlaps(leader: np.ndarray, members: list[np.ndarray], percent: int) -> list[bool]:
    """Which ``members`` reach the similarity with ``leader``; all in global order."""
    inside, linked = np.sort(leader), [False] * len(members)
    path, counted = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for i in sorted(range(len(members)), key=lambda i: members[i].astype(">u8").tobytes()):
        own = members[i]
        both = min(len(path), len(own))
        apart = np.flatnonzero(path[:both] != own[:both])
        shared = int(apart[0]) if len(apart) else both
        # 100 * overlap >= percent * union, with union = both sizes - overlap
        need = -(-percent * (len(leader) + len(own)) // (100 + percent))
        path, counted = path[:shared], counted[:shared + 1]
        if counted[-1] + len(own) - shared < need:
            continue
        rest = own[shared:]
        at = np.minimum(np.searchsorted(inside, rest), len(inside) - 1)
        path, counted = own, np.concatenate([counted, counted[-1] + np.cumsum(inside[at] == rest)])
        linked[i] = bool(counted[-1] >= need)
    return linked


def _near_sketches(percent: int):
    """Candidate pairs whose sketches leave the similarity possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # 100 * overlap >= percent * union bounds the elements that only one set holds.
            most = (100 - percent) * batch.column(2).to_numpy() // (100 + percent)
            apart = [least_difference(a.as_py(), b.as_py()) for a, b in zip(batch.column(3), batch.column(4))]
            yield batch.select([0, 1]).filter(pa.array(np.array(apart, np.int64) <= most))

    return run


class Forest:
    """Groups of nodes joined so far; only links between different groups are worth keeping."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    def join(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` were apart; they are together now."""
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b


def _verify(percent: int):
    """Links among candidate pairs, whose rows come in runs of one leader. Of the links in one task
    only as many are kept as hold its groups together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            keep = np.zeros(len(a), bool)
            for start, count in zip(*_runs(a)):
                # Members already in the leader's group have nothing to add.
                open_ = [i for i in range(start, start + count) if forest.root(int(a[i])) != forest.root(int(b[i]))]
                if not open_:
                    continue
                leader = np.frombuffer(batch.column(2)[int(start)].as_buffer(), np.uint64)
                members = [np.frombuffer(batch.column(3)[i].as_buffer(), np.uint64) for i in open_]
                for i, linked in zip(open_, tree_overlaps(leader, members, percent)):
                    keep[i] = linked and forest.join(int(a[i]), int(b[i]))
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    return run


def _sets(texts: DataFrame, wanted: DataFrame, summary: DataFrame, words: int, frequent: np.ndarray, rank: np.ndarray) -> DataFrame:
    """The ordered set of each wanted key, from one text that has it."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(shingle_rows(batch.column(0), words))
            yield pa.RecordBatch.from_arrays([pa.array([_fingerprint(x) for x in rows], pa.int64()), pa.array([ordered_codes(x, frequent, rank).tobytes() for x in rows], pa.binary())], ["k", "elements"])

    ids = summary.join(wanted, "k", "left_semi").groupBy("k").agg(F.min("id").alias("id")).select("id")
    return save(texts.join(ids, "id", "left_semi").select("text").mapInArrow(build, "k long, elements binary"), "elements")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id reachable
    through pairs of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A document of fewer than ``words`` words has its whole sequence as one shingle. Null, empty and
    blank texts have no shingles and stand alone. Rows without an id are left out; repeated rows
    come back as often. Other columns are not looked at."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    seen = save(texts.mapInArrow(_summaries(words), "id long, n long, k long, sketch binary"), "sets")
    summary = seen.where("id is not null")
    top = seen.where("id is null").groupBy("k").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "k").limit(ORDERED).toPandas()
    frequent, count = top["k"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    by = np.argsort(frequent)
    frequent, rank = frequent[by], (254 - np.minimum(253, 6 * np.log2(np.maximum(count[by], 1)))).astype(np.uint64)
    most = np.maximum(1, np.ceil(2.0 ** ((255 - np.arange(256)) / 6) / SALTED)).astype(np.int64)

    elements = "e long, salt int, k long, n int, place int, spread boolean"
    rare = texts.select("text").mapInArrow(_rare_elements(words, percent, frequent, rank, most), elements)
    shared = save(rare.repartition("e", "salt").mapInArrow(_shared, elements), "shared")
    # A partner may be smaller by the threshold, and then needs fewer elements in common.
    able = shared.groupBy("k").agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("size")).where(f"shared >= 1 + floor(floor({percent} * size / 100) / {SHARE})")
    able = save(able.select("k"), "able")
    sketches = save(summary.join(able, "k", "left_semi").dropDuplicates(["k"]).select("k", "n", "sketch"), "sketches")
    able = shared.join(able, "k", "left_semi").select(*ELEMENTS.names)
    met = save(able.repartition("e", "salt").mapInArrow(_meetings(percent), "e long, a long, b long, n int, need int, fits boolean"), "meetings")
    many = met.where("e is not null").select("e", F.col("a").alias("k"), "n", F.col("b").alias("place"))
    # Leaders of an element that was spread over tasks meet each other's leader here.
    first = many.groupBy("e").agg(F.min("k").alias("a"))
    across = many.groupBy("e", F.pmod("k", F.lit(64)).alias("part")).agg(F.min("k").alias("b")).join(first, "e").where("a <> b").select("a", "b")
    pairs = met.where("e is null").groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("need").alias("need"), F.max("fits").alias("fits")).where("fits")
    # Elements of many sets weren't counted: two sets have at most as many in common as either holds.
    for side in ("a", "b"):
        pairs = pairs.join(many.groupBy(F.col("k").alias(side)).agg(F.count(F.lit(1)).alias(f"more_{side}")), side, "left")
    pairs = pairs.where("n + coalesce(if(more_a < more_b, more_a, more_b), 0) >= need").select("a", "b")
    pairs = save(pairs.unionByName(across).distinct(), "pairs")

    def links(pairs: DataFrame) -> DataFrame:
        for side in ("b", "a"):
            pairs = pairs.join(sketches.select(F.col("k").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
        near = pairs.select("a", "b", F.expr("n_a + n_b"), "sketch_a", "sketch_b").mapInArrow(_near_sketches(percent), "a long, b long")
        near = save(near, "near")
        elements_of = _sets(texts, near.select(F.explode(F.array("a", "b")).alias("k")).distinct(), summary, words, frequent, rank)
        # All pairs of one member meet in one task, sorted by leader: there most links of a member are spared.
        rows = near.join(elements_of.select(F.col("k").alias("a"), F.col("elements").alias("leader")), "a")
        rows = rows.join(elements_of.select(F.col("k").alias("b"), F.col("elements").alias("member")).hint("merge"), "b")
        rows = rows.select("a", "b", "leader", "member").sortWithinPartitions("a")
        return save(rows.mapInArrow(_verify(percent), "a long, b long"), "links")

    found = links(pairs)
    label = components(found)
    # Sets that share a frequent element but are still apart: all such pairs are compared.
    placed = many.join(label.withColumnRenamed("node", "k"), "k", "left").select("e", "k", "n", "place", F.coalesce("component", "k").alias("c"))
    split = placed.groupBy("e").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low <> high").select("e")
    placed = save(placed.join(split, "e", "left_semi"), "apart")
    largest = placed.groupBy("e", "c").count().groupBy("e").agg(F.max_by("c", F.struct("count", "c")).alias("main"))
    others = placed.join(largest, "e").where("c <> main").select("e", F.col("k").alias("x"), F.col("n").alias("nx"), F.col("place").alias("px"), F.col("c").alias("cx"))
    rest = others.join(placed, "e").where(f"cx <> c and least(n - place, nx - px) * {100 + percent} >= {percent} * (n + nx)")
    rest = save(rest.select(F.least("x", "k").alias("a"), F.greatest("x", "k").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"), "pairs")
    if rest.limit(1).count():
        found = found.unionByName(links(rest))
        label = components(found)

    classes = summary.where("n > 0").groupBy("k").agg(F.min("id").alias("id"))
    classes = classes.join(label.withColumnRenamed("node", "k"), "k", "left").select("k", "id", F.coalesce("component", "k").alias("c"))
    smallest = classes.groupBy("c").agg(F.min("id").alias("component_id"))
    classes = classes.join(smallest, "c").select("k", "component_id")
    return summary.join(classes, "k", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_components(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
