"""Removal of lines that several documents share, kept reversible as documents come and go.

An index holds, for every line of some length, which documents hold it: an exact log of
references, +1 for an inserted document and -1 for a deleted one. Beside it lie cuckoo filters
with the lines that at least two documents hold, in shards by the lines' hashes. Lines of documents
meet the filter of their shard, and only those that it may hold are looked up in the log. Unlike a
Bloom filter they forget a line again when deletions leave it with a single document, which then gets
it back. A filter that is full is built anew from the log at a greater size, and the number of shards
grows with the log, so that each stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.llm.scratch import save
from lakeshow.operators.storage import scratch_dir
from lakeshow.operators.skew import SALT, replicate_rows, salt_plan, salt_rows

SHORTEST = 10
SHARD_LINES = 500_000  # references for each shard of the filters, up to twice as many
SPACE = b"\t\n\x0b\x0c\r "
LINES = "key binary, doc_id long"
FILTERS = "shard long, cells binary"


class CuckooFilter:
    """A set of 64-bit hashes with false positives (about 1 in 8,000) that can forget members."""

    SLOTS, KICKS = 4, 200

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, self.SLOTS)

    @classmethod
    def of(cls, values: np.ndarray) -> CuckooFilter:
        """A filter of these hashes with room for more."""
        size = 1 << max(4, int(len(values) / cls.SLOTS / 0.9).bit_length())
        while True:
            new = cls(np.zeros(size * cls.SLOTS, np.uint16))
            if all(map(new.add, values.tolist())):
                return new
            size *= 2

    @staticmethod
    def _other(bucket, mark, size: int):
        return bucket ^ (mark * 0x5BD1E995 & size - 1)

    def add(self, value: int) -> bool:
        """False if there is no room: some member is lost then, and the filter must be built anew."""
        cells = self.cells
        moving, here = (value >> 48) % 65535 + 1, value & len(cells) - 1
        for turn in range(self.KICKS):
            for bucket in (here, self._other(here, moving, len(cells))):
                free = np.flatnonzero(cells[bucket] == 0)
                if len(free):
                    cells[bucket, free[0]] = moving
                    return True
            slot = turn % self.SLOTS
            cells[bucket, slot], moving = moving, int(cells[bucket, slot])
            here = self._other(bucket, moving, len(cells))
        return False

    def remove(self, value: int) -> None:
        """Forget a member. Others with the same mark and buckets have marks of their own there."""
        mark, here = (value >> 48) % 65535 + 1, value & len(self.cells) - 1
        for bucket in (here, self._other(here, mark, len(self.cells))):
            found = np.flatnonzero(self.cells[bucket] == mark)
            if len(found):
                self.cells[bucket, found[0]] = 0
                return

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of many hashes may be members."""
        mark = ((hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.int64)
        here = (hashes & np.uint64(len(self.cells) - 1)).astype(np.int64)
        other = self._other(here, mark, len(self.cells))
        return (self.cells[here] == mark[:, None]).any(1) | (self.cells[other] == mark[:, None]).any(1)


def line_keys(text: bytes) -> list[bytes | None]:
    """The key of each line of a text: a hash of the line without outer white space, A-Z as a-z.
    Lines with fewer than SHORTEST characters then have none."""
    lines = [x.strip(SPACE) for x in text.lower().split(b"\n")]
    return [hashlib.blake2b(x, digest_size=16).digest() if len(x) >= 4 * SHORTEST or len(x) >= SHORTEST and len(x.decode()) >= SHORTEST else None for x in lines]


def _hashes(rows: pa.Table) -> np.ndarray:
    return rows.column("hash").to_numpy().view(np.uint64)


def _stored(shard: int, filter_: CuckooFilter | None) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int64()), "cells": pa.array([filter_ and filter_.cells.tobytes()], pa.binary())})


def _build(key: tuple, rows: pa.Table) -> pa.Table:
    return _stored(key[0].as_py(), CuckooFilter.of(_hashes(rows)))


def _apply(key: tuple, moves: pa.Table, old: pa.Table) -> pa.Table:
    """A shard's filter after lines became shared (+1) or no longer are (-1); NULL if they don't fit."""
    if not moves.num_rows:
        return old
    if not old.num_rows:
        return _stored(key[0].as_py(), CuckooFilter.of(_hashes(moves)))
    filter_, hashes, change = CuckooFilter(np.frombuffer(old.column("cells")[0].as_py(), np.uint16).copy()), _hashes(moves), moves.column("change").to_numpy()
    for value in hashes[change < 0].tolist():
        filter_.remove(value)
    return _stored(key[0].as_py(), filter_ if all(map(filter_.add, hashes[change > 0].tolist())) else None)


def _possible(key: tuple, lines: pa.Table, filters: pa.Table) -> pa.Table:
    """The lines that their shard's filter may hold."""
    if not (lines.num_rows and filters.num_rows):
        return lines.select(["key", "doc_id"]).slice(0, 0)
    filter_ = CuckooFilter(np.frombuffer(filters.column("cells")[0].as_py(), np.uint16))
    return lines.select(["key", "doc_id"]).filter(pa.array(filter_.holds(_hashes(lines))))


class LineIndex:
    """References and filters in a folder of their own under ``path``."""

    def __init__(self, spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text", shard_lines: int = SHARD_LINES):
        self.spark, self.path, self.id, self.text = spark, path, id_col, text_col
        self.shard_lines, self.shards, self.logged = shard_lines, 0, 0
        self.updates: list[DataFrame] = []
        self.filters: DataFrame | None = None

    def _texts(self, docs: DataFrame) -> DataFrame:
        return docs.select(F.col(self.id).cast("long").alias("doc_id"), F.coalesce(F.col(self.text), F.lit("")).cast("binary").alias("text"))

    def _keys(self, docs: DataFrame) -> DataFrame:
        """The distinct line keys of each document."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, ids = [], []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    own = [x for x in dict.fromkeys(line_keys(text.as_py())) if x]
                    keys += own
                    ids += [doc] * len(own)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

        return self._texts(docs).where("doc_id is not null").mapInArrow(run, LINES)

    def _sharded(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the hash of their key, whose middle bits give the shard."""
        return rows.withColumn("hash", F.xxhash64("key")).withColumn("shard", F.shiftrightunsigned("hash", 24).bitwiseAND(self.shards - 1))

    def references(self) -> DataFrame:
        """Documents now holding each line."""
        log = self.updates[0]
        for update in self.updates[1:]:
            log = log.unionByName(update)
        return log.groupBy("key", "doc_id").agg(F.sum("change").alias("held")).where("held > 0").drop("held")

    def shared(self) -> DataFrame:
        """Lines that at least two documents hold, with the smallest id among them."""
        return self.references().groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1")

    def _update(self, change: DataFrame) -> None:
        touched = change.select("key").distinct()
        before = self.shared().join(touched, "key", "left_semi").select("key", F.lit(-1).alias("change")) if self.updates else None
        self.updates.append(change)
        self.logged += change.count()
        if self.logged > self.shard_lines * self.shards:
            self.shards = 1 << (self.logged // self.shard_lines).bit_length()
            self.filters = save(self._sharded(self.shared()).select("hash", "shard").groupBy("shard").applyInArrow(_build, FILTERS), "filters")
            return
        after = self.shared().join(touched, "key", "left_semi").select("key", F.lit(1).alias("change"))
        moves = after.unionByName(before).groupBy("key").agg(F.sum("change").alias("change")).where("change <> 0")
        moves = self._sharded(moves).select("hash", "change", "shard")
        new = save(moves.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(_apply, FILTERS), "filters")
        full = new.where("cells is null").select("shard")
        again = self._sharded(self.shared()).select("hash", "shard").join(full, "shard", "left_semi").groupBy("shard").applyInArrow(_build, FILTERS)
        self.filters = save(new.where("cells is not null").unionByName(again), "filters") if full.limit(1).count() else new

    def insert(self, docs: DataFrame) -> None:
        """Take in documents whose ids the index doesn't hold yet."""
        self._update(self._log(self._keys(docs).distinct(), 1))

    def delete(self, ids: DataFrame) -> None:
        """Forget the documents with these ids (a column named as the id column)."""
        gone = ids.select(F.col(self.id).cast("long").alias("doc_id")).distinct()
        self._update(self._log(self.references().join(gone, "doc_id", "left_semi"), -1))

    def _log(self, rows: DataFrame, change: int) -> DataFrame:
        path = f"{self.path}/references-{len(self.updates)}"
        rows.select("key", "doc_id", F.lit(change).alias("change")).write.parquet(path)
        return self.spark.read.parquet(path)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with each shared line left only in the document of smallest id that holds it,
        and ``n_lines`` (before) and ``n_dropped``, which replace columns of those names. Null and empty texts are one empty line; rows
        without an id keep all lines."""
        lines = save(self._sharded(self._keys(docs)), "lines")
        # A line that many documents hold makes its shard a hot one: its rows are dealt to several copies of the filter.
        hot = salt_plan(lines.groupBy("shard").agg(F.count(F.lit(1)).alias("n")), ["shard"], "n")
        lines = salt_rows(lines, hot, ["shard"], ["doc_id"]).groupBy("shard", SALT)
        possible = lines.cogroup(replicate_rows(self.filters, hot, ["shard"]).groupBy("shard", SALT)).applyInArrow(_possible, LINES)
        extra = possible.join(self.shared(), "key").where("doc_id <> first").groupBy("doc_id").agg(F.collect_set("key").alias("_keys"))
        docs = docs.drop("n_lines", "n_dropped")
        schema = docs.schema
        columns, at = docs.columns, docs.columns.index(self.text)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, before, dropped = [], [], []
                for text, keys in zip(pc.fill_null(batch.column(at), ""), batch.column(len(columns)).to_pylist()):
                    raw = text.as_py().encode()
                    before.append(raw.count(b"\n") + 1)
                    if keys:
                        gone = set(keys)
                        kept = [x for x, key in zip(raw.split(b"\n"), line_keys(raw)) if key not in gone]
                        dropped.append(before[-1] - len(kept))
                        raw = b"\n".join(kept)
                    else:
                        dropped.append(0)
                    texts.append(raw.decode())
                out = list(batch.columns[:len(columns)])
                out[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*out, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], [*columns, "n_lines", "n_dropped"])

        joined = docs.join(extra.withColumnRenamed("doc_id", "_doc"), F.col(self.id) == F.col("_doc"), "left").select(*[docs[c] for c in columns], "_keys")
        return joined.mapInArrow(run, type(schema)(schema.fields[:]).add("n_lines", "long").add("n_dropped", "long"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` put into a new index and cleaned by it."""
    index = LineIndex(docs.sparkSession, scratch_dir(docs.sparkSession, "line-index"))
    index.insert(docs)
    return index.clean(docs)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left in each document of the ``documents`` table, as counts and a checksum."""
    kept = without_shared_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
