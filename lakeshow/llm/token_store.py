"""Token ids on disk as wavelet matrices, one per shard, in ascending order of document.

A wavelet matrix keeps a sequence of ids as bit planes, the highest bit first; each plane's
order puts the zeros of the plane before it in front of its ones. With the ones counted per
block, any id is read, counted up to a position, or found by occurrence in one step per plane,
without unpacking the shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from lakeshow.llm.scratch import scratch_dir
from lakeshow.llm.word_tokens import WORD_TOKENIZER, WordEncoder

END_OF_DOCUMENT = 1
SHARD_TOKENS = 2_000_000
BLOCK = 64  # bytes of a plane for each count of ones
SHARDS = "part int, shard int, n long, bits int, doc_id array<long>, n_tokens array<long>, planes binary"


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, n: int):
        """``planes``: packed bits, a row per bit of the ids, the highest first."""
        self.planes, self.n = planes, n
        self.ones = None

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = np.zeros((bits, -(-len(ids) // 8)), np.uint8)
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits):
            one = (ids & ids.dtype.type(1 << (bits - 1 - level))) != 0
            planes[level] = np.packbits(one)
            ids = np.concatenate([ids[~one], ids[one]])
        return cls(planes, len(ids))

    def tobytes(self) -> bytes:
        return self.planes.tobytes()

    @classmethod
    def frombytes(cls, data: memoryview | bytes, bits: int, n: int) -> WaveletMatrix:
        return cls(np.frombuffer(data, np.uint8).reshape(bits, -(-n // 8)), n)

    def all(self) -> np.ndarray:
        """Every id in order, unpacked plane by plane from the last."""
        bits = len(self.planes)
        ids = np.zeros(self.n, np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.n).view(bool)
            zeros = self.n - int(np.count_nonzero(one))
            above = np.empty_like(ids)
            above[~one] = ids[:zeros]
            above[one] = ids[zeros:] | ids.dtype.type(1 << (bits - 1 - level))
            ids = above
        return ids

    def _count(self) -> None:
        if self.ones is None:
            each = np.bitwise_count(self.planes).astype(np.int64)
            blocks = np.add.reduceat(each, np.arange(0, each.shape[1], BLOCK), 1) if each.shape[1] else each
            self.ones = np.concatenate([np.zeros((len(each), 1), np.int64), np.cumsum(blocks, 1)], 1)

    def _rank1(self, level: int, i: int) -> int:
        """Ones of a plane before position ``i``."""
        self._count()
        block = i // (8 * BLOCK)
        rest = self.planes[level, block * BLOCK:i // 8]
        last = int(self.planes[level, i // 8]) >> (8 - i % 8) if i % 8 else 0
        return int(self.ones[level, block]) + int(np.bitwise_count(rest).sum()) + last.bit_count()

    def _zeros(self, level: int) -> int:
        self._count()
        return self.n - int(self.ones[level, -1])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        out = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, i // 8]) >> (7 - i % 8) & 1
            ones = self._rank1(level, i)
            i = self._zeros(level) + ones if bit else i - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, start), self._rank1(level, end)
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = (self._zeros(level) + a, self._zeros(level) + b) if bit else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``."""
        start, end = self._range(token, self.n if end is None else end)
        return end - start

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) bit of that value in a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._rank1(level, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > k else (middle + 1, high)
        return low

    def find(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``."""
        start, end = self._range(token, self.n)
        if not 0 <= k < end - start:
            raise IndexError(k)
        i = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, bit, i - self._zeros(level) if bit else i)
        return i


def write_tokens(docs: DataFrame, path: str, tokenizer: str, bits: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append an end id, and write shards in ascending order of id to ``path``.

    Null and empty texts have the end id alone; repeated ids keep a place for each row. Rows
    without an id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = WordEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        docs_, parts, held = [], [], 0

        def full() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(parts), bits)
            row = {"part": part, "shard": shard, "n": matrix.n, "bits": bits, "doc_id": docs_, "n_tokens": [len(x) for x in parts], "planes": matrix.tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n", pa.int64()), ("bits", pa.int32()), ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("planes", pa.binary())]))

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                docs_.append(doc)
                parts.append(np.append(ids, END_OF_DOCUMENT).astype(np.uint16 if bits <= 16 else np.uint32))
                held += len(ids) + 1
                if held >= SHARD_TOKENS:
                    yield full()
                    docs_, parts, held, shard = [], [], 0, shard + 1
        if parts:
            yield full()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, SHARDS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document, in the order written: ``start`` (ids before it in all shards), ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit."""
    return _read(spark, path, "ids binary", lambda ids: ids.tobytes(), pa.binary())


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the crc32 of those bytes instead."""
    return _read(spark, path, "ids_crc32 long", zlib.crc32, pa.int64())


def _read(spark: SparkSession, path: str, column: str, value, kind: pa.DataType) -> DataFrame:
    shards = spark.read.schema(SHARDS).parquet(path)
    # A row per shard, and so few: their sizes give each shard's first position.
    before = shards.select("part", "shard", (F.sum("n").over(Window.orderBy("part", "shard")) - F.col("n")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                before, n, bits = (batch.column(k)[i].as_py() for k in ("before", "n", "bits"))
                ids = WaveletMatrix.frombytes(batch.column("planes")[i].as_buffer(), bits, n).all()
                doc, lengths = (batch.column(k)[i].values.to_numpy() for k in ("doc_id", "n_tokens"))
                ends = np.cumsum(lengths)
                found = [value(ids[a:b].astype("<u4")) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(before + ends - lengths), pa.array(lengths), pa.array(found, kind)], ["doc_id", "start", "n_tokens", "value"])

    return shards.join(before, ["part", "shard"]).select("before", "n", "bits", "doc_id", "n_tokens", "planes").mapInArrow(run, f"doc_id long, start long, n_tokens long, {column}")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table encoded, written as wavelet shards and read back: each document's
    place, length and checksum there."""
    path = scratch_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return read_checksums(spark, path)
