"""Packing token sequences for training: documents go into as few sequences as possible.

Only a document longer than a sequence is cut. Pieces above a third of the capacity fit at most
twice into a sequence, so they are matched in pairs, the longest with the longest partner that
fits; smaller ones then fill the tightest gap that holds them. The plan is made from the number
of pieces of each length, at most ``capacity`` numbers however large the corpus, and each
piece finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshow.llm.scratch import save
from lakeshow.llm.word_tokens import WORD_TOKENIZER, WordEncoder

CAPACITY = 2048
END_OF_DOCUMENT = 0
NUMBERED_AT_ONCE = 1_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every document, an end id last, cut into pieces of at most ``capacity``: one
    row per piece with its number, the ids before it, its length, checksum and (``with_ids``) the
    ids as little-endian unsigned 32-bit numbers.

    Null and empty texts have the end id alone. Rows without an id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc, piece, start, len(own), zlib.crc32(own), own.tobytes() if with_ids else None))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]) if rows else pa.RecordBatch.from_pylist([], pa.schema([
                    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    return texts.mapInArrow(run, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go. Rows (length, number, sequence, offset): from that
    number on, up to the next row's, pieces go to consecutive sequences, at that offset."""
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    plan, used = [], 0
    gaps: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence, sequences

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, placed[length], sequence, offset))
        placed[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in open_:
                open_[gap] = []
                insort(gaps, gap)
            open_[gap].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner == longest and left[longest] < 2:
            at -= 1
            partner = large[at] if at >= 0 else None
        count = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        put(longest, count, used, 0)
        if partner is not None:
            put(partner, count, used, longest)
        leave(capacity - longest - (partner or 0), used, count)
        used += count
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left[length] // (capacity // length))
                leave(capacity, used, new)
                used += new
                continue
            gap = gaps[at]
            sequence, count = open_[gap].pop()
            if not open_[gap]:
                del open_[gap], gaps[at]
            taken = min(count, left[length])
            put(length, taken, sequence, capacity - gap)
            leave(gap, sequence + taken, count - taken)
            leave(gap - length, sequence, taken)
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length from 1 to ``capacity``, other columns) with the
    ``sequence_id`` that each goes to and its ``offset`` there; sequences have no gaps."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    # Numbers within a length: a common length is numbered in parts, which are then put in a row.
    parts = 1 + sum(counts.values()) // NUMBERED_AT_ONCE
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = pieces.groupBy("length", "_part").count().select(
        "length", "_part", (F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("_within", within).join(before, ["length", "_part"]).withColumn("_number", F.col("_before") + F.col("_within") - 1)
    # The plan has a few rows for each length, whatever the number of pieces. Ids stay in their row.
    ends = np.append(plan[1:, 1], 0)
    ends[np.append(plan[1:, 0] != plan[:-1, 0], True)[:len(ends)]] = 1 << 62
    steps = pieces.sparkSession.createDataFrame(
        [(int(n), int(first), int(end), int(sequence), int(offset)) for (n, first, sequence, offset), end in zip(plan, ends)],
        "_length long, _first long, _end long, _sequence long, _offset long")
    kept = [c for c in pieces.columns if c != "_part"]
    placed = numbered.join(F.broadcast(steps), (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end")))
    return placed.select(*kept, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), F.col("_offset").alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the ``documents`` table lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = document_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, with_ids=False)
    return pack(save(pieces.drop("ids"), "pieces"))
