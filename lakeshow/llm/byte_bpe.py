"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel.

A long text is cut into overlapping windows that are pre-tokenised apart. A window may begin
inside a pre-token, but once it and the window before it agree on a boundary in their overlap
they agree on all that follow, so the text is cut there and the pieces are encoded. Texts
without such a boundary in some overlap (one word longer than it, say) are encoded in one
piece. Decoding puts the tokens' bytes together.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from lakeshow.llm.scratch import save

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 32_768
OVERLAP = 1_024
ENCODED = "doc_id long, row long, piece int, ids binary"


@cache
def _encoding(path: str):
    """The encoding of a rank file and each token's bytes, kept between tasks."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), tokens


def boundaries(text: str, at_end: bool) -> list[int]:
    """Ends of the pre-tokens of ``text`` at which it may be cut: not behind white space, as its
    split depends on what follows, and not at the end of the text unless that is the real end."""
    return [m.end() for m in regex.finditer(SPLIT, text) if not text[m.end() - 1].isspace() and (at_end or m.end() < len(text))]


def encode_documents(docs: DataFrame, ranks: str, window: int = WINDOW, overlap: int = OVERLAP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text, in pieces: ``row`` tells the pieces of one long text from others of
    the same id (null: a text in one piece), ``piece`` is their order, ``ids`` little-endian
    unsigned 32-bit. Null and empty texts have no ids; rows without an id are left out."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id is not null")
    long = F.length("text") > window + overlap

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = _encoding(ranks)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [np.array(encoding.encode_ordinary(x), "<u4").tobytes() for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in ("doc_id", "row", "piece")), pa.array(ids, pa.binary())], ["doc_id", "row", "piece", "ids"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), (x.as_py() for x in batch.column(1))):
                starts = range(0, max(1, len(text) - overlap), window)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": [doc] * len(starts), "row": [row] * len(starts), "piece": pa.array(range(len(starts)), pa.int32()),
                    "last": [s + window + overlap >= len(text) for s in starts], "text": [text[s:s + window + overlap] for s in starts]})
                row += 1

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int32())
        for batch in batches:
            ends = [np.array(boundaries(x, last), np.int32) for x, last in zip(batch.column("text").to_pylist(), batch.column("last").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x[x <= overlap] for x in ends], kind), pa.array([x[x >= window] - window for x in ends], kind)], [*batch.schema.names, "head", "tail"])

    cut = "doc_id long, row long, piece int, last boolean, text string"
    parts = save(texts.where(long).mapInArrow(windows, cut).repartition("row", "piece").mapInArrow(edges, cut + ", head array<int>, tail array<int>"), "windows")
    order = Window.partitionBy("row").orderBy("piece")
    met = parts.select("row", "piece", "last", F.when(F.col("piece") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(order)))).alias("begin"))
    met = met.select("row", "piece", "begin", (F.lead("begin").over(order) + window).alias("end"), F.max(F.col("begin").isNull()).over(Window.partitionBy("row")).alias("apart"))
    pieces = parts.join(met, ["row", "piece"])
    cuts = pieces.where(~F.col("apart")).select("doc_id", "row", "piece", F.expr(f"substring(text, begin + 1, coalesce(end, {window + overlap}) - begin)").alias("text"))
    # Without a common boundary: the windows put together again.
    whole = pieces.where("apart").groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(F.struct("piece", F.when(F.col("last"), F.col("text")).otherwise(F.substring("text", 1, window)).alias("text")))).alias("w"))
    whole = whole.select("doc_id", "row", F.lit(0).alias("piece"), F.array_join("w.text", "").alias("text"))
    short = texts.where(~long).select("doc_id", F.lit(None).cast("long").alias("row"), F.lit(0).alias("piece"), "text")
    return short.mapInArrow(encode, ENCODED).unionByName(cuts.unionByName(whole).mapInArrow(encode, ENCODED))


def decode(ids: bytes, ranks: str) -> bytes:
    """The bytes that ids stand for."""
    tokens = _encoding(ranks)[1]
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def digests(encoded: DataFrame, ranks: str) -> DataFrame:
    """Per text: ``n_tokens``, the SHA-256 of its ids (decimal, one space between) and of the
    bytes they decode to. The pieces of a text are read one after the other, never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [str(i) for i in range(len(_encoding(ranks)[1]))]
        now, done = None, []

        def close() -> None:
            if now:
                done.append((now[0], now[2], now[3].hexdigest(), now[4].hexdigest()))

        def rows() -> pa.RecordBatch:
            out = [pa.array([x[k] for x in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))]
            done.clear()
            return pa.RecordBatch.from_arrays(out, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

        for batch in batches:
            for doc, row, ids in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "row", "ids"))):
                if now is None or row is None or row != now[1]:
                    close()
                    now = [doc, row, 0, hashlib.sha256(), hashlib.sha256()]
                numbers = np.frombuffer(ids, "<u4").tolist()
                if now[2] and numbers:
                    now[3].update(b" ")
                now[2] += len(numbers)
                now[3].update(" ".join(map(names.__getitem__, numbers)).encode())
                now[4].update(decode(ids, ranks))
            yield rows()
        close()
        yield rows()

    kind = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    long = encoded.where("row is not null").repartition("row").sortWithinPartitions("row", "piece")
    return encoded.where("row is null").mapInArrow(run, kind).unionByName(long.mapInArrow(run, kind))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of the ``documents`` table's ids and of the texts decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return digests(encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
