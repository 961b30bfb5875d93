"""Text quality from trusted good documents and unlabelled ones.

Bad documents come in ever new forms, so the model learns from positives and unlabelled text
only. Its risk is the unbiased estimate built from the class prior, and the part that stands
for the unseen negatives is kept from falling below zero, where a model would only be fitting
noise. Scores are probabilities of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.llm.scratch import small_batches
from lakeshow.llm.shingles import mix, slices, text_bytes, word_hashes

SAMPLE = 20_000  # trusted and unlabelled texts each that a model learns from
ACCEPTED = 0.3
AT_ONCE = 1 << 20  # bytes of text that become features at once
STATISTICS = 8
ROWS_AT_ONCE, COLUMNS_AT_ONCE = 1024, 16  # of features that are scaled and averaged at once


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """One row of features per text, in blocks: the share of each byte value (square roots) and
    statistics of its words and lines. Null counts as empty."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets, AT_ONCE):
        own, rows = offsets[first:last + 1], last - first
        hashes, start, end, before = word_hashes(data, own)
        size, words = np.diff(own), np.diff(before)
        counts = np.zeros(rows * 256)
        for at in range(int(own[0]), int(own[-1]), AT_ONCE):  # more than one stretch only within a long text
            row = np.repeat(np.arange(rows) * 256, np.diff(np.clip(own, at, at + AT_ONCE)))
            counts += np.bincount(row + data[at:min(at + AT_ONCE, int(own[-1]))], minlength=len(counts))
        counts = counts.reshape(rows, 256)
        of = np.repeat(np.arange(rows, dtype=np.int32), words)
        share = lambda flags, by=of: np.bincount(by, flags, rows) / np.maximum(1, words)
        again = np.zeros(len(hashes), np.int8)
        again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
        distinct = np.zeros(rows)
        if len(hashes):
            _, at = np.unique(mix(hashes + mix(of.astype(np.uint64))), return_index=True)
            distinct = np.bincount(of[at], minlength=rows)
        length = end - start
        yield np.column_stack([
            np.sqrt(counts / np.maximum(1, size)[:, None]), np.log1p(size), np.log1p(words), share(again),
            distinct / np.maximum(1, np.sqrt(words) * 8), distinct / np.maximum(1, words), share(length) / 8, share(length < 2), counts[:, 10] / np.maximum(1, words)]).astype(np.float32)


def _mean_and_spread(*features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each column over all rows, a few columns at a time."""
    found = []
    for at in range(0, features[0].shape[1], COLUMNS_AT_ONCE):
        block = np.concatenate([x[:, at:at + COLUMNS_AT_ONCE] for x in features])
        found.append((block.mean(0), block.std(0) + 1e-3))
    return tuple(map(np.concatenate, zip(*found)))


class PositiveUnlabelled:
    """A logistic model fitted to the non-negative positive-unlabelled risk."""

    def __init__(self, prior: float, steps: int = 1500, batch: int = 2048, rate: float = 0.02, decay: float = 1e-4, seed: int = 1):
        self.prior, self.steps, self.batch, self.rate, self.decay, self.seed = prior, steps, batch, rate, decay, seed

    def fit(self, good: np.ndarray, unlabelled: np.ndarray) -> PositiveUnlabelled:
        self.mean, self.scale = _mean_and_spread(good, unlabelled)
        good, unlabelled = self._inputs(good), self._inputs(unlabelled)
        random, w = np.random.default_rng(self.seed), np.zeros(good.shape[1])
        first, second, average = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
        sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        picked, p, u = (np.empty((self.batch, len(w)), kind) for kind in (good.dtype, float, float))
        for step in range(1, self.steps + 1):
            for x, chosen in ((good, p), (unlabelled, u)):
                chosen[:] = np.take(x, random.integers(0, len(x), self.batch), 0, picked, "clip")
            zp, zu = p @ w, u @ w
            negative = np.logaddexp(0, zu).mean() - self.prior * np.logaddexp(0, zp).mean()
            slope = u.T @ sigmoid(zu) / len(u) - self.prior * (p.T @ sigmoid(zp)) / len(p)
            gradient = slope - self.prior * (p.T @ sigmoid(-zp)) / len(p) if negative >= 0 else -slope
            gradient = gradient + self.decay * w
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
            w = w - self.rate * (1 - step / self.steps) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            if 2 * step > self.steps:
                average += w / (self.steps - self.steps // 2)
        self.weights = average
        return self

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        """Scaled features and a constant, as narrow as the features are: for all texts to learn from they take most
        of the memory."""
        inputs = np.ones((len(features), features.shape[1] + 1), features.dtype)
        for at in range(0, len(features), ROWS_AT_ONCE):
            inputs[at:at + ROWS_AT_ONCE, :-1] = np.clip((features[at:at + ROWS_AT_ONCE] - self.mean) / self.scale, -6, 6)
        return inputs

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._inputs(features).astype(float) @ self.weights, -30, 30)))


def held_out(id_col: str) -> F.Column:
    """A fifth of all ids, by checksum, whose labels are for testing alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def _features(texts: DataFrame, most: int) -> np.ndarray:
    """Features of at most ``most`` texts, picked by the hash of their id. Texts become features where
    they lie; only those are gathered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [x.tobytes() for block in text_features(batch.column(1)) for x in block]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], ["id", "features"])

    found = texts.select(F.col("doc_id").cast("string"), "text").mapInArrow(run, "id string, features binary")
    with small_batches(texts.sparkSession):
        column = found.orderBy(F.xxhash64("id"), "id").limit(most).select("features").toArrow().column(0)
    width = 256 + STATISTICS
    rows = np.empty((len(column), width), np.float32)
    at = 0
    for chunk in column.chunks:
        # The values lie one behind the other in the chunk's last buffer.
        if len(chunk):
            rows[at:at + len(chunk)] = np.frombuffer(chunk.buffers()[-1], np.float32, len(chunk) * width, 4 * width * chunk.offset).reshape(-1, width)
        at += len(chunk)
    return rows


class SamePrior:
    """Scores every text with the share of good documents, where none is known to learn from."""

    def __init__(self, prior: float):
        self.prior = prior

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.prior)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> PositiveUnlabelled | SamePrior:
    """A model from documents labelled good (``quality`` 1) and any others, held-out ids apart.
    The class prior is the share of good ones among the labels; without a good document it is every
    text's score, 0 if there are labels and 1, so that nothing is dropped, if there are none.
    Repeated rows count as often as they come; null texts count as empty, long ones whole."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where(~held_out("doc_id"))
    prior, rows = known.agg(F.avg("quality"), F.count(F.lit(1))).first()
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    # Only the sampled ids meet the texts: a fraction that yields the sample with room to spare.
    picked = known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id")
    good = _features(texts.join(F.broadcast(picked), "doc_id", "left_semi"), sample)
    if not len(good):
        return SamePrior(prior if rows else 1.0)
    ids = texts.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample)
    unlabelled = _features(texts.join(F.broadcast(ids), "doc_id", "left_semi"), sample)
    return PositiveUnlabelled(min(max(prior, 1 / rows), 1 - 1 / (rows + 1))).fit(good, unlabelled)


def score_quality(docs: DataFrame, model: PositiveUnlabelled | SamePrior, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 as column ``name``, which replaces one of that name. Null and
    empty texts have one too."""
    docs = docs.drop(name)
    names, at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(x) for x in text_features(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], [*names, name])

    return docs.mapInArrow(run, type(docs.schema)(docs.schema.fields[:]).add(name, "double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table from a model of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # Only the id and the score leave the text behind.
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
