"""Repeated passages: runs of words that go through the same period at least four times.

Words become numbers, and all texts of a block one sequence, parted by numbers of their own. For
periods from B up to 2B, B being a power of two, the sequence is cut into blocks of B words. A run
of such a period wholly holds a block that occurs again between B and 2B words later. The sum of
squared differences between a block and each place of the following window is zero exactly there;
all sums of a window come from one convolution, computed with a number-theoretic transform in
whole numbers. Each distance found is then followed to both sides until the words differ.

Sums are taken modulo a prime, so a sum may seem zero that isn't, never the other way round; what
follows from such a place is too short to count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from lakeshow.llm.shingles import slices, text_bytes

REPEATS = 4  # a run is at least so many periods long; the search for blocks relies on it
SHORTEST = 6  # words
PRIME, GENERATOR = 15 * 2**27 + 1, 31  # transforms of up to 2**27 numbers
BASES = (1_234_567_891, 987_654_321)  # of the hashes that compare two stretches of words
RUNS = ArrayType(StructType().add("start", LongType()).add("length", LongType()).add("period", LongType()))
AT_ONCE = 1 << 18  # numbers transformed at once, if a single block has no more


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % PRIME])
    return out[:n]


def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half)


_kept_roots = lru_cache(maxsize=None)(_roots)


def _roots_of(half: int, inverse: bool) -> np.ndarray:
    return (_kept_roots if half <= AT_ONCE else _roots)(half, inverse)


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two, in bit-reversed order."""
    k, n = rows.shape
    half = n // 2
    while half:
        pairs = rows.reshape(k, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME * _roots_of(half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(k, n)


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are ``rows``."""
    k, n = rows.shape
    half = 1
    while half < n:
        pairs = rows.reshape(k, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots_of(half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], 2)
        half *= 2
    return rows.reshape(k, n) * np.uint64(pow(n, -1, PRIME)) % PRIME


def block_distances(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` words at ``starts`` occur again, from ``size`` up to twice as many words
    later: pairs of start and distance. The three blocks from each start on must lie in ``words``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first in range(0, len(starts), max(1, AT_ONCE // size)):
        at = starts[first:first + max(1, AT_ONCE // size), None]
        own = words[at + np.arange(size)].astype(np.uint64)
        after = words[at + size + np.arange(2 * size)].astype(np.uint64)
        turned = np.zeros_like(after)
        turned[:, 0], turned[:, size + 1:] = own[:, 0], own[:, :0:-1]
        products = restore(transform(turned) * transform(after) % PRIME)[:, :size]
        squares = np.zeros((len(at), 2 * size + 1), np.uint64)
        np.cumsum(after * after % PRIME, axis=1, out=squares[:, 1:])
        sums = (own * own % PRIME).sum(1, keepdims=True) + squares[:, size:2 * size] - squares[:, :size]
        row, distance = np.nonzero(sums % PRIME == 2 * products % PRIME)
        found.append((at[row, 0], size + distance))
    return tuple(np.concatenate(x) for x in zip(*found))


class Stretches:
    """Compares stretches of one sequence by their hashes, about 62 bits in all."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.powers = [_powers(base, self.size + 1).astype(np.uint32) for base in BASES]
        self.sums = []
        for powers in self.powers:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum((words + np.uint64(1)) * powers[:-1] % PRIME, out=sums[1:])
            self.sums.append((sums % PRIME).astype(np.uint32))

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        equal = np.ones(len(a), bool)
        for powers, sums in zip(self.powers, self.sums):
            of = lambda at: (sums[at + length].astype(np.uint64) + PRIME - sums[at]) % PRIME
            equal &= of(a) * powers[b - a] % PRIME == of(b)
        return equal

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, ``a`` before ``b``, or, with ``back``, how many
        words ahead of them do."""
        low, high = np.zeros(len(a), np.int64), a.copy() if back else self.size - b
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self._equal(a - middle, b - middle, middle) if back else self._equal(a, b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _outside(runs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of the stretches no run holds whole."""
    if not len(runs):
        return np.ones(len(start), bool)
    runs = runs[np.argsort(runs[:, 0])]
    reach = np.maximum.accumulate(runs[:, 0] + runs[:, 1])
    before = np.searchsorted(runs[:, 0], start, "right")
    return (before == 0) | (reach[before - 1] < end)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, length and smallest period of every run in a sequence of numbers, by start and period.
    No run is longer than ``longest``."""
    words = words.astype(np.uint64)
    longest = min(longest or len(words), len(words))
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    # Words since the same word last came. In a run, after its first period, never more than the period.
    since = np.full(len(words), len(words), np.int64)
    since[order[1:][again]] = np.diff(order)[again]
    runs, stretches, size = np.zeros((0, 3), np.int64), None, 1
    while REPEATS * size <= longest:
        # A run's first whole block is followed by two more in the run, the last behind its first period.
        starts = np.flatnonzero(since[2:] < 2 * size) * size
        # Inside a run of a smaller period, blocks recur at multiples of it only.
        starts = starts[_outside(runs, starts, starts + 3 * size)]
        at, distance = block_distances(words, starts, size)
        new = _outside(runs, at, at + distance + size)
        # Blocks in a row that recur at the same distance are in one run; its first will do.
        by = np.lexsort((at[new], distance[new]))
        at, distance = at[new][by], distance[new][by]
        first = np.ones(len(at), bool)
        first[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + size)
        at, distance = at[first], distance[first]
        if len(at):
            stretches = stretches or Stretches(words)
            start = at - stretches.common(at, at + distance, back=True)
            length = at + stretches.common(at, at + distance) + distance - start
            enough = length >= np.maximum(SHORTEST, REPEATS * distance)
            runs = np.concatenate([runs, np.unique(np.stack([start, length, distance], 1)[enough], axis=0)])
        whole = len(since) // 2 * 2
        since, size = since[:whole].reshape(-1, 2).max(1), 2 * size
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _text_runs(column: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Runs and collapsed text of every text, in blocks."""
    _, offsets = text_bytes(column)
    for first, last in slices(offsets):
        texts = pc.fill_null(column.slice(first, last - first), "").cast(pa.large_string())
        split = pc.ascii_split_whitespace(texts)
        words, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
        real = pc.not_equal(words, "")
        words, row = words.filter(real), row[real.to_numpy(zero_copy_only=False)]
        codes = words.dictionary_encode()
        before = np.searchsorted(row, np.arange(last - first + 1))
        # A number of its own behind every text keeps runs inside it.
        sequence = np.insert(codes.indices.to_numpy().astype(np.int64), before[1:], len(codes.dictionary) + np.arange(last - first))
        runs = find_runs(sequence, int(np.diff(before).max()))
        start = before[:-1] + np.arange(last - first)
        of = np.searchsorted(start, runs[:, 0], "right") - 1
        repeated = np.zeros(len(sequence) + 1, np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
        keep = np.delete(np.cumsum(repeated[:-1]) == 0, before[1:] + np.arange(last - first))
        kept = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(keep)])[before], words.filter(pa.array(keep)))
        values = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - start[of], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
        yield (pa.ListArray.from_arrays(np.searchsorted(of, np.arange(last - first + 1)).astype(np.int32), values),
               pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string()))


def collapse_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, an array of the start, length and period of every run in words, by start and
    then period, and ``collapsed``, the text without the words that repeat the period before them.

    A word is a stretch without ASCII white space. Kept words are joined by one space. Null, empty and
    blank texts have no runs and an empty ``collapsed``. Repeated rows are treated alike; columns of the
    same names are replaced. A text is worked on whole, with about 50 bytes of memory for each word."""
    docs = docs.drop("runs", "collapsed")
    at, names = docs.columns.index(text_col), [*docs.columns, "runs", "collapsed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for runs, collapsed in _text_runs(batch.column(at)):
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(runs)).columns, runs, collapsed], names)
                row += len(runs)

    return docs.mapInArrow(run, StructType(docs.schema.fields[:]).add("runs", RUNS).add("collapsed", "string"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one and checksums of all runs and of the collapsed
    text. Of runs of the same length the first counts, then that of the smallest period."""
    found = collapse_repeats(docs.select("doc_id", "text")).drop("text")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
