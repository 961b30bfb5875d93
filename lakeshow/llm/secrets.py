"""Secrets in texts: known forms by pattern, others by a battery of randomness tests.

Known forms are values assigned to a telling name, access key ids and long hexadecimal
strings. Any other long string that holds a letter is tested. Its encoding is
inferred from its characters; then three tests look at it: chi-squared for the uniform use of
that alphabet, runs of upper case, lower case and digits, and serial correlation of
neighbouring characters. A string must look random to them and unlike written words. Long
strings give stronger evidence than short ones, so the false-discovery rate is controlled
within each class of length over the whole corpus. Random letters of a single case are too close
to written words for these tests and are not found.

Everything is a column expression; positions count characters from 0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
#: A whole string of 20 characters or more with a letter.
STRING = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"

KINDS = ("assign", "access", "hex", "random")
DIGITS, UPPER, LOWER, MORE = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "+/_-"
#: How often two characters of a written string are equal, and neighbours differ in class.
SAME_IN_WORDS, CHANGES_IN_WORDS = 0.06, 0.2
FALSE_DISCOVERIES = 0.001
MARK, OTHER = "\x01", "\x02"
SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column]) -> Column:
    """The matches that ``keep`` accepts: each is put between marks, and the lengths of the parts
    that the marks leave give the positions."""
    parts = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def step(done: Column, part: Column) -> Column:
        end = done["at"] + F.length(part)
        span = F.struct(done["at"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), (~done["inside"]).alias("inside"), F.when(done["inside"] & keep(part), F.concat(done["out"], F.array(span))).otherwise(done["out"]).alias("out"))

    return F.aggregate(parts, start, step, lambda done: done["out"])


def _text(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit(OTHER))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms, by start and then kind."""
    text = _text(text)
    return F.array_sort(F.concat(
        _spans(text, ASSIGNMENT, 0, lambda x: F.length(F.regexp_extract(x, ASSIGNMENT, 2)) >= 6),
        _spans(text, ACCESS_KEY, 1, lambda x: F.lit(True)), _spans(text, HEXADECIMAL, 2, lambda x: F.lit(True))))


def randomness(s: Column) -> Column:
    """How far a string is from written words, in standard deviations; below 0 if one of the tests
    finds that it isn't random either."""
    n, letters = F.length(s), DIGITS + UPPER + LOWER + MORE
    size = F.when(s.rlike("^([0-9A-F]+|[0-9a-f]+)$"), 16).when(s.rlike("^[A-Z2-7]+$"), 32).when(s.rlike("^([0-9A-Z]+|[0-9a-z]+)$"), 36).otherwise(64)
    squares = F.aggregate(F.array(*map(F.lit, letters)), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2)))
    pairs, same = n * (n - 1) / 2, (squares - n) / 2
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1))
    expected = pairs * F.greatest(F.lit(SAME_IN_WORDS), 1.6 / size)
    classes = F.translate(s, letters, "0" * 10 + "A" * 26 + "a" * 26 + "+" * 4)
    changes = F.length(F.regexp_replace(classes, r"(.)\1*", "x")) - 1
    varied = (changes - (n - 1) * CHANGES_IN_WORDS) / F.sqrt((n - 1) * CHANGES_IN_WORDS * (1 - CHANGES_IN_WORDS))
    codes = F.transform(F.split(s, ""), lambda c: F.instr(F.lit(letters), c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    serial = F.aggregate(F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda x, y: (x - mean) * (y - mean)), F.lit(0.0), lambda a, x: a + x)
    random = (uniform < 4) & (F.abs(serial) * F.sqrt(n) < 3.5 * spread)
    return F.when(random, ((expected - same) / F.sqrt(expected) + varied) / F.sqrt(F.lit(2.0))).otherwise(-1.0)


def _length_class(n: Column) -> Column:
    return F.when(n < 32, 0).when(n < 64, 1).otherwise(2)


def discovery_limits(docs: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERIES) -> list[float]:
    """For each class of length the randomness from which strings count as secrets, so that at most
    ``rate`` of those found are expected to be words (Benjamini and Hochberg's rule, on tenths)."""
    strings = docs.select(F.explode(F.regexp_extract_all(_text(F.col(text_col)), F.lit(STRING), F.lit(0))).alias("s"))
    tested = strings.select(_length_class(F.length("s")).alias("length"), F.floor(F.least(randomness(F.col("s")), F.lit(40.0)) * 10).alias("tenths"))
    limits = [float("inf")] * 3
    counts = tested.groupBy("length", "tenths").count().collect()  # at most 3 x 500 rows
    for k in range(3):
        own = sorted(((r["tenths"], r["count"]) for r in counts if r["length"] == k), reverse=True)
        total, found = sum(n for _, n in own), 0
        for tenths, n in own:
            found += n
            if tenths > 0 and _tail(tenths / 10) * total <= rate * found:
                limits[k] = tenths / 10
    return limits


def _tail(z: float) -> float:
    from statistics import NormalDist

    return NormalDist().cdf(-z)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end), ``kind`` an index into KINDS: known
    forms, and random strings that don't overlap them. Null and empty texts have none."""
    limits = F.array(*map(F.lit, discovery_limits(docs, text_col)))
    found = _spans(_text(F.col(text_col)), STRING, 3, lambda s: randomness(s) >= F.element_at(limits, _length_class(F.length(s)) + 1))
    apart = F.filter("_random", lambda x: ~F.exists("_known", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    both = docs.withColumns({"_known": known_secrets(F.col(text_col)), "_random": found})
    return both.withColumn("secrets", F.array_sort(F.concat("_known", apart))).drop("_known", "_random")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping ones, replaced by the name of its kind."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, x: Column) -> Column:
        label = F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), F.lit("]"))
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), label)
        return F.struct(F.when(x["start"] >= done["at"], more).otherwise(done["out"]).alias("out"), F.greatest(done["at"], x["end"]).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the texts of the ``documents`` table hold secrets."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda x: x["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
