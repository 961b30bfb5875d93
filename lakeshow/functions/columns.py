"""Column-level building blocks. Each function returns a Column built from Spark built-ins, so it
stays inside whole-stage code generation and works on any scale of data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient calendar date: yyyy, yyyy-m or yyyy-m-d, one or two digit month and day.
_LENIENT_DATE = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?\z"
# Strict ISO calendar date: exactly yyyy-mm-dd.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

UNKNOWN_YEAR = 9999


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces are kept."""
    return F.trim(col_of(c), F.lit(" "))


def key_from_path(path: str | Column, entity: str) -> Column:
    """Parent id from a landing path such as ``raw/episodes/show_82_episodes.json``.

    Takes the digits of the first ``show_<digits>_<entity>`` match (case-sensitive) as a bigint;
    NULL when nothing matches or the digits overflow, so an odd path never fails the job.
    """
    digits = F.regexp_extract(col_of(path), rf"show_(\d+)_{entity}", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def lenient_date(c: str | Column) -> Column:
    """Date of a string shaped yyyy, yyyy-m or yyyy-m-d (outer spaces ignored), NULL otherwise
    or when it names no calendar day (2019-02-30)."""
    s = trim_spaces(c)
    ok = s.rlike(_LENIENT_DATE)
    y = F.regexp_extract(s, _LENIENT_DATE, 1)
    m = F.regexp_extract(s, _LENIENT_DATE, 2)
    d = F.regexp_extract(s, _LENIENT_DATE, 3)
    norm = F.concat_ws(
        "-",
        y,
        F.lpad(F.when(m == "", F.lit("1")).otherwise(m), 2, "0"),
        F.lpad(F.when(d == "", F.lit("1")).otherwise(d), 2, "0"),
    )
    return F.when(ok, F.try_to_date(norm, "yyyy-MM-dd"))


def year_or_unknown(c: str | Column) -> Column:
    """Year of a lenient date, or 9999 when the value is missing or not a date."""
    return F.coalesce(F.year(lenient_date(c)), F.lit(UNKNOWN_YEAR)).cast("int")


def iso_date(c: str | Column) -> Column:
    """Date of a string in the exact form yyyy-mm-dd that names a real calendar day, else NULL."""
    s = col_of(c)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def is_iso_shape(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(_ISO_DATE), F.lit(False))


def year_prefix(c: str | Column) -> Column:
    """The first four characters as an int when they are four digits, else NULL."""
    s = col_of(c)
    return F.when(s.rlike(r"^\d{4}"), F.substring(s, 1, 4).cast("int"))


def round2(c: str | Column) -> Column:
    """Round half up to two decimals of the value's shortest decimal form (1.005 -> 1.01)."""
    return F.round(col_of(c), 2)


def composite_key(*parts: str | Column) -> Column:
    """Join parts as text with '_' and skip NULL parts: (100, 'Ann') -> '100_Ann', (102, NULL) -> '102'."""
    return F.concat_ws("_", *[col_of(p).cast("string") for p in parts])


def is_blank(c: str | Column) -> Column:
    """True for an empty or white-space-only string (NULL stays NULL)."""
    return col_of(c).rlike(r"^\s*$")


def epoch_hour(ts: str | Column) -> Column:
    """Truncate a timestamp to its UTC hour, independent of the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
