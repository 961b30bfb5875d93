"""Previous-row lookups and positions within ordered groups, safe for very large groups.

A window partitioned by the group puts a whole group in one task. Here all rows are first dealt
into ranges of about equal size by the group and every ordering column, so that a large group
covers several ranges, however many of its rows share a date. The window runs per group and
range, and the first row of each takes its predecessor from a summary of one row per group and
range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshow.operators.storage import IterationStore

RANGE = "_range"


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    *,
    position: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the same
    group in ``order`` (ascending), NULL on the group's first row. With ``position``, also add
    the row's 1-based position in its group.

    The ranges are written and read back, as both uses of them must see the same bounds. Their
    number is the session's shuffle partitions, fewer if those would be small, or ``ranges``."""
    group, order, carry = list(group), list(order), list(carry)
    by = [F.col(c) for c in group + order]
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *by).withColumn(RANGE, F.spark_partition_id())
    dealt = IterationStore(df.sparkSession, "ranges").save(dealt)
    w = Window.partitionBy(*group, RANGE).orderBy(*order)
    inner = dealt.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry], F.row_number().over(w).alias("_rn"))
    summary = dealt.groupBy(*group, RANGE).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"), F.count(F.lit(1)).alias("_cnt"))
    sw = Window.partitionBy(*group).orderBy(RANGE)
    summary = summary.select(
        *[F.col(g).alias(f"_s_{g}") for g in group], F.col(RANGE).alias("_s_range"),
        F.lag("_last").over(sw).alias("_prev_last"),
        F.coalesce(F.sum("_cnt").over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    cond = [inner[g].eqNullSafe(summary[f"_s_{g}"]) for g in group] + [inner[RANGE] == summary["_s_range"]]
    return inner.join(summary, cond, "left").select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.when(F.col("_rn") == 1, F.col("_prev_last").getField(c)).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
          for c in carry],
        *([(F.col("_rn") + F.col("_before")).alias(position)] if position else []))


def with_running_sums(
    df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str], *, ranges: int | None = None
) -> DataFrame:
    """Add ``sum_<v>`` for each of ``values``: its sum over the rows of the same group up to and with
    this one in ``order`` (ascending; it must tell all rows of a group apart).

    Ranges are dealt as in :func:`with_previous`; each starts from the sums of the group's earlier ones."""
    group = list(group)
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *group, *order).withColumn(RANGE, F.spark_partition_id())
    dealt = IterationStore(df.sparkSession, "ranges").save(dealt)
    inside = Window.partitionBy(*group, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*group, RANGE).agg(*[F.sum(v).alias(v) for v in values]).select(
        *[F.col(g).alias(f"_s_{g}") for g in group], F.col(RANGE).alias("_s_range"),
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    rows = dealt.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_in_{v}") for v in values])
    same = [rows[g].eqNullSafe(sums[f"_s_{g}"]) for g in group] + [rows[RANGE] == sums["_s_range"]]
    return rows.join(sums, same).select(*[rows[c] for c in df.columns], *[(F.col(f"_in_{v}") + F.col(f"_before_{v}")).alias(f"sum_{v}") for v in values])
