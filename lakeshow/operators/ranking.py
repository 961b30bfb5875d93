"""Ranks over a whole table and within groups, in forms that scale.

A plain ``rank().over(Window.orderBy(...))`` moves every row into one partition. Here the
window runs over the distinct scores only (one row per score with its row count), and the ranks
are joined back. That table is as large as the score domain, which for counts and two-decimal
means is small whatever the row count; the join back is left to adaptive execution, which
broadcasts the score table when its measured size allows and sort-merges otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ordered(col: str, descending: bool):
    c = F.col(col)
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def rank_over_all(
    df: DataFrame,
    score: str,
    out: str,
    *,
    dense: bool = False,
    descending: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: rank (1 + rows with a better score) or dense rank of ``score`` over all rows,
    or within each value of the ``within`` columns when given.

    NULL scores sort last when descending; ranks are ``int``.
    """
    within = list(within)
    counts = df.groupBy(*within, score).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*within).orderBy(_ordered(score, descending))
    if dense:
        ranked = counts.withColumn(out, F.dense_rank().over(w))
    else:
        before = F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1))
        ranked = counts.withColumn(out, F.coalesce(before, F.lit(0)) + 1)
    ranked = ranked.select(*[F.col(c).alias(f"_w_{c}") for c in within], F.col(score).alias("_score"),
                           F.col(out).cast("int").alias(out))
    cond = [df[c].eqNullSafe(ranked[f"_w_{c}"]) for c in within] + [df[score].eqNullSafe(ranked["_score"])]
    return df.join(ranked, cond, "inner").drop("_score", *[f"_w_{c}" for c in within])


def rank_in_group(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    out: str,
    *,
    dense: bool = False,
    descending: bool = True,
) -> DataFrame:
    """Add ``out``: rank or dense rank of ``score`` within each group (NULL keys group together).

    For tables with few rows per group (aggregates such as seasons per show)."""
    w = Window.partitionBy(*group).orderBy(_ordered(score, descending))
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(out, fn.over(w).cast("int"))


def top_k_with_ties(
    df: DataFrame, group: Sequence[str], score: str, k: int, out: str, *, descending: bool = True
) -> DataFrame:
    """Rows ranked ``k`` or better within their group (rank with gaps, so ties can add rows).

    Ranks come from each group's distinct scores, so no task sorts the rows of a large group,
    not even when most of them tie."""
    return rank_over_all(df, score, out, descending=descending, within=group).where(F.col(out) <= k)
