"""Skew handling: split hot keys into salted sub-keys so no single task holds a hot group.

A key is hot when its weight (for a join, the rows it will produce) exceeds a per-task budget.
Only hot keys are listed, so the plan table has at most ``total_weight / rows_per_task`` rows:
adaptive execution broadcasts it if it is small. Cold keys keep salt 0 and shuffle as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"

DEFAULT_ROWS_PER_TASK = 2_000_000


def salt_plan(
    weights: DataFrame,
    keys: Sequence[str],
    weight: str | Column,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    split_limit: str | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Hot keys with their number of salts: ``ceil(weight / rows_per_task)``, at most
    ``split_limit`` (e.g. the rows available to split); ``carry``
    keeps further per-key columns.

    The plan is checkpointed once (eagerly, to the checkpoint directory), so the weights are
    computed a single time however often the plan is joined."""
    w = F.col(weight) if isinstance(weight, str) else weight
    n = F.ceil(w / F.lit(rows_per_task))
    if split_limit is not None:
        lim = F.col(split_limit) if isinstance(split_limit, str) else split_limit
        n = F.least(n, lim)
    plan = weights.select(*keys, *carry, n.cast("int").alias(SALTS)).where(F.col(SALTS) > 1)
    return plan.checkpoint(eager=True)


def salt_rows(
    df: DataFrame, plan: DataFrame, keys: Sequence[str], spread: Sequence[str | Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Give each row of the large side a salt in [0, salts) from a hash of ``spread`` columns.

    Keys match null-safely, so a hot NULL key is split as well. ``keep`` names plan columns
    to carry onto the rows (NULL for cold keys).

    Hashing row content (not a random number) keeps the salt deterministic under task retry,
    and equal rows share a salt, so a later distinct stays local to (key, salt).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in spread]
    hot = plan.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], SALTS, *keep)
    cond = [df[k].eqNullSafe(hot[f"_hot_{k}"]) for k in keys]
    joined = df.join(hot, cond, "left").drop(*[f"_hot_{k}" for k in keys])
    salt = F.when(
        F.col(SALTS).isNotNull(), F.pmod(F.xxhash64(*cols), F.col(SALTS))
    ).otherwise(F.lit(0))
    return joined.withColumn(SALT, salt.cast("int")).drop(SALTS)


def replicate_rows(df: DataFrame, plan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy each row of the small side once per salt of its key (cold keys: salt 0 only)."""
    joined = df.join(plan, list(keys), "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)
    return joined.withColumn(SALT, F.explode(salts)).drop(SALTS)
