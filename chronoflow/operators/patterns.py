"""Sequence patterns per key: n rows in event-time order within a time bound.

Every qualifying row starts a candidate made of it and the next ``n - 1`` rows
of its key (ordered by time, then arrival id); the candidate matches when all
of its rows satisfy the step predicate and the last time minus the first is
strictly below ``within``.  Matches overlap.

To keep a hot key from landing in one task, rows are partitioned by
``(key, time slice)``.  Each slice also receives a copy of the rows that fall
within ``within`` after its end, so the followers of every row that could
still match are present; only rows in their home slice start candidates.
Every match is therefore found exactly once, in a task holding one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoflow.operators.windows import duration_micros


def sliding_matches(df: DataFrame, key: str, ts_col: str, seq_col: str, n: int, within_seconds: float,
                    require: Column | None = None, carry: Sequence[str] = (),
                    slice_seconds: float | None = None) -> DataFrame:
    """Matches of ``n`` consecutive rows per key within ``within_seconds``.

    Returns ``key``, ``first_seq`` and ``steps``: an array of ``n`` structs
    holding ``ts_col``, ``seq_col`` and the ``carry`` columns of each step in
    order.  ``require`` is a boolean Column every step must satisfy (null
    counts as false); without it all rows qualify.
    """
    within_us = duration_micros(within_seconds)
    # A slice must span at least the bound so that followers lie in the home or the next slice.
    slice_us = max(duration_micros(slice_seconds or max(60.0 * within_seconds, 60.0)), within_us)
    us = F.unix_micros(F.col(ts_col))
    home = F.floor(us / F.lit(slice_us)).cast("long")
    ok = F.coalesce(require, F.lit(False)) if require is not None else F.lit(True)
    base = df.select(F.col(key), F.col(ts_col), F.col(seq_col), *[F.col(c) for c in carry],
                     ok.alias("_ok"), home.alias("_slice"), us.alias("_us"))
    tail = (base.where(F.col("_us") - F.col("_slice") * F.lit(slice_us) < F.lit(within_us))
                .withColumn("_slice", F.col("_slice") - 1).withColumn("_home", F.lit(False)))
    rows = base.withColumn("_home", F.lit(True)).unionByName(tail)
    step = F.struct(F.col(ts_col), F.col(seq_col), *[F.col(c) for c in carry], F.col("_ok"), F.col("_us"))
    w = Window.partitionBy(key, "_slice").orderBy(ts_col, seq_col)
    followers = [F.lead(step, i).over(w) for i in range(1, n)]
    cand = rows.select(key, "_home", F.array(step, *followers).alias("_steps"))
    cand = cand.where(F.col("_home"))
    complete = F.forall("_steps", lambda s: s.isNotNull() & s["_ok"])
    span_ok = F.element_at("_steps", n)["_us"] - F.element_at("_steps", 1)["_us"] < F.lit(within_us)
    matched = cand.where(complete & span_ok)
    keep = [ts_col, seq_col, *carry]
    steps = F.transform("_steps", lambda s: F.struct(*[s[c].alias(c) for c in keep]))
    return matched.select(key, F.element_at("_steps", 1)[seq_col].alias("first_seq"), steps.alias("steps"))
