"""Stream-style joins in batch: interval join and window join.

Both are inner equi-joins on a key plus a time condition.  A hot key would
make a plain ``key`` join compare all of that key's pairs in one task, so the
interval join adds an event-time bucket to the join key: the right side sits
in the one bucket of its time, and each left row is copied to the (at most
``ceil(span / bucket) + 1``) buckets its interval touches.  Every matching
pair is therefore found exactly once, in a task that holds one time slice of
one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoflow.operators.windows import duration_micros, micros_to_ts, slice_start_micros


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str,
                  right_ts: str, lower_seconds: float, upper_seconds: float,
                  bucket_seconds: float | None = None) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper`` (both ends inclusive).

    Returns all columns of both sides (names must not clash, except that the
    key columns may share a name; then the right one is dropped).
    """
    span = upper_seconds - lower_seconds
    bucket_seconds = bucket_seconds or max(span, 1.0)
    width = duration_micros(bucket_seconds)
    lo_us, hi_us = duration_micros(lower_seconds), duration_micros(upper_seconds)
    l_us = F.unix_micros(F.col(left_ts))
    first = F.floor((l_us + F.lit(lo_us)) / F.lit(width)).cast("long")
    last = F.floor((l_us + F.lit(hi_us)) / F.lit(width)).cast("long")
    l = left.withColumn("_jb", F.explode(F.sequence(first, last)))
    r = right.withColumn("_jb", F.floor(F.unix_micros(F.col(right_ts)) / F.lit(width)).cast("long"))
    same_name = left_key == right_key
    if same_name:
        r = r.withColumnRenamed(right_key, "_rk")
        rk = "_rk"
    else:
        rk = right_key
    cond = ((l[left_key] == r[rk]) & (l["_jb"] == r["_jb"])
            & (r[right_ts] >= l[left_ts] + F.make_dt_interval(secs=F.lit(lower_seconds)))
            & (r[right_ts] <= l[left_ts] + F.make_dt_interval(secs=F.lit(upper_seconds))))
    out = l.join(r, cond, "inner").drop(l["_jb"]).drop(r["_jb"])
    return out.drop(rk) if same_name else out


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str,
                size_seconds: float) -> DataFrame:
    """All pairs with equal keys in the same tumbling window; adds ``window_start``.

    Duplicates multiply, as in a bag join.  The window is part of the join key,
    so a hot key is split across its windows.
    """
    l = left.withColumn("_ws", slice_start_micros(F.col(left_ts), size_seconds))
    r = right.withColumn("_ws", slice_start_micros(F.col(right_ts), size_seconds))
    same_name = left_key == right_key
    if same_name:
        r = r.withColumnRenamed(right_key, "_rk")
        rk = "_rk"
    else:
        rk = right_key
    out = l.join(r, (l[left_key] == r[rk]) & (l["_ws"] == r["_ws"]), "inner")
    out = out.withColumn("window_start", micros_to_ts(l["_ws"])).drop(l["_ws"]).drop(r["_ws"])
    return out.drop(rk) if same_name else out
