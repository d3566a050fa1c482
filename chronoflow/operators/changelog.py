"""Retraction changelogs of running counts: each new row retracts the old count and adds the new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoflow.operators.ordered import range_bucket, running_sum


def changes(k: Column) -> Column:
    """The changes (is_add, cnt) that the k-th row of a key makes to its count."""
    k = k.cast("long")
    add = F.struct(F.lit(True).alias("is_add"), k.alias("cnt"))
    return F.when(k == 1, F.array(add)).otherwise(F.array(F.struct(F.lit(False).alias("is_add"), (k - 1).alias("cnt")), add))


def count_changelog(rows: DataFrame, key: str, order_col: str, rows_per_bucket: int = 500_000) -> DataFrame:
    """Changelog of the running count per key, in ``order_col`` order.

    For the k-th row of a key: one row ``(is_add true, cnt 1)`` when k = 1,
    otherwise ``(is_add false, cnt k - 1)`` and ``(is_add true, cnt k)``.
    Output columns: ``order_col``, is_add, ``key``, cnt.  The running count is
    a bucketed running sum, so a hot key is spread over the order buckets.
    """
    base = rows.select(order_col, key)
    bucket, _ = range_bucket(base, order_col, rows_per_bucket)
    counted = running_sum(base, F.lit(1), order_col, bucket, "_k", keys=key)
    out = counted.select(order_col, key, F.explode(changes(F.col("_k"))).alias("_c"))
    return out.select(order_col, "_c.is_add", key, "_c.cnt")
