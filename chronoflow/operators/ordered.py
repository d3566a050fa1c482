"""Order-dependent scans that stay parallel: running max, running sum, lag.

A plain ``Window.orderBy(seq)`` (no partition) sorts every row in one task, and
``Window.partitionBy(key).orderBy(seq)`` puts a hot key in one task.  The
helpers here instead split the order axis into contiguous *buckets*:

1. the scan runs inside each ``(key, bucket)`` partition;
2. a small per-``(key, bucket)`` summary is scanned over buckets to get the
   carry-in of every bucket;
3. the carry is joined back and combined with the in-bucket result.

The bucket column must be non-decreasing along the order (for example a range
of arrival ids or a slice of event time), so that ``(bucket, order)`` sorts the
same way as ``order``.  A bucket holds a bounded slice of rows, so no task ever
sees a whole key, however skewed the keys are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Largest number of summary rows broadcast back to the rows; beyond it the
# carry table is joined with a shuffle instead.
BROADCAST_SUMMARY_ROWS = 2_000_000


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def range_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = 500_000) -> tuple[Column, int]:
    """A bucket column of contiguous ``order_col`` ranges of about ``rows_per_bucket`` rows.

    Runs one small aggregate (min, max, count) to size the ranges; returns the
    bucket expression and the number of buckets.  There are at least as many
    buckets as shuffle partitions, so small inputs still use every core.
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if not n or lo is None:
        return F.lit(0).cast("long"), 1
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(1, min(n, max(floor, math.ceil(n / rows_per_bucket))))
    width = max(1, math.ceil((hi - lo + 1) / n_buckets))
    bucket = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long")
    return bucket, n_buckets


def time_bucket(ts_col: str | Column, slice_seconds: float) -> Column:
    """A bucket column of fixed event-time slices (monotone in ``ts_col``)."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    width = int(slice_seconds * 1_000_000)
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")


def partitions_for(df: DataFrame, rows_per_partition: int = 100_000) -> int:
    """How many partitions hold the rows of ``df`` at about ``rows_per_partition`` each, so that a task's memory doesn't follow the input."""
    return max(1, math.ceil(df.count() / rows_per_partition))


def _join_carry(df: DataFrame, carry: DataFrame, on: list[str], n_summary: int | None) -> DataFrame:
    """Add what earlier buckets carry over; a null key is a key like others."""
    carry = carry.withColumnsRenamed({c: f"_of_{c}" for c in on})
    if n_summary is not None and n_summary <= BROADCAST_SUMMARY_ROWS:
        carry = F.broadcast(carry)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in on))
    return df.join(carry, same, "left").drop(*(f"_of_{c}" for c in on))


def running_max_before(df: DataFrame, value_col: str | Sequence[str], order: str | Sequence[str], bucket: Column,
                       out_col: str | Sequence[str], keys: str | Sequence[str] = (),
                       n_buckets: int | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among earlier rows (same keys); lists of both share one pass.

    "Earlier" means strictly before in ``order``; the first row gets null.  With
    no keys this is a stream-wide running maximum, the batch form of an
    event-time watermark.  ``n_buckets`` (when known and no keys are given)
    bounds the summary size so that it can be broadcast.  ``partitions`` deals
    the buckets out evenly to that many partitions, which bounds what a task
    holds; by default Spark's settings decide.
    """
    keys, order, values, names = _cols(keys), _cols(order), _cols(value_col), _cols(out_col)
    b = df.withColumn(BUCKET, bucket.cast("int") if partitions else bucket)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = b.groupBy(*keys, BUCKET).agg(*[F.max(v).alias(f"_carry_{i}") for i, v in enumerate(values)])
    carry = summary.select(*keys, BUCKET, *[F.max(f"_carry_{i}").over(outer).alias(f"_carry_{i}")
                                            for i in range(len(values))])
    if partitions:
        b = b.repartitionById(partitions, F.col(BUCKET))
    b = b.select("*", *[F.max(v).over(inner).alias(f"_inner_{i}") for i, v in enumerate(values)])
    out = _join_carry(b, carry, [*keys, BUCKET], n_buckets if not keys else None)
    out = out.withColumns({name: F.greatest(f"_inner_{i}", f"_carry_{i}") for i, name in enumerate(names)})
    return out.drop(BUCKET, *[f"_{part}_{i}" for part in ("inner", "carry") for i in range(len(values))])


def running_sum(df: DataFrame, value: Column | str, order: str | Sequence[str], bucket: Column,
                out_col: str, keys: str | Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows up to and including this one (same keys)."""
    keys, order = _cols(keys), _cols(order)
    value = F.col(value) if isinstance(value, str) else value
    b = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    b = b.withColumn("_inner", F.sum("_v").over(
        Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    summary = b.groupBy(*keys, BUCKET).agg(F.sum("_v").alias("_bsum"))
    carry = summary.select(*keys, BUCKET, F.sum("_bsum").over(
        Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = _join_carry(b, carry, [*keys, BUCKET], n_buckets if not keys else None)
    return (out.withColumn(out_col, F.col("_inner") + F.coalesce("_carry", F.lit(0)))
            .drop("_inner", "_carry", "_v", BUCKET))


def previous_row(df: DataFrame, fields: Sequence[str], order: str | Sequence[str], bucket: Column,
                 out_col: str, keys: str | Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: a struct of ``fields`` of the previous row (same keys), or null for the first."""
    keys, order = _cols(keys), _cols(order)
    b = df.withColumn(BUCKET, bucket).withColumn("_row", F.struct(*[F.col(f) for f in fields]))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    b = b.withColumn("_inner", F.lag("_row").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    order_key = F.struct(*[F.col(c) for c in order])
    summary = b.groupBy(*keys, BUCKET).agg(F.max_by("_row", order_key).alias("_last"))
    carry = summary.select(*keys, BUCKET, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    out = b.join(carry, on=[*keys, BUCKET], how="left")
    return (out.withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inner")))
            .drop("_row", "_inner", "_first", "_carry", BUCKET))
