"""Event-time and processing-time windows.

Windows are epoch-aligned and half-open ``[start, end)``; empty windows emit
nothing.  Tumbling windows are a single ``F.window`` group key.  Sliding
windows where the size is a multiple of the slide are computed by first
aggregating per slide (one partial aggregate per row) and then fanning the
small per-slide result out to the ``size / slide`` windows, which keeps the
fan-out off the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duration_micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def slice_start_micros(ts: Column, slide_seconds: float) -> Column:
    """Epoch micros of the start of the ``slide_seconds`` slice holding ``ts``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(duration_micros(slide_seconds)))


def micros_to_ts(us: Column) -> Column:
    return F.timestamp_micros(us)


def tumbling(df: DataFrame, ts_col: str, size_seconds: float, keys: Sequence[str],
             aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per key and tumbling window, with ``window_start`` and ``window_end``."""
    start = slice_start_micros(F.col(ts_col), size_seconds)
    out = df.groupBy(*keys, start.alias("_ws")).agg(*aggs)
    return out.select(*keys, micros_to_ts(F.col("_ws")).alias("window_start"),
                      micros_to_ts(F.col("_ws") + F.lit(duration_micros(size_seconds))).alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_ws")])


def sliding_additive(df: DataFrame, ts_col: str, size_seconds: float, slide_seconds: float,
                     keys: Sequence[str], sums: dict[str, Column], counts: Sequence[str] = ()) -> DataFrame:
    """Additive aggregates per key over sliding windows, pre-aggregated per slide.

    ``sums`` maps an output name to a numeric Column that is summed;
    ``counts`` names outputs that count rows.  Requires ``size`` to be a
    multiple of ``slide``.  Output: keys, window_start, window_end, the
    aggregates.  A sum whose inputs are all null is null, as in SQL.
    """
    k = size_seconds / slide_seconds
    if abs(k - round(k)) > 1e-9:
        raise ValueError("size must be a multiple of slide")
    k = int(round(k))
    slide_us, size_us = duration_micros(slide_seconds), duration_micros(size_seconds)
    start = slice_start_micros(F.col(ts_col), slide_seconds)
    partial = df.groupBy(*keys, start.alias("_slice")).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[F.count(F.lit(1)).alias(name) for name in counts])
    # A slice starting at s lies in the windows ending at s + i * slide, i = 1..k.
    fanned = partial.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(k))))
    fanned = fanned.withColumn("_we", F.col("_slice") + F.col("_i").cast("long") * F.lit(slide_us))
    out = fanned.groupBy(*keys, "_we").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.sum(name).alias(name) for name in counts])
    return out.select(*keys, micros_to_ts(F.col("_we") - F.lit(size_us)).alias("window_start"),
                      micros_to_ts(F.col("_we")).alias("window_end"), *sums.keys(), *counts)


def window_bounds(df: DataFrame, ts_col: str, size_seconds: float) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts_col``."""
    start = slice_start_micros(F.col(ts_col), size_seconds)
    return (df.withColumn("window_start", micros_to_ts(start))
              .withColumn("window_end", micros_to_ts(start + F.lit(duration_micros(size_seconds)))))
