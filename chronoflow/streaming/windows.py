"""Streaming window counts with an event-time watermark (built-in stateful aggregation).

Counts are emitted in append mode once the watermark passes a window's end,
so each window is reported once with its final count; rows behind the
watermark when their batch is planned are dropped by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts_stream(stream: DataFrame, keys: Sequence[str], ts_col: str, size: str, delay: str,
                         slide: str | None = None) -> DataFrame:
    """Rows per key and event-time window: keys, window_start, window_end, cnt."""
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    counts = stream.withWatermark(ts_col, delay).groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def reminders_stream(stream: DataFrame, keys: Sequence[str], ts_col: str, delay_seconds: float,
                     watermark_delay: str = "0 seconds") -> DataFrame:
    """Event-time reminders: one row per distinct (keys, time + delay), emitted once the watermark passes it.

    Grouping on the watermarked fire time makes append mode hold each
    reminder until the watermark reaches it, then emit it exactly once.
    Rows already behind the watermark when they arrive are dropped by Spark.
    """
    fire = F.col(ts_col) + F.make_dt_interval(secs=F.lit(delay_seconds))
    timed = stream.select(*keys, fire.alias("fire_ts")).withWatermark("fire_ts", watermark_delay)
    return timed.groupBy(*keys, "fire_ts").agg(F.count(F.lit(1)).alias("_n")).select(*keys, "fire_ts")
