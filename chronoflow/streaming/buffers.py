"""Buffer-and-flush on a stream, with the same buffers as the batch form.

Each key's rows wait in the state until the watermark has passed them, and are then taken in the order of their
time.  The state holds those rows, counted by time, and the one open buffer.  A buffer is emitted by a timer as soon as
the watermark passes its end, whether or not the key has new rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from chronoflow.operators.windows import duration_micros, micros_to_ts


class Buffers(StatefulProcessor):
    """Per key: how many rows wait at each time ahead of the watermark, and the start and count of the open buffer."""

    def __init__(self, size_us: int):
        self.size_us = size_us

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "us bigint, n bigint")
        self.open = handle.getValueState("open", "start bigint, n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        waiting = Counter(dict(tuple(r) for r in self.waiting.get()))
        for frame in rows:
            waiting.update(frame["us"].tolist())
        self.waiting.put(sorted(waiting.items()))
        self.handle.registerTimer(min(waiting) // 1000 + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = sorted(tuple(r) for r in self.waiting.get())
        ready, rest = [r for r in waiting if r[0] <= passed], [r for r in waiting if r[0] > passed]
        start, n = self.open.get() if self.open.exists() else (None, 0)
        done = []
        for us, times in ready:
            if start is not None and us >= start + self.size_us:
                done.append((start, n))
                start = None
            start, n = (us, times) if start is None else (start, n + times)
        if start is not None and start + self.size_us <= passed:
            done.append((start, n))
            start = None
        if rest:
            self.waiting.put(rest)
        else:
            self.waiting.clear()
        if start is None:
            self.open.clear()
        else:
            self.open.update((start, n))
        wake = [*(r[0] for r in rest[:1]), *([start + self.size_us] if start is not None else [])]
        if wake:
            self.handle.registerTimer(min(wake) // 1000 + 1)
        if done:
            yield pd.DataFrame({"key": [key[0]] * len(done), "start": [s for s, _ in done], "cnt": [c for _, c in done]})

    def close(self) -> None:
        pass


def buffers_stream(rows: DataFrame, key: str, ts_col: str, size_seconds: float, delay_seconds: float) -> DataFrame:
    """A stream of buffers (``key``, buffer_start, buffer_end, cnt), each emitted once the watermark has passed its end.

    Rows that are more than ``delay_seconds`` behind the newest one of earlier micro-batches are left out.  Start the stream
    within :func:`chronoflow.streaming.runner.keyed_state`.
    """
    size_us, kind = duration_micros(size_seconds), rows.schema[key].dataType.simpleString()
    timed = rows.select(F.col(key).alias("key"), ts_col).withWatermark(ts_col, f"{delay_seconds} seconds").withColumn("us", F.unix_micros(ts_col))
    found = timed.groupBy("key").transformWithStateInPandas(Buffers(size_us), f"key {kind}, start bigint, cnt bigint", "append", "eventTime")
    return found.select(F.col("key").alias(key), micros_to_ts(F.col("start")).alias("buffer_start"),
                        micros_to_ts(F.col("start") + size_us).alias("buffer_end"), "cnt")
