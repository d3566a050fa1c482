"""Streaming hot-item leaderboard: sliding-window view counts ranked per window.

Views are counted once per slide and item.  The counts wait in the state of
their hash bucket of items until no window needs them; a timer adds up each
window that the watermark has closed and hands on the bucket's top N.  The top N of all buckets are then ranked per window, so no group holds a
whole catalogue, and no view is stored once for each of its windows.
A view does not count in windows that had closed when its micro-batch began.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from chronoflow.operators.windows import slice_start_micros
from chronoflow.plans.clicks import decode_click_messages, decode_ranked, encode_ranked, views_of
from chronoflow.sources.topics import read_topic
from chronoflow.streaming.runner import keyed_state, run_append


def _views_per_slide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count equal rows within each batch, so that a popular item takes little room."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(["bucket", "slide", "item_id"]).aggregate([([], "count_all")])
        yield from counted.rename_columns(["bucket", "slide", "item_id", "views"]).to_batches()


def _added(entries: np.ndarray) -> np.ndarray:
    """Rows (item, first end, last end, views) in order, with the views of rows that are otherwise equal added up."""
    entries = entries[np.lexsort((entries[:, 2], entries[:, 1], entries[:, 0]))]
    begin = np.flatnonzero(np.r_[True, (entries[1:, :3] != entries[:-1, :3]).any(1)])
    return np.column_stack([entries[begin, :3], np.add.reduceat(entries[:, 3], begin)])


class WindowTops(StatefulProcessor):
    """Per bucket of items: counted views, and the ends of the first and last window that they are in.

    They are kept in periods as long as a window, until their last window is closed.  Emits the top ``n`` items of closed windows.
    ``size`` and ``slide`` are in microseconds.
    """

    def __init__(self, size: int, slide: int, n: int):
        self.size, self.slide, self.n = size, slide, n

    def init(self, handle) -> None:
        self.handle = handle
        self.periods = handle.getMapState("periods", "period bigint", "entries binary")
        self.closed = handle.getValueState("closed", "us bigint")

    def _entries(self, period: int) -> np.ndarray:
        return np.frombuffer(self.periods.getValue((period,))[0], np.int64).reshape(-1, 4)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        new = pd.concat(list(rows))
        slide = new["slide"].to_numpy()
        first = np.maximum(slide, watermark - watermark % self.slide) + self.slide
        entries = np.column_stack([new["item_id"].to_numpy(), first, slide + self.size, new["views"].to_numpy()])
        entries = entries[first <= slide + self.size]
        if len(entries):
            period = entries[:, 2] // self.size
            order = np.argsort(period, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(period[order])) + 1):
                at, added = int(period[part[0]]), entries[part]
                if self.periods.containsKey((at,)):
                    added = np.concatenate([self._entries(at), added])
                self.periods.updateValue((at,), (_added(added).tobytes(),))
            self.handle.registerTimer(int(entries[:, 1].min()) // 1000)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        closed = self.closed.get()[0] if self.closed.exists() else None
        if closed is not None and closed >= watermark:  # an earlier timer closed these windows
            return
        self.closed.update((watermark,))
        periods = [k[0] for k in self.periods.keys()]
        ends = {end for p in periods for end in range((p - 1) * self.size + self.slide, (p + 1) * self.size, self.slide) if closed is None or end > closed}
        held: dict[int, np.ndarray] = {}
        tops = []
        for end in sorted(ends):
            if end > watermark:
                self.handle.registerTimer(end // 1000)
                break
            held = {p: held[p] if p in held else self._entries(p) for p in (end // self.size, end // self.size + 1) if p in periods}
            entries = np.concatenate(list(held.values()))
            entries = entries[(entries[:, 1] <= end) & (entries[:, 2] >= end)]
            if len(entries):
                entries[:, 1:3] = end
                entries = _added(entries)
                tops.append(entries[np.lexsort((entries[:, 0], -entries[:, 3]))[:self.n]])
        for period in periods:
            if (period + 1) * self.size - self.slide <= watermark:
                self.periods.removeKey((period,))
        if tops:
            found = np.concatenate(tops)
            yield pd.DataFrame({"window_end": pd.to_datetime(found[:, 1], unit="us", utc=True), "item_id": found[:, 0], "cnt": found[:, 3]})

    def close(self) -> None:
        pass


def streaming_leaderboard(clicks: DataFrame, size: str = "60 minutes", slide: str = "5 minutes",
                          delay: str = "10 seconds", n: int = 20, buckets: int = 64) -> DataFrame:
    """Top ``n`` items per sliding window of a click stream: window_end, rank, item_id, cnt.

    ``size`` has to be a multiple of ``slide``.  The state has to be kept in RocksDB, as it is in sessions of
    :func:`chronoflow.session.build_session` and within :func:`chronoflow.streaming.runner.keyed_state`.
    """
    length, step = (pd.Timedelta(x) // pd.Timedelta(microseconds=1) for x in (size, slide))
    views = views_of(clicks).withWatermark("event_ts", delay).select(
        F.pmod(F.xxhash64("item_id"), F.lit(buckets)).alias("bucket"), slice_start_micros(F.col("event_ts"), step / 1e6).alias("slide"), "item_id")
    counts = views.mapInArrow(_views_per_slide, "bucket bigint, slide bigint, item_id bigint, views bigint")
    tops = counts.groupBy("bucket").transformWithStateInPandas(
        WindowTops(length, step, n), "window_end timestamp, item_id bigint, cnt bigint", "append", "eventTime", eventTimeColumnName="window_end")
    entry = F.struct((-F.col("cnt")).alias("neg"), F.col("item_id"), F.col("cnt"))
    ranked = tops.groupBy("window_end").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, n).alias("top"))
    return ranked.select("window_end", F.posexplode("top").alias("pos", "e")).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.item_id").alias("item_id"), F.col("e.cnt").alias("cnt"))


def rank_new_messages(spark: SparkSession, clicks_folder: str, folder: str) -> None:
    """Rank the click messages that have come to the topic ``clicks`` since the last call, in one micro-batch.

    Ranked items of closed windows are published as JSON to the topic ``ranks`` in ``<folder>/ranks``, and messages
    that cannot be decoded go to ``<folder>/undecoded``.  Progress and open windows are kept in checkpoints under
    ``folder``, so a call after a failure goes on where the last one stopped.
    """
    clicks, undecoded = decode_click_messages(read_topic(spark, clicks_folder, ["clicks"], streaming=True))
    ranks = encode_ranked(streaming_leaderboard(clicks)).select(
        F.lit("ranks").alias("topic"), "value", F.lit(None).cast("bigint").alias("offset"))
    with keyed_state(spark):
        queries = [run_append(rows, f"{folder}/{name}", f"{folder}/{name}_checkpoint") for name, rows in (("ranks", ranks), ("undecoded", undecoded))]
        for query in queries:
            query.awaitTermination()


def published_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked items that :func:`rank_new_messages` has published."""
    return decode_ranked(read_topic(spark, f"{folder}/ranks", ["ranks"]))[0]


def leaderboard_differences(live: DataFrame, exact: DataFrame) -> DataFrame:
    """The (window end, rank) places where two leaderboards do not agree, with both entries."""
    entry = F.struct("item_id", "cnt")
    both = live.select("window_end", "rank", entry.alias("live")).join(
        exact.select("window_end", "rank", entry.alias("exact")), ["window_end", "rank"], "full")
    return both.where(~F.col("live").eqNullSafe(F.col("exact")))
