"""Timer-driven operators in batch form: reminders, early-firing windows, buffer-and-flush."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chronoflow.operators.windows import duration_micros, micros_to_ts, slice_start_micros
from chronoflow.session import run_dir


def reminders(df: DataFrame, keys: Sequence[str], ts_col: str, delay_seconds: float,
              out_col: str = "fire_ts") -> DataFrame:
    """One reminder per distinct (key, time + delay); equal timers fire once."""
    fire = F.col(ts_col) + F.make_dt_interval(secs=F.lit(delay_seconds))
    return df.select(*keys, fire.alias(out_col)).distinct()


def early_firing_counts(kept: DataFrame, key: str, ts_col: str, size_seconds: float = 10,
                        tick_seconds: float = 1) -> DataFrame:
    """Running window counts reported at every whole tick of event time and at window end.

    For each (key, window) with rows, the ticks run from the first whole tick
    after the earliest row to the window end inclusive; each reports the rows
    with time strictly before the tick.  Rows are first counted per tick slice
    (a partial aggregate); a window holds at most ``size / tick`` slices, so
    the per-window list is bounded.
    """
    tick_us = duration_micros(tick_seconds)
    size_us = duration_micros(size_seconds)
    ws = slice_start_micros(F.col(ts_col), size_seconds)
    sl = slice_start_micros(F.col(ts_col), tick_seconds)
    per_slice = kept.groupBy(key, ws.alias("_ws"), sl.alias("_sl")).agg(F.count(F.lit(1)).alias("_n"))
    per_window = per_slice.groupBy(key, "_ws").agg(
        F.min("_sl").alias("_first"), F.collect_list(F.struct("_sl", "_n")).alias("_slices"))
    ticks = F.sequence(F.col("_first") + F.lit(tick_us), F.col("_ws") + F.lit(size_us), F.lit(tick_us))
    out = per_window.select(key, "_ws", "_slices", F.explode(ticks).alias("_tick"))
    # Rows strictly before a whole tick are exactly those whose tick slice starts before it.
    cnt = F.aggregate(F.filter("_slices", lambda s: s["_sl"] < F.col("_tick")), F.lit(0).cast("long"),
                      lambda acc, s: acc + s["_n"])
    return out.select(key, micros_to_ts(F.col("_ws")).alias("window_start"), micros_to_ts(F.col("_tick")).alias("tick"),
                      cnt.alias("cnt"), (F.col("_tick") == F.col("_ws") + F.lit(size_us)).alias("is_final"))


#: Distinct times that one pandas call takes.
ROWS_PER_BUCKET = 250_000


def _many_groups(fn, keys: list[str], order: list[str], columns: list[str]):
    """Run ``fn`` on every group of a batch in one call.

    Groups are many and small, so the batch is sorted once, by ``keys`` and then ``order``, and each group is a slice of
    its arrays.  ``fn`` gets the columns of a group except ``_key``, and returns the whole numbers of ``columns``.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf["_key"].notna()]
        code, names = pd.factorize(pdf["_key"])
        values = {"_key": code, **{c: pdf[c].to_numpy() for c in pdf.columns if c != "_key"}}
        at = np.lexsort([values[c] for c in reversed([*keys, *order])])
        values = {c: v[at] for c, v in values.items()}
        fresh = np.ones(len(at), bool)
        fresh[1:] = np.logical_or.reduce([values[k][1:] != values[k][:-1] for k in keys])
        code, cuts = values.pop("_key"), [*np.flatnonzero(fresh).tolist(), len(at)]
        found = [fn({c: v[a:b] for c, v in values.items()}) for a, b in zip(cuts, cuts[1:])]
        key = names.take(np.repeat(code[cuts[:-1]], [len(f[0]) for f in found]))
        none = np.zeros(0, np.int64)
        return pd.DataFrame({"_key": key, **{c: np.concatenate([none, *(np.asarray(f[i], np.int64) for f in found)])
                                             for i, c in enumerate(columns)}})
    return run


def _segment_exits(size_us: int, seg_us: int):
    """Per (key, segment): for each possible entry row, the end of the last buffer the chain opens inside it."""
    def run(group: dict[str, np.ndarray]) -> tuple:
        ts, seg = group["_t"], int(group["_seg"][0])
        nxt = np.searchsorted(ts, ts + size_us, side="left").tolist()
        last = list(range(len(ts)))
        for i in range(len(ts) - 1, -1, -1):
            if nxt[i] < len(ts):
                last[i] = last[nxt[i]]
        # A chain entering from the previous segment starts at the first row at or after an end that is
        # below segment start + size, so only these rows can be entries.
        limit = seg * seg_us + size_us
        n_entries = min(len(ts), int(np.searchsorted(ts, limit, side="left")) + 1)
        return np.full(n_entries, seg), ts[:n_entries], ts[last[:n_entries]] + size_us
    return run


def _choose_entries():
    """Per key, walk the segments in order and pick where each one's chain starts."""
    def run(group: dict[str, np.ndarray]) -> tuple:
        segs, entries, exits = group["_seg"], group["_entry"], group["_exit"]
        cuts = [0, *(np.flatnonzero(segs[1:] != segs[:-1]) + 1).tolist(), len(segs)]
        chosen, end = [], None
        for a, b in zip(cuts, cuts[1:]):
            i = a if end is None else a + int(np.searchsorted(entries[a:b], end, side="left"))
            if i < b:
                chosen.append(i)
                end = exits[i]
        return segs[chosen], entries[chosen]
    return run


def _emit_buffers(size_us: int):
    def run(group: dict[str, np.ndarray]) -> tuple:
        ts, home = group["_t"], group["_home"]
        csum = np.concatenate([[0], np.cumsum(group["_n"])])
        i = int(np.searchsorted(ts, group["_entry"][0], side="left"))
        starts, counts = [], []
        while i < len(ts) and home[i]:
            j = int(np.searchsorted(ts, ts[i] + size_us, side="left"))
            starts.append(ts[i])
            counts.append(csum[j] - csum[i])
            i = j
        return starts, counts
    return run


def buffer_and_flush(df: DataFrame, key: str, ts_col: str, size_seconds: float = 10,
                     segment_seconds: float = 3600) -> DataFrame:
    """Per key, a row opens a buffer ``[t, t + size)``; the first row at or after its end opens the next.

    Emits one row per buffer: key, buffer_start, buffer_end and its row count.
    The chain of buffers is sequential per key; to keep a hot key from
    landing in one task, rows are reduced to distinct (key, time) counts and
    cut into event-time segments:

    1. per (key, segment), every row that a chain from the previous segment
       could enter at gets the end of the last buffer its chain opens there;
    2. per key, a walk over the small per-segment table picks the real entry
       of every segment;
    3. per (key, segment), the chain is replayed from that entry, with the
       first ``size`` of the next segment attached so the last buffer's count
       is complete.
    Groups are hashed into buckets of about ``ROWS_PER_BUCKET`` rows, so one
    task holds whole (key, segment) groups but never a whole hot key; each
    group is bounded by the distinct event times of one segment.
    """
    size_us = duration_micros(size_seconds)
    seg_us = max(duration_micros(segment_seconds), size_us)
    key_type = df.schema[key].dataType.simpleString()
    spark = df.sparkSession
    distinct = df.groupBy(F.col(key).alias("_key"), F.unix_micros(F.col(ts_col)).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"))
    folder, counted = run_dir(spark, "times_per_key"), Observation()
    distinct.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    distinct = spark.read.schema(distinct.schema).parquet(folder)
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), counted.get["rows"] // ROWS_PER_BUCKET)
    distinct = distinct.withColumn("_seg", F.floor(F.col("_t") / F.lit(seg_us)).cast("long"))
    seg_bucket = F.pmod(F.xxhash64("_key", "_seg"), F.lit(n_buckets)).alias("_b")
    exits = distinct.groupBy(seg_bucket).applyInPandas(
        _many_groups(_segment_exits(size_us, seg_us), ["_key", "_seg"], ["_t"], ["_seg", "_entry", "_exit"]),
        f"_key {key_type}, _seg long, _entry long, _exit long")
    entries = exits.groupBy(F.pmod(F.xxhash64("_key"), F.lit(n_buckets)).alias("_b")).applyInPandas(
        _many_groups(_choose_entries(), ["_key"], ["_seg", "_entry"], ["_seg", "_entry"]),
        f"_key {key_type}, _seg long, _entry long")
    home = distinct.withColumn("_home", F.lit(True))
    tail = (distinct.where(F.col("_t") - F.col("_seg") * F.lit(seg_us) < F.lit(size_us))
                    .withColumn("_seg", F.col("_seg") - 1).withColumn("_home", F.lit(False)))
    rows = home.unionByName(tail).join(entries, ["_key", "_seg"], "inner")
    buffers = rows.groupBy(seg_bucket).applyInPandas(
        _many_groups(_emit_buffers(size_us), ["_key", "_seg"], ["_t"], ["_start", "cnt"]),
        f"_key {key_type}, _start long, cnt long")
    return buffers.select(F.col("_key").alias(key), micros_to_ts(F.col("_start")).alias("buffer_start"),
                          micros_to_ts(F.col("_start") + F.lit(size_us)).alias("buffer_end"), "cnt")
