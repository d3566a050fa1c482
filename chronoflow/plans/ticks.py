"""Tick-stream jobs: tumbling counts, late output, allowed lateness, early firing, timers, buffers.

Input is ``tick_lines``: ``key epoch_seconds`` text lines whose ``line_id``
rises with arrival.  Lateness is judged against the stream-wide watermark at
each line's arrival: the largest event time among earlier valid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.operators.timers import buffer_and_flush, early_firing_counts, reminders
from chronoflow.operators.watermarks import window_lateness, with_event_time_watermark
from chronoflow.operators.windows import tumbling
from chronoflow.sources.files import set_aside
from chronoflow.sources.lines import Parsed, parse_tick_lines
from chronoflow.sources.tables import read_table


def tick_lines(spark: SparkSession, root: str) -> Parsed:
    return parse_tick_lines(read_table(spark, root, "tick_lines"))


def ingest_tick_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed ``(line_id, key, ts)`` rows of every readable tick line; the others go to ``tick_line_rejects``."""
    parsed = tick_lines(spark, root)
    set_aside(parsed.rejects, "tick_line_rejects")
    return parsed.valid


def tick_tumbling_count(spark: SparkSession, root: str, size_seconds: float = 10) -> DataFrame:
    """Ticks per key and 10-second event-time window, whatever their arrival order."""
    ticks = tick_lines(spark, root).valid
    return tumbling(ticks, "ts", size_seconds, ["key"], [F.count(F.lit(1)).alias("cnt")])


def window_late_split(ticks: DataFrame, size_seconds: float = 5) -> tuple[DataFrame, DataFrame]:
    """On-time window counts and the late rows (window already closed at arrival)."""
    return window_late_split_tagged(with_event_time_watermark(ticks, "ts", "line_id", 0.0), size_seconds)


def window_late_split_tagged(with_watermark: DataFrame, size_seconds: float = 5) -> tuple[DataFrame, DataFrame]:
    """:func:`window_late_split` for rows that already carry their ``watermark`` at arrival."""
    tagged = window_lateness(with_watermark, "ts", "watermark", size_seconds, 0.0)
    on_time = tagged.where(F.col("lateness") == "on_time")
    counts = on_time.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
    late = tagged.where(F.col("lateness") != "on_time").select("line_id", "key", "ts", "window_start")
    return counts, late


def window_late_output(spark: SparkSession, root: str) -> DataFrame:
    """Counts per key and 5-second window of the rows whose window was still open at arrival.

    The rows that came later go to ``late_ticks``.
    """
    counts, late = window_late_split(tick_lines(spark, root).valid)
    set_aside(late, "late_ticks")
    return counts


def allowed_lateness(ticks: DataFrame, size_seconds: float = 5, delay_seconds: float = 5,
                     grace_seconds: float = 5) -> DataFrame:
    """Final window counts with late updates within grace, and the rows dropped after it."""
    wm = with_event_time_watermark(ticks, "ts", "line_id", delay_seconds)
    return allowed_lateness_tagged(wm, size_seconds, grace_seconds)


def allowed_lateness_tagged(with_watermark: DataFrame, size_seconds: float = 5,
                            grace_seconds: float = 5) -> DataFrame:
    """Allowed-lateness counts of rows that already carry their ``watermark`` at arrival.

    The rows may come from the streaming late tagger, which records the exact
    per-row watermark across micro-batches.
    """
    tagged = window_lateness(with_watermark, "ts", "watermark", size_seconds, grace_seconds)
    lat = F.col("lateness")
    out = tagged.groupBy("key", "window_start").agg(
        F.count(F.when(lat != "dropped", 1)).alias("cnt"),
        F.count(F.when(lat == "late_update", 1)).alias("late_updates"),
        F.count(F.when(lat == "dropped", 1)).alias("dropped"))
    return out.where(F.col("cnt") > 0)


def allowed_lateness_counts(spark: SparkSession, root: str) -> DataFrame:
    """5-second counts per key with 5 s delay and 5 s grace: corrected counts and dropped rows."""
    return allowed_lateness(tick_lines(spark, root).valid)


def window_results(counts: DataFrame) -> DataFrame:
    """Every result that each window of :func:`allowed_lateness` emits, in order.

    The first counts all on-time rows (or the first late one, if there are none); each further late row within
    grace emits a corrected result.
    """
    first = F.greatest(F.col("cnt") - F.col("late_updates"), F.lit(1).cast("bigint"))
    return counts.select("key", "window_start", F.posexplode(F.sequence(first, "cnt")).alias("_nth", "cnt")).select(
        "key", "window_start", (F.col("_nth") + 1).cast("bigint").alias("result_no"), (F.col("_nth") > 0).alias("is_update"), "cnt")


def window_result_updates(spark: SparkSession, root: str) -> DataFrame:
    """First and corrected 5-second counts per key, with 5 s delay and 5 s grace."""
    return window_results(allowed_lateness_counts(spark, root))


def early_firing(ticks: DataFrame, size_seconds: float = 10) -> DataFrame:
    return early_firing_tagged(with_event_time_watermark(ticks, "ts", "line_id", 0.0), size_seconds)


def early_firing_tagged(with_watermark: DataFrame, size_seconds: float = 10) -> DataFrame:
    """Early-firing counts of rows that already carry their ``watermark`` at arrival."""
    tagged = window_lateness(with_watermark, "ts", "watermark", size_seconds, 0.0)
    kept = tagged.where(F.col("lateness") == "on_time").select("key", "ts")
    return early_firing_counts(kept, "key", "ts", size_seconds, 1)


def early_firing_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """10-second window counts per key reported at every whole second and at window end."""
    return early_firing(tick_lines(spark, root).valid)


def event_time_reminders(spark: SparkSession, root: str) -> DataFrame:
    """A reminder per key 10 s of event time after each tick; equal reminders fire once."""
    return reminders(tick_lines(spark, root).valid, ["key"], "ts", 10)


def buffer_and_flush_job(spark: SparkSession, root: str) -> DataFrame:
    """Per key, non-aligned 10-second buffers opened by the first row after the previous one ends."""
    return buffer_and_flush(tick_lines(spark, root).valid, "key", "ts", 10)


# Expected results as SQL for DuckDB, with the tables registered as views under their names.
VALID_TICK_LINES_SQL = r"""
WITH p AS (SELECT line_id, string_split(line, ' ') AS f FROM tick_lines)
SELECT line_id, f[1] AS key, to_timestamp(CAST(f[2] AS BIGINT)) AS ts FROM p
WHERE len(f) >= 2 AND length(f[1]) > 0 AND regexp_full_match(f[2], '-?[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

INGEST_TICK_LINES_SQL = VALID_TICK_LINES_SQL

TICK_TUMBLING_COUNT_SQL = f"""
WITH t AS ({VALID_TICK_LINES_SQL})
SELECT key, make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end, count(*) AS cnt
FROM t GROUP BY ALL
"""

_TICK_WM_SQL = f"""
WITH t AS ({VALID_TICK_LINES_SQL}),
w AS (SELECT *, epoch_us(ts) AS us,
             epoch_us(max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mx
      FROM t)
"""

WINDOW_LATE_OUTPUT_SQL = _TICK_WM_SQL + """
SELECT key, make_timestamp(us // 5000000 * 5000000) AS window_start,
       make_timestamp(us // 5000000 * 5000000 + 5000000) AS window_end, count(*) AS cnt
FROM w WHERE mx IS NULL OR us // 5000000 * 5000000 + 5000000 > mx GROUP BY ALL
"""

ALLOWED_LATENESS_COUNTS_SQL = _TICK_WM_SQL + """,
c AS (SELECT key, us // 5000000 * 5000000 AS ws,
             CASE WHEN mx IS NULL OR us // 5000000 * 5000000 + 5000000 > mx - 5000000 THEN 'on_time'
                  WHEN us // 5000000 * 5000000 + 10000000 > mx - 5000000 THEN 'late_update'
                  ELSE 'dropped' END AS tag FROM w)
SELECT key, make_timestamp(ws) AS window_start, count(*) FILTER (WHERE tag <> 'dropped') AS cnt,
       count(*) FILTER (WHERE tag = 'late_update') AS late_updates,
       count(*) FILTER (WHERE tag = 'dropped') AS dropped
FROM c GROUP BY key, ws HAVING count(*) FILTER (WHERE tag <> 'dropped') > 0
"""

WINDOW_RESULT_UPDATES_SQL = _TICK_WM_SQL + """,
c AS (SELECT key, line_id, us // 5000000 * 5000000 AS ws, mx IS NULL OR us // 5000000 * 5000000 + 5000000 > mx - 5000000 AS on_time
      FROM w WHERE mx IS NULL OR us // 5000000 * 5000000 + 10000000 > mx - 5000000),
n AS (SELECT key, ws, row_number() OVER (PARTITION BY key, ws ORDER BY line_id) AS cnt,
             count(*) FILTER (WHERE on_time) OVER (PARTITION BY key, ws) AS first_cnt FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY key, ws ORDER BY cnt) AS result_no FROM n WHERE cnt >= first_cnt)
SELECT key, make_timestamp(ws) AS window_start, result_no, result_no > 1 AS is_update, cnt FROM r
"""

EARLY_FIRING_COUNTS_SQL = _TICK_WM_SQL + """,
k AS (SELECT key, us, us // 10000000 * 10000000 AS ws FROM w
      WHERE mx IS NULL OR us // 10000000 * 10000000 + 10000000 > mx),
f AS (SELECT key, ws, min(us) AS e FROM k GROUP BY key, ws),
x AS (SELECT f.key, f.ws, g.tick FROM f,
      LATERAL (SELECT unnest(range(f.e // 1000000 * 1000000 + 1000000, f.ws + 10000000 + 1, 1000000)) AS tick) g)
SELECT x.key, make_timestamp(x.ws) AS window_start, make_timestamp(x.tick) AS tick,
       (SELECT count(*) FROM k WHERE k.key = x.key AND k.ws = x.ws AND k.us < x.tick) AS cnt,
       x.tick = x.ws + 10000000 AS is_final
FROM x
"""

EVENT_TIME_REMINDERS_SQL = f"""
WITH t AS ({VALID_TICK_LINES_SQL})
SELECT DISTINCT key, ts + INTERVAL 10 SECOND AS fire_ts FROM t
"""

BUFFER_AND_FLUSH_SQL = f"""
WITH RECURSIVE t AS ({VALID_TICK_LINES_SQL}),
d AS (SELECT key, epoch_us(ts) AS us FROM t),
b(key, s) AS (
  SELECT key, min(us) FROM d GROUP BY key
  UNION ALL
  SELECT b.key, (SELECT min(d.us) FROM d WHERE d.key = b.key AND d.us >= b.s + 10000000)
  FROM b WHERE b.s IS NOT NULL)
SELECT b.key, make_timestamp(b.s) AS buffer_start, make_timestamp(b.s + 10000000) AS buffer_end,
       (SELECT count(*) FROM d WHERE d.key = b.key AND d.us >= b.s AND d.us < b.s + 10000000) AS cnt
FROM b WHERE b.s IS NOT NULL
"""
