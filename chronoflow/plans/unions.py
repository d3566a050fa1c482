"""Union of separately watermarked streams: clicks and logins replayed in arrival order.

Arrival ids of all tables rise with arrival time across the whole data set, so
the two tables interleave into one stream ordered by arrival id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.operators.watermarks import combined_watermark
from chronoflow.sources.tables import read_table

CLICK_DELAY_SECONDS = 10.0
LOGIN_DELAY_SECONDS = 5.0


def union_with_watermark(clicks: DataFrame, logins: DataFrame, click_delay: float = CLICK_DELAY_SECONDS,
                         login_delay: float = LOGIN_DELAY_SECONDS) -> DataFrame:
    """Bag union of clicks and logins with, per row, the minimum of both inputs' watermarks at its arrival."""
    union = clicks.select(F.lit("clicks").alias("source"), F.col("event_seq").alias("seq"),
                          F.col("event_ts").alias("ts")).unionByName(
        logins.select(F.lit("logins").alias("source"), F.col("attempt_seq").alias("seq"),
                      F.col("login_ts").alias("ts")))
    return combined_watermark(union, "source", ["clicks", "logins"], "ts", "seq",
                              {"clicks": click_delay, "logins": login_delay})


def union_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and logins as one stream, each row with the combined (minimum) watermark at its arrival."""
    return union_with_watermark(read_table(spark, root, "behavior_events"), read_table(spark, root, "login_attempts"))


# Expected results as SQL for DuckDB, with the tables registered as views under their names.
UNION_WATERMARK_SQL = """
WITH u AS (
  SELECT 'clicks' AS source, event_seq AS seq, event_ts AS ts FROM behavior_events
  UNION ALL
  SELECT 'logins' AS source, attempt_seq AS seq, login_ts AS ts FROM login_attempts),
w AS (
  SELECT *,
    max(CASE WHEN source = 'clicks' THEN ts END) OVER o - INTERVAL 10 SECOND AS wa,
    max(CASE WHEN source = 'logins' THEN ts END) OVER o - INTERVAL 5 SECOND AS wb
  FROM u WINDOW o AS (ORDER BY seq, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source, seq, ts, CASE WHEN wa IS NOT NULL AND wb IS NOT NULL THEN least(wa, wb) END AS watermark FROM w
"""
