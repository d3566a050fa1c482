"""Member-order jobs: window maxima in local time, time-text cleaning, calendar fields and date arithmetic.

Input is ``member_orders``: ``order_seq`` (arrival id), ``name_id``, ``name``,
``age``, ``order_ts`` (event time) and ``time_text`` (a client-reported time in
one of many layouts).  All calendar work is in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.functions.calendar import calendar_fields, periods, shift_timestamp, span_days
from chronoflow.functions.timefmt import normalize_times, render_in_layout
from chronoflow.operators.windows import tumbling
from chronoflow.sources.tables import read_table


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_orders")


def window_max_local(df: DataFrame, size_seconds: float = 5, zone: str = "+08:00") -> DataFrame:
    """Highest age and latest order time per (name_id, name) and tumbling window, shown in a fixed zone."""
    out = tumbling(df, "order_ts", size_seconds, ["name_id", "name"],
                   [F.max("age").alias("max_age"), F.max("order_ts").alias("max_ts")])
    return out.select("name_id", "name",
                      F.from_utc_timestamp("window_start", zone).alias("window_start"),
                      F.from_utc_timestamp("window_end", zone).alias("window_end"),
                      "max_age", F.from_utc_timestamp("max_ts", zone).alias("max_ts"))


def order_window_max(spark: SparkSession, root: str) -> DataFrame:
    """Per member and 5 s window of order time: highest age and latest order time, in UTC+8 wall-clock time."""
    return window_max_local(orders(spark, root))


def normalized_times(df: DataFrame, text_col: str = "time_text") -> DataFrame:
    return normalize_times(df, text_col)


def normalize_order_times(spark: SparkSession, root: str) -> DataFrame:
    """The detected layout of each client time text, its validity and its canonical rewrite."""
    return normalized_times(orders(spark, root)).select("order_seq", "style", "is_valid", "normalized")


def time_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many client time texts have each layout; invalid and null values count under a null style."""
    n = normalized_times(orders(spark, root))
    style = F.when(F.col("is_valid"), F.col("style"))
    return n.groupBy(style.alias("style")).agg(F.count(F.lit(1)).alias("cnt"))


WEEKDAY_NAMES_CN = ["星期日", "星期一", "星期二", "星期三", "星期四", "星期五", "星期六"]


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of each order time: parts, weekday and its Chinese name, week index, leap year, month end."""
    return orders(spark, root).select("order_seq", *calendar_fields(F.col("order_ts"), WEEKDAY_NAMES_CN))


SHIFT = {"years": 1, "months": 1, "days": -1, "hours": 2, "minutes": -30, "seconds": 15}


def shift_order_times(spark: SparkSession, root: str) -> DataFrame:
    """Order times moved by signed calendar amounts, and valid client texts shifted in their own layout."""
    n = normalized_times(orders(spark, root))
    text_ts = F.to_timestamp("normalized", "yyyy-MM-dd HH:mm:ss")
    shifted_text = F.when(F.col("is_valid"), render_in_layout(shift_timestamp(text_ts, **SHIFT), F.col("style")))
    return n.select("order_seq", shift_timestamp(F.col("order_ts"), **SHIFT).alias("shifted_ts"),
                    shifted_text.alias("shifted_text"))


def reporting_periods(spark: SparkSession, root: str) -> DataFrame:
    """Period anchors of each order date: year/month/week starts, month end, same day last month and offsets."""
    d = F.to_date("order_ts")
    return orders(spark, root).select("order_seq", *periods(d, weekday=5, weeks=2, day_of_month=15, months=1))


RANGE_START = "2026-03-03 00:00:00"
RANGE_END = "2026-03-06 00:00:00"
AS_OF = "2026-03-05 12:00:00"


def orders_in_range(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END,
                    as_of: str = AS_OF) -> DataFrame:
    """Orders with ``start <= order_ts < end``, an is-after flag and elapsed whole 24-hour days."""
    s, e, a = (F.to_timestamp(F.lit(v)) for v in (start, end, as_of))
    ts = F.col("order_ts")
    to_as_of = span_days(ts, a)
    return orders(spark, root).where((ts >= s) & (ts < e)).select(
        "order_seq", "order_ts", (ts > a).alias("is_after"), span_days(s, ts).alias("days_from_start"),
        to_as_of.alias("days_to_as_of"), F.abs(to_as_of).alias("abs_days_to_as_of"))


def select_renamed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order columns picked, reordered and renamed for downstream jobs."""
    return orders(spark, root).select("order_seq", F.col("name_id").alias("id"), F.col("name").alias("person"),
                                      "age", F.col("order_ts").alias("rowtime"))


# Expected results as SQL for DuckDB, with the tables registered as views under their names.
ORDER_WINDOW_MAX_SQL = """
SELECT name_id, name, make_timestamp(w * 5000000 + 28800000000) AS window_start,
       make_timestamp(w * 5000000 + 5000000 + 28800000000) AS window_end, max(age) AS max_age,
       make_timestamp(max(epoch_us(order_ts)) + 28800000000) AS max_ts
FROM (SELECT *, epoch_us(order_ts) // 5000000 AS w FROM member_orders) GROUP BY name_id, name, w
"""

_LAYOUTS_SQL = r"""
WITH layouts(style, rx, fmt, pre, post) AS (VALUES
  ('MM-dd', '[0-9]{2}-[0-9]{2}', '%Y-%m-%d %H:%M:%S', '1970-', ' 00:00:00'),
  ('yyyy-MM', '[0-9]{4}-[0-9]{2}', '%Y-%m-%d %H:%M:%S', '', '-01 00:00:00'),
  ('yyyy-MM-dd', '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d %H:%M:%S', '', ' 00:00:00'),
  ('MM-dd HH:mm', '[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}', '%Y-%m-%d %H:%M:%S', '1970-', ':00'),
  ('MM-dd HH:mm:ss', '[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}', '%Y-%m-%d %H:%M:%S', '1970-', ''),
  ('yyyy-MM-dd HH:mm', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}', '%Y-%m-%d %H:%M:%S', '', ':00'),
  ('yyyy-MM-dd HH:mm:ss', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}', '%Y-%m-%d %H:%M:%S', '', ''),
  ('MM/dd', '[0-9]{2}/[0-9]{2}', '%Y/%m/%d %H:%M:%S', '1970/', ' 00:00:00'),
  ('yyyy/MM', '[0-9]{4}/[0-9]{2}', '%Y/%m/%d %H:%M:%S', '', '/01 00:00:00'),
  ('yyyy/MM/dd', '[0-9]{4}/[0-9]{2}/[0-9]{2}', '%Y/%m/%d %H:%M:%S', '', ' 00:00:00'),
  ('MM/dd HH:mm', '[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}', '%Y/%m/%d %H:%M:%S', '1970/', ':00'),
  ('MM/dd HH:mm:ss', '[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}', '%Y/%m/%d %H:%M:%S', '1970/', ''),
  ('yyyy/MM/dd HH:mm', '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}', '%Y/%m/%d %H:%M:%S', '', ':00'),
  ('yyyy/MM/dd HH:mm:ss', '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}', '%Y/%m/%d %H:%M:%S', '', ''),
  ('yyyyMMddHHmmss', '[0-9]{14}', '%Y%m%d%H%M%S', '', ''),
  ('yyyyMMdd', '[0-9]{8}', '%Y%m%d%H%M%S', '', '000000'),
  ('MM月dd日', '[0-9]{2}月[0-9]{2}日', '%Y年%m月%d日 %H:%M:%S', '1970年', ' 00:00:00'),
  ('yyyy年MM月', '[0-9]{4}年[0-9]{2}月', '%Y年%m月%d日 %H:%M:%S', '', '01日 00:00:00'),
  ('yyyy年MM月dd日', '[0-9]{4}年[0-9]{2}月[0-9]{2}日', '%Y年%m月%d日 %H:%M:%S', '', ' 00:00:00'),
  ('MM月dd日 HH:mm', '[0-9]{2}月[0-9]{2}日 [0-9]{2}:[0-9]{2}', '%Y年%m月%d日 %H:%M:%S', '1970年', ':00'),
  ('MM月dd日 HH:mm:ss', '[0-9]{2}月[0-9]{2}日 [0-9]{2}:[0-9]{2}:[0-9]{2}', '%Y年%m月%d日 %H:%M:%S', '1970年', ''),
  ('yyyy年MM月dd日 HH:mm', '[0-9]{4}年[0-9]{2}月[0-9]{2}日 [0-9]{2}:[0-9]{2}', '%Y年%m月%d日 %H:%M:%S', '', ':00'),
  ('yyyy年MM月dd日 HH:mm:ss', '[0-9]{4}年[0-9]{2}月[0-9]{2}日 [0-9]{2}:[0-9]{2}:[0-9]{2}', '%Y年%m月%d日 %H:%M:%S', '', ''),
  ('HH:mm', '[0-9]{2}:[0-9]{2}', '%Y-%m-%d %H:%M:%S', '1970-01-01 ', ':00'),
  ('HH:mm:ss', '[0-9]{2}:[0-9]{2}:[0-9]{2}', '%Y-%m-%d %H:%M:%S', '1970-01-01 ', '')),
m AS (
  SELECT o.order_seq, o.order_ts, l.style, try_strptime(l.pre || o.time_text || l.post,
                     ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S', '%Y%m%d%H%M%S', '%Y年%m月%d日 %H:%M:%S']) AS t
  FROM member_orders o LEFT JOIN layouts l ON regexp_full_match(o.time_text, l.rx))
"""

NORMALIZE_ORDER_TIMES_SQL = _LAYOUTS_SQL + """
SELECT order_seq, style, t IS NOT NULL AS is_valid, strftime(t, '%Y-%m-%d %H:%M:%S') AS normalized FROM m
"""

TIME_FORMAT_PROFILE_SQL = _LAYOUTS_SQL + """
SELECT CASE WHEN t IS NOT NULL THEN style END AS style, count(*) AS cnt FROM m GROUP BY 1
"""

CALENDAR_FEATURES_SQL = """
SELECT order_seq, year(order_ts)::INT AS year, month(order_ts)::INT AS month, day(order_ts)::INT AS day,
       hour(order_ts)::INT AS hour, minute(order_ts)::INT AS minute, second(order_ts)::INT AS second,
       dayofweek(order_ts)::INT AS weekday,
       ['星期日','星期一','星期二','星期三','星期四','星期五','星期六'][dayofweek(order_ts) + 1] AS weekday_cn,
       ((dayofyear(order_ts) - 1 + isodow(make_date(year(order_ts), 1, 1)) - 1) // 7 + 1)::INT AS week_index,
       (year(order_ts) % 4 = 0 AND (year(order_ts) % 100 <> 0 OR year(order_ts) % 400 = 0)) AS is_leap_year,
       day(last_day(order_ts))::INT AS days_in_month, day(order_ts) = day(last_day(order_ts)) AS is_month_end
FROM member_orders
"""

SHIFT_ORDER_TIMES_SQL = _LAYOUTS_SQL + """,
s AS (
  SELECT order_seq, style, t,
         order_ts::TIMESTAMP + INTERVAL 1 YEAR + INTERVAL 1 MONTH - INTERVAL 1 DAY + INTERVAL 2 HOUR
           - INTERVAL 30 MINUTE + INTERVAL 15 SECOND AS shifted_ts,
         t + INTERVAL 1 YEAR + INTERVAL 1 MONTH - INTERVAL 1 DAY + INTERVAL 2 HOUR
           - INTERVAL 30 MINUTE + INTERVAL 15 SECOND AS st
  FROM m)
SELECT order_seq, shifted_ts,
       CASE WHEN t IS NULL THEN NULL
            ELSE replace(replace(replace(replace(replace(replace(style,
                   'yyyy', strftime(st, '%Y')), 'MM', strftime(st, '%m')), 'dd', strftime(st, '%d')),
                   'HH', strftime(st, '%H')), 'mm', strftime(st, '%M')), 'ss', strftime(st, '%S')) END AS shifted_text
FROM s
"""

REPORTING_PERIODS_SQL = """
WITH d AS (SELECT order_seq, CAST(order_ts AS DATE) AS d FROM member_orders)
SELECT order_seq, date_trunc('year', d)::DATE AS year_start, date_trunc('month', d)::DATE AS month_start,
       (d - (isodow(d) - 1) * INTERVAL 1 DAY)::DATE AS week_start, last_day(d) AS month_end,
       (d - INTERVAL 1 MONTH)::DATE AS same_day_last_month,
       (d - (isodow(d) - 1) * INTERVAL 1 DAY + INTERVAL 18 DAY)::DATE AS friday_in_2_weeks,
       (date_trunc('month', d + INTERVAL 1 MONTH) + INTERVAL 14 DAY)::DATE AS day15_next_month
FROM d
"""

ORDERS_IN_RANGE_SQL = """
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-03-03 00:00:00+00') AS s, epoch_us(TIMESTAMPTZ '2026-03-06 00:00:00+00') AS e,
                  epoch_us(TIMESTAMPTZ '2026-03-05 12:00:00+00') AS a)
SELECT order_seq, order_ts, epoch_us(order_ts) > a AS is_after,
       CAST(trunc((epoch_us(order_ts) - s) / 86400000000) AS BIGINT) AS days_from_start,
       CAST(trunc((a - epoch_us(order_ts)) / 86400000000) AS BIGINT) AS days_to_as_of,
       abs(CAST(trunc((a - epoch_us(order_ts)) / 86400000000) AS BIGINT)) AS abs_days_to_as_of
FROM member_orders, p WHERE epoch_us(order_ts) >= s AND epoch_us(order_ts) < e
"""

SELECT_RENAMED_ORDERS_SQL = """
SELECT order_seq, name_id AS id, name AS person, age, order_ts AS rowtime FROM member_orders
"""
