"""Page-visit jobs: parse the visit log and count distinct pages per user and day.

Input is ``visit_lines``: U+0001 separated ``tag, time, user, url`` lines whose
``line_id`` rises with arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.operators.ordered import range_bucket, running_sum
from chronoflow.sources.files import set_aside
from chronoflow.sources.lines import Parsed, parse_visit_lines
from chronoflow.sources.tables import read_table
from chronoflow.sources.topics import read_topic
from chronoflow.streaming.runner import final_result, run_append, table_stream


def visit_lines(spark: SparkSession, root: str) -> Parsed:
    return parse_visit_lines(read_table(spark, root, "visit_lines"))


def ingest_visit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed ``(line_id, user_id, day, ts, url)`` rows of every readable visit line; the others go to ``visit_line_rejects``."""
    parsed = visit_lines(spark, root)
    set_aside(parsed.rejects, "visit_line_rejects")
    return parsed.valid


def running_distinct_urls(visits: DataFrame, rows_per_bucket: int = 500_000) -> DataFrame:
    """For every visit, the number of distinct URLs its user has visited so far that day.

    A visit raises the count iff it is the first of its (user, day, url),
    found with an aggregate (min line_id) rather than a window, so repeated
    visits of a hot URL never gather in one task.  The running count is a
    bucketed running sum over line_id per (user, day).
    """
    firsts = visits.groupBy("user_id", "day", "url").agg(F.min("line_id").alias("_first"))
    flagged = visits.join(firsts, ["user_id", "day", "url"], "inner")
    flagged = flagged.withColumn("_new", (F.col("line_id") == F.col("_first")).cast("long")).drop("_first")
    bucket, _ = range_bucket(visits, "line_id", rows_per_bucket)
    out = running_sum(flagged, "_new", "line_id", bucket, "distinct_urls", keys=["user_id", "day"])
    return out.select("line_id", "user_id", "day", "url", F.col("distinct_urls").cast("long"))


def daily_distinct_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each valid visit with the running count of distinct URLs of its user that day."""
    return running_distinct_urls(visit_lines(spark, root).valid)


def daily_distinct_totals(visits: DataFrame) -> DataFrame:
    """Final distinct URLs and visits per (user, day)."""
    return visits.groupBy("user_id", "day").agg(F.count_distinct("url").alias("distinct_urls"),
                                                F.count(F.lit(1)).alias("visits"))


def daily_distinct_pages_totals_batch(spark: SparkSession, root: str) -> DataFrame:
    return daily_distinct_totals(visit_lines(spark, root).valid)


def daily_distinct_pages_approx(spark: SparkSession, root: str, log2_size: int = 14) -> DataFrame:
    """Estimated distinct URLs per (user, day) from one sketch per key.

    A sketch starts small and never exceeds ``2 ** log2_size`` bytes; its standard error is then about 0.8 %.
    """
    visits = visit_lines(spark, root).valid
    return visits.groupBy("user_id", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", log2_size)).alias("approx_urls"))


# Expected results as SQL for DuckDB, with the tables registered as views under their names.
VALID_VISIT_LINES_SQL = r"""
WITH p AS (SELECT line_id, string_split(line, chr(1)) AS f FROM visit_lines)
SELECT line_id, f[3] AS user_id, CAST(try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
       try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS ts, f[4] AS url
FROM p
WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL AND length(f[3]) > 0 AND length(f[4]) > 0
"""

INGEST_VISIT_LINES_SQL = VALID_VISIT_LINES_SQL

DAILY_DISTINCT_PAGES_SQL = f"""
WITH v AS ({VALID_VISIT_LINES_SQL}),
f AS (SELECT *, line_id = min(line_id) OVER (PARTITION BY user_id, day, url) AS is_new FROM v)
SELECT line_id, user_id, day, url,
       sum(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (PARTITION BY user_id, day ORDER BY line_id
                                                    ROWS UNBOUNDED PRECEDING) AS distinct_urls
FROM f
"""

DAILY_DISTINCT_PAGES_TOTALS_SQL = f"""
WITH v AS ({VALID_VISIT_LINES_SQL})
SELECT user_id, day, count(DISTINCT url) AS distinct_urls, count(*) AS visits FROM v GROUP BY user_id, day
"""


def visits_per_url(visits: DataFrame) -> DataFrame:
    """Visits per (user, day, url).  On a stream the state is one small row per URL, spread over all tasks."""
    return visits.groupBy("user_id", "day", "url").agg(F.count(F.lit(1)).alias("visits"))


def totals_of_urls(per_url: DataFrame) -> DataFrame:
    """Distinct URLs and visits per (user, day) from the result of :func:`visits_per_url`."""
    return per_url.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("distinct_urls"),
                                                 F.sum("visits").alias("visits"))


def daily_distinct_pages_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final exact distinct URLs and visits per (user, day) from the visit log replayed as a stream."""
    visits = parse_visit_lines(table_stream(spark, root, "visit_lines")).valid
    return totals_of_urls(final_result(spark, visits_per_url(visits), "daily_distinct_pages_totals", mode="complete"))


def visits_from_topics(spark: SparkSession, topic_folder: str, topics: list[str], streaming: bool = True):
    """Visit lines read from several topics from the earliest message, decoded with the visit parser.

    The message offset serves as the line id (arrival order).  Returns the
    parsed pair (valid visits, quarantined lines).
    """
    messages = read_topic(spark, topic_folder, topics, streaming=streaming)
    return parse_visit_lines(messages.select(F.col("offset").alias("line_id"), F.col("value").alias("line")))


def store_new_visits(spark: SparkSession, topic_folder: str, topics: list[str], store: str) -> DataFrame:
    """Decode the messages that arrived since the last call and return all visits stored so far.

    The first call reads the topics from their earliest message.  Visits go to ``<store>/visits`` and unreadable lines
    to ``<store>/visit_line_rejects``; each side keeps its progress under ``<store>/progress``, so a call that follows
    a crash goes on where the last complete batch ended and stores no message twice.
    """
    parsed = visits_from_topics(spark, topic_folder, topics)
    sides = {"visits": parsed.valid, "visit_line_rejects": parsed.rejects}
    running = [run_append(rows, f"{store}/{name}", f"{store}/progress/{name}") for name, rows in sides.items()]
    for query in running:
        query.awaitTermination()
    return spark.read.schema(parsed.valid.schema).parquet(f"{store}/visits")


def distinct_totals_by_day_stream(visits: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Streaming totals per (user, day) whose state is dropped once the watermark passes the day.

    Each day's totals are emitted once, in append mode, when the watermark
    (largest visit time minus ``delay``) passes the end of the UTC day; visits
    arriving later than that are dropped by Spark.
    """
    day = F.window("ts", "1 day").alias("_d")
    totals = visits.withWatermark("ts", delay).groupBy(day, "user_id").agg(
        F.size(F.collect_set("url")).cast("long").alias("distinct_urls"), F.count(F.lit(1)).alias("visits"))
    return totals.select("user_id", F.to_date(F.col("_d.start")).alias("day"), "distinct_urls", "visits")
