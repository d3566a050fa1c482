"""Text jobs: tokens, running word counts and windowed word counts.

Input is ``text_lines``: ``line_id`` (arrival id), ``arrived_ts`` (the arrival
clock, used as processing time) and ``text``.  Tokens are split on the single
space character only; case, punctuation and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.operators.ordered import range_bucket, running_sum
from chronoflow.operators.windows import tumbling
from chronoflow.sources.tables import read_table


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def split_tokens(text: Column) -> Column:
    """Non-empty pieces of ``text`` split on U+0020, in order."""
    return F.filter(F.split(text, " ", -1), lambda t: t != F.lit(""))


def tokenize(lines: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per kept token with its 0-based position among the line's tokens."""
    return lines.select(*keep, F.posexplode(split_tokens(F.col(text_col))).alias("pos", "token"))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every text line with its position."""
    return tokenize(text_lines(spark, root))


def running_word_counts(tokens: DataFrame, rows_per_bucket: int = 500_000) -> DataFrame:
    """For every token, how many equal tokens occur at or before it in (line_id, pos) order.

    A bucketed running sum per word over line ranges: a very frequent word
    is spread over the line buckets instead of one task.
    """
    bucket, _ = range_bucket(tokens, "line_id", rows_per_bucket)
    out = running_sum(tokens.withColumnRenamed("token", "word"), F.lit(1), ["line_id", "pos"], bucket,
                      "running_cnt", keys="word")
    return out.select("line_id", "pos", "word", F.col("running_cnt").cast("long"))


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each word at every occurrence, in arrival order."""
    return running_word_counts(tokenize(text_lines(spark, root)))


def word_totals(lines: DataFrame) -> DataFrame:
    """Total tokens per word; works on batch and streaming DataFrames."""
    return tokenize(lines, keep=()).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def word_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final per-word totals of a streaming word count over the text lines replayed as a stream."""
    from chronoflow.streaming.runner import final_result, table_stream

    stream = table_stream(spark, root, "text_lines")
    return final_result(spark, word_totals(stream), "word_totals", mode="complete")


def windowed_word_count(spark: SparkSession, root: str, size_seconds: float = 0.005) -> DataFrame:
    """Count of each word per 5 ms window of processing (arrival) time."""
    tokens = tokenize(text_lines(spark, root), keep=("arrived_ts",)).withColumnRenamed("token", "word")
    return tumbling(tokens, "arrived_ts", size_seconds, ["word"], [F.count(F.lit(1)).alias("cnt")])


# Expected results as SQL for DuckDB, with the tables registered as views under their names.
TOKENIZE_LINES_SQL = """
WITH t AS (SELECT line_id, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks FROM text_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) AS r(i)
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH k AS ({TOKENIZE_LINES_SQL})
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS running_cnt
FROM k
"""

WORD_TOTALS_STREAM_SQL = f"""
WITH k AS ({TOKENIZE_LINES_SQL})
SELECT token AS word, count(*) AS cnt FROM k GROUP BY token
"""

WINDOWED_WORD_COUNT_SQL = """
WITH t AS (SELECT epoch_us(arrived_ts) AS us, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks
           FROM text_lines),
k AS (SELECT us, unnest(toks) AS word FROM t)
SELECT word, make_timestamp(us // 5000 * 5000) AS window_start, make_timestamp(us // 5000 * 5000 + 5000) AS window_end,
       count(*) AS cnt
FROM k GROUP BY ALL
"""
