"""Parsers for raw text lines: clicks, ticks, visits and daily activity.

Each parser returns a :class:`Parsed` pair.  ``valid`` holds typed rows;
``rejects`` holds the id and raw text of every line that does not fit, so that
valid rows plus rejects always equal the input, line for line.  Both sides are
derived from one tagged projection, so the input is scanned once per output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoflow.functions.parsing import (digits_int, drop_one_trailing_cr, field, seconds_to_timestamp,
                                          strict_int, strict_long)


@dataclass
class Parsed:
    """Typed rows and the lines that could not be read."""

    valid: DataFrame
    rejects: DataFrame


def _split_outputs(tagged: DataFrame, id_col: str, text_col: str, ok: Column, columns: list[Column]) -> Parsed:
    tagged = tagged.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    valid = tagged.where(F.col("_ok")).select(*columns)
    rejects = tagged.where(~F.col("_ok")).select(F.col(id_col), F.col(text_col).alias("raw"))
    return Parsed(valid, rejects)


def parse_click_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> Parsed:
    """Headerless click CSV ``user_id,item_id,category_id,behavior,epoch_seconds`` to typed clicks.

    One trailing carriage return is removed, then the line is split on commas.
    A line is valid iff it has exactly five fields, fields 1, 2 and 5 are
    64-bit integers, field 3 a 32-bit integer and field 4 is non-empty.
    Behavior is kept exactly as written.
    """
    parts = F.split(drop_one_trailing_cr(F.col(text_col)), ",", -1)
    t = lines.select(
        F.col(id_col), F.col(text_col),
        F.size(parts).alias("_n"),
        strict_long(field(parts, 0)).alias("user_id"),
        strict_long(field(parts, 1)).alias("item_id"),
        strict_int(field(parts, 2)).alias("category_id"),
        field(parts, 3).alias("behavior"),
        strict_long(field(parts, 4)).alias("_sec"),
    ).withColumn("ts", seconds_to_timestamp(F.col("_sec")))
    ok = ((F.col("_n") == 5) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("category_id").isNotNull() & (F.length("behavior") > 0) & F.col("ts").isNotNull())
    return _split_outputs(t, id_col, text_col, ok,
                          [F.col(id_col), "user_id", "item_id", "category_id", "behavior", "ts"])


def parse_tick_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> Parsed:
    """``key epoch_seconds`` lines (single spaces) to ``(key, ts)``; extra fields are ignored."""
    parts = F.split(F.col(text_col), " ", -1)
    t = lines.select(
        F.col(id_col), F.col(text_col), F.size(parts).alias("_n"),
        field(parts, 0).alias("key"),
        strict_long(field(parts, 1)).alias("_sec"),
    ).withColumn("ts", seconds_to_timestamp(F.col("_sec")))
    ok = (F.col("_n") >= 2) & (F.length("key") > 0) & F.col("ts").isNotNull()
    return _split_outputs(t, id_col, text_col, ok, [F.col(id_col), "key", "ts"])


VISIT_SEPARATOR = "\u0001"
VISIT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_visit_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> Parsed:
    """U+0001 separated ``tag, yyyy-MM-dd HH:mm:ss, user, url`` lines to ``(user_id, day, ts, url)``.

    Field 1 and fields after the fourth are ignored.  The time must be exactly
    ``yyyy-MM-dd HH:mm:ss`` and a real calendar date and time, read as UTC.
    """
    parts = F.split(F.col(text_col), VISIT_SEPARATOR, -1)
    when_text = field(parts, 1)
    ts = F.when(when_text.rlike(VISIT_TIME_PATTERN), F.try_to_timestamp(when_text, F.lit("yyyy-MM-dd HH:mm:ss")))
    t = lines.select(
        F.col(id_col), F.col(text_col), F.size(parts).alias("_n"),
        field(parts, 2).alias("user_id"), ts.alias("ts"), field(parts, 3).alias("url"),
    )
    ok = ((F.col("_n") >= 4) & F.col("ts").isNotNull() & (F.length("user_id") > 0) & (F.length("url") > 0))
    return _split_outputs(t, id_col, text_col, ok,
                          [F.col(id_col), "user_id", F.to_date("ts").alias("day"), "ts", "url"])


def parse_activity_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line",
                         year: int = 2020, month: int = 1) -> Parsed:
    """``day,user,age`` lines to rows dated ``<year>-<month>-<day>``; duplicates are kept."""
    parts = F.split(F.col(text_col), ",", -1)
    t = lines.select(
        F.col(id_col), F.col(text_col), F.size(parts).alias("_n"),
        digits_int(field(parts, 0)).alias("_day"),
        field(parts, 1).alias("user_id"),
        digits_int(field(parts, 2)).alias("age"),
    )
    ok = ((F.col("_n") == 3) & F.col("_day").between(1, 31) & (F.length("user_id") > 0)
          & F.col("age").isNotNull())
    active = F.when(F.col("_day").between(1, 31), F.make_date(F.lit(year), F.lit(month), F.col("_day")))
    return _split_outputs(t, id_col, text_col, ok,
                          [F.col(id_col), active.alias("active_date"), "user_id", "age"])
