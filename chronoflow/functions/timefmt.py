"""Detect, validate and rewrite mixed-layout time text as Column expressions.

Each supported layout is a fixed-width pattern: every letter stands for
exactly one digit, every other character for itself.  A value matches a
layout iff the whole string (untrimmed) matches it; the fields are then cut
out at fixed positions, missing fields take defaults (year 1970, month and day
01, time 00), and the value is valid iff these form a real calendar date and
time.  Everything runs as built-in expressions inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The supported layouts, in the order they are listed for users.
LAYOUTS: list[str] = [
    "MM-dd", "yyyy-MM", "yyyy-MM-dd", "MM-dd HH:mm", "MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss",
    "MM/dd", "yyyy/MM", "yyyy/MM/dd", "MM/dd HH:mm", "MM/dd HH:mm:ss", "yyyy/MM/dd HH:mm", "yyyy/MM/dd HH:mm:ss",
    "yyyyMMddHHmmss", "yyyyMMdd",
    "MM月dd日", "yyyy年MM月", "yyyy年MM月dd日", "MM月dd日 HH:mm", "MM月dd日 HH:mm:ss", "yyyy年MM月dd日 HH:mm",
    "yyyy年MM月dd日 HH:mm:ss",
    "HH:mm", "HH:mm:ss",
]

_FIELDS = "yMdHms"
_DEFAULTS = {"y": 1970, "M": 1, "d": 1, "H": 0, "m": 0, "s": 0}
# Struct field names of each pattern letter (Spark resolves names case-insensitively).
_NAMES = {"y": "year", "M": "month", "d": "day", "H": "hour", "m": "minute", "s": "second"}


def layout_regex(layout: str) -> str:
    """Whole-string regex of a layout: each letter one digit, anything else literal."""
    out = []
    for ch in layout:
        out.append("[0-9]" if ch in _FIELDS else re.escape(ch))
    return "^" + "".join(out) + r"\z"


def layout_positions(layout: str) -> dict[str, tuple[int, int]]:
    """1-based start and length of each field present in a layout."""
    pos: dict[str, tuple[int, int]] = {}
    for i, ch in enumerate(layout):
        if ch in _FIELDS:
            start, length = pos.get(ch, (i + 1, 0))
            pos[ch] = (start, length + 1)
    return pos


def detect_layout(text: Column, layouts: Sequence[str] = LAYOUTS) -> Column:
    """The layout a value matches exactly, or null."""
    expr = None
    for layout in layouts:
        cond = text.rlike(layout_regex(layout))
        expr = F.when(cond, F.lit(layout)) if expr is None else expr.when(cond, F.lit(layout))
    return expr


def _field(text: Column, style: Column, layouts: Sequence[str], name: str) -> Column:
    expr = None
    for layout in layouts:
        pos = layout_positions(layout)
        if name in pos:
            start, length = pos[name]
            value = text.substr(start, length).cast("int")
        else:
            value = F.lit(_DEFAULTS[name])
        cond = style == F.lit(layout)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def parse_fields(text: Column, style: Column, layouts: Sequence[str] = LAYOUTS) -> Column:
    """Struct ``(year, month, day, hour, minute, second)`` of a value whose layout is ``style``, defaults filled in."""
    return F.struct(*[_field(text, style, layouts, f).alias(_NAMES[f]) for f in _FIELDS])


def fields_valid(fields: Column) -> Column:
    """True iff the fields form a real date and time (hours 00-23, minutes and seconds 00-59)."""
    y, mo, d = fields["year"], fields["month"], fields["day"]
    month_ok = (y >= 1) & mo.between(1, 12)
    month_len = F.dayofmonth(F.last_day(F.make_date(F.when(month_ok, y), F.when(month_ok, mo), F.lit(1))))
    return F.coalesce(
        month_ok & (d >= 1) & (d <= month_len) & fields["hour"].between(0, 23) & fields["minute"].between(0, 59)
        & fields["second"].between(0, 59), F.lit(False))


def fields_to_text(fields: Column) -> Column:
    """Fields rendered as ``yyyy-MM-dd HH:mm:ss``."""
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", *[fields[_NAMES[f]] for f in _FIELDS])


def normalize_times(df: DataFrame, text_col: str, layouts: Sequence[str] = LAYOUTS) -> DataFrame:
    """Add ``style`` (matched layout, null if none), ``is_valid`` and ``normalized`` canonical text.

    The layout is detected once into its own column; the fields are then cut
    out by comparing that column, which keeps the expression tree small.
    """
    text = F.col(text_col)
    out = df.withColumn("style", detect_layout(text, layouts))
    out = out.withColumn("_fields", parse_fields(text, F.col("style"), layouts))
    valid = F.coalesce(F.col("style").isNotNull() & fields_valid(F.col("_fields")), F.lit(False))
    out = out.withColumn("is_valid", valid)
    return out.withColumn("normalized", F.when(F.col("is_valid"), fields_to_text(F.col("_fields")))).drop("_fields")


def render_in_layout(ts: Column, style: Column, layouts: Sequence[str] = LAYOUTS) -> Column:
    """A timestamp rendered back in a given layout; fields absent from the layout are dropped."""
    expr = None
    for layout in layouts:
        cond = style == F.lit(layout)
        value = F.date_format(ts, layout)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
