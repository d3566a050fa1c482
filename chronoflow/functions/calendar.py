"""Calendar fields, period anchors and date arithmetic as Column expressions (UTC)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def calendar_fields(ts: Column, weekday_names: Sequence[str]) -> list[Column]:
    """Year to second; weekday (0 = Sunday) and its name; Monday-based week index; leap year; month length and end.

    The week index counts weeks that start on Monday, with week 1 holding
    1 January: ``floor((day_of_year - 1 + j) / 7) + 1`` where ``j`` is the
    Monday-based weekday (0..6) of 1 January.
    """
    year = F.year(ts)
    weekday = F.dayofweek(ts) - 1
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    j = F.pmod(F.dayofweek(jan1) + 5, F.lit(7))
    week_index = F.floor((F.dayofyear(ts) - 1 + j) / 7).cast("int") + 1
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = F.dayofmonth(F.last_day(ts))
    return [
        year.alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"), F.second(ts).alias("second"), weekday.alias("weekday"),
        F.element_at(F.array(*[F.lit(n) for n in weekday_names]), weekday + 1).alias("weekday_cn"),
        week_index.alias("week_index"), leap.alias("is_leap_year"), days_in_month.alias("days_in_month"),
        (F.dayofmonth(ts) == days_in_month).alias("is_month_end"),
    ]


def shift_timestamp(ts: Column, years: int = 0, months: int = 0, days: int = 0, hours: int = 0,
                    minutes: int = 0, seconds: int = 0) -> Column:
    """Add signed calendar amounts in that order; years and months clamp to the target month's last day."""
    out = ts
    for unit, amount in (("YEAR", years), ("MONTH", months), ("DAY", days), ("HOUR", hours),
                         ("MINUTE", minutes), ("SECOND", seconds)):
        if amount:
            out = F.timestamp_add(unit, F.lit(amount), out)
    return out


def periods(d: Column, weekday: int = 5, weeks: int = 2, day_of_month: int = 15, months: int = 1) -> list[Column]:
    """Period anchors of a date; weeks run Monday (1) to Sunday (7).

    ``weekday`` and ``weeks`` give the chosen weekday of the week ``weeks``
    weeks after the date's week; ``day_of_month`` and ``months`` the given day
    of the month ``months`` months later.
    """
    week_start = F.to_date(F.date_trunc("week", d))
    return [
        F.trunc(d, "year").alias("year_start"),
        F.trunc(d, "month").alias("month_start"),
        week_start.alias("week_start"),
        F.last_day(d).alias("month_end"),
        F.add_months(d, -1).alias("same_day_last_month"),
        F.date_add(week_start, 7 * weeks + weekday - 1).alias("friday_in_2_weeks"),
        F.date_add(F.trunc(F.add_months(d, months), "month"), day_of_month - 1).alias("day15_next_month"),
    ]


def span_days(start: Column, end: Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``end``, signed and truncated toward zero (not calendar days)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    # The remainder takes the sign of the difference, so this truncates toward zero.
    return ((diff - diff % F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_DAY)).cast("long")
