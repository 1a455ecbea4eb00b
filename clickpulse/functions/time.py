"""Event-time arithmetic on epoch milliseconds.

Windows and calendar days are computed with integer arithmetic on epoch values, so the
results are UTC whatever the session time zone, and they stay exact for clock values far
from the present (a millisecond value read as seconds, for example).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for any 64-bit value."""
    d = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, d), d)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts)


def tumbling_end_ms(t_ms: Column, size_ms: int) -> Column:
    """End of the tumbling window ``[e - size, e)`` holding ``t_ms``; ends are multiples of size."""
    d = F.lit(size_ms).cast("bigint")
    return t_ms - F.pmod(t_ms, d) + d


def utc_date(t_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(floor_div(t_ms, MS_PER_DAY).cast("int"))


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def utc_date_text(t_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds as ``yyyy-MM-dd`` (years past 9999 unsigned)."""
    day = utc_date(t_ms)
    year = F.year(day)
    # Built from fields: a date cast to text would print years past 9999 with a '+' sign,
    # and string concatenation is several times cheaper than format_string per row.
    year_text = F.when(year < 1000, F.lpad(year.cast("string"), 4, "0")).otherwise(year.cast("string"))
    return F.concat(year_text, F.lit("-"), _two_digits(F.month(day)), F.lit("-"), _two_digits(F.dayofmonth(day)))


# Session time zones in which Spark renders timestamps as UTC.
UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "UCT", "Universal", "Etc/Universal"}
# First epoch millisecond of the year 10000: later instants need five-digit years.
_YEAR_10000_MS = 253_402_300_800_000


def session_is_utc(spark) -> bool:
    """Whether the session renders timestamps in UTC (``spark.sql.session.timeZone``)."""
    return spark.conf.get("spark.sql.session.timeZone") in UTC_ZONES


def utc_text(t_ms: Column, utc_session: bool = False) -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.S`` in UTC (tenths of a second).

    This is how a ``java.sql.Timestamp`` prints a whole-second instant, e.g.
    ``2025-11-24 01:00:00.0``. With ``utc_session`` (see :func:`session_is_utc`) the
    built-in formatter renders years 1970 to 9999, about twice as fast; otherwise, and for
    other years, the text is assembled from integer fields, independent of the time zone.
    """
    if utc_session:
        fast = F.date_format(F.timestamp_millis(t_ms), "yyyy-MM-dd HH:mm:ss.S")
        return F.when((t_ms >= 0) & (t_ms < F.lit(_YEAR_10000_MS)), fast).otherwise(_field_text(t_ms))
    return _field_text(t_ms)


def _field_text(t_ms: Column) -> Column:
    ms_of_day = F.pmod(t_ms, F.lit(MS_PER_DAY))
    hours = F.call_function("div", ms_of_day, F.lit(MS_PER_HOUR))
    minutes = F.pmod(F.call_function("div", ms_of_day, F.lit(60_000)), F.lit(60))
    seconds = F.pmod(F.call_function("div", ms_of_day, F.lit(MS_PER_SECOND)), F.lit(60))
    tenths = F.call_function("div", F.pmod(ms_of_day, F.lit(MS_PER_SECOND)), F.lit(100))
    return F.concat(
        utc_date_text(t_ms),
        F.lit(" "),
        _two_digits(hours),
        F.lit(":"),
        _two_digits(minutes),
        F.lit(":"),
        _two_digits(seconds),
        F.lit("."),
        tenths.cast("string"),
    )
