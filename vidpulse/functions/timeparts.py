"""Time arithmetic on epoch-millisecond columns, exact in 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse import config as C

# White space removed around numeric text before it is read as a number.
WHITE_SPACE = " \t\n\r\f\u000b"
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def floor_to(col: Column, n: int) -> Column:
    """``col`` rounded down to a multiple of ``n`` (exact in 64 bits; NULL on underflow)."""
    return F.try_subtract(col.cast("bigint"), F.pmod(col.cast("bigint"), F.lit(n).cast("bigint")))


def floor_div(col: Column, n: int) -> Column:
    """Floor of ``col / n`` for a positive ``n``."""
    return (floor_to(col, n) / F.lit(n)).cast("bigint")


def in_timestamp_range(ms: Column) -> Column:
    """True when ``ms`` can be turned into a timestamp."""
    return F.abs(F.coalesce(ms, F.lit(0))) <= F.lit(C.MAX_ABS_TS_MS)


def ts_of(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; NULL outside the representable range."""
    return F.when(in_timestamp_range(ms), F.timestamp_millis(ms))


def day_int(ms: Column) -> Column:
    """UTC calendar date of ``floor(ms / 1000)`` seconds as the integer yyyyMMdd.

    Times outside the years 1 to 9999 count to the first or last day of that range.
    """
    days = F.coalesce(floor_div(ms, C.DAY_MS), F.when(ms.isNotNull(), F.lit(FIRST_DAY)))
    date = F.when(days.isNotNull(), F.date_from_unix_date(F.greatest(F.least(days, F.lit(LAST_DAY)), F.lit(FIRST_DAY)).cast("int")))
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def day_int_of_ms(ms: int) -> int:
    """Python twin of :func:`day_int` for parameters."""
    import datetime as dt

    d = dt.date(1970, 1, 1) + dt.timedelta(days=max(FIRST_DAY, min(ms // C.DAY_MS, LAST_DAY)))
    return d.year * 10000 + d.month * 100 + d.day


def decimal_or_null(text: Column) -> Column:
    """``text`` read as a decimal number after trimming white space, else NULL."""
    t = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def play_number(value: Column) -> Column:
    """The number after the first comma of a 'playing' value, in seconds of the video; NULL without one."""
    return decimal_or_null(F.get(F.split(value, ","), 1))


def int64_text_or_null(text: Column) -> Column:
    """``text`` read as a signed 64-bit integer after trimming white space, else NULL."""
    t = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def within_skew(tsclient: Column, tsserver: Column, limit_ms: int = C.MAX_CLOCK_SKEW_MS) -> Column:
    """True when ``|tsserver - tsclient| <= limit_ms``; overflow counts as beyond."""
    diff = F.try_subtract(tsserver, tsclient)
    return F.coalesce((diff >= -limit_ms) & (diff <= limit_ms), F.lit(False))
