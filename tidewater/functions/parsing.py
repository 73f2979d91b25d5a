"""Column expressions for cleaning raw sensor data.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. Time helpers work on epoch
microseconds, which makes them independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed by ``strip_ws``: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent. NaN, Infinity, "1,5", "12.5C" and the empty string do not match.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# An optional minus sign and digits, as accepted for integer fields.
PLAIN_INTEGER = r"^-?[0-9]+$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def rstrip_ws(c: Column | str) -> Column:
    """Remove trailing white space."""
    return F.rtrim(col_of(c), F.lit(WHITESPACE))


def device_key(c: Column | str) -> Column:
    """Normalised device id: surrounding white space removed, upper case."""
    return F.upper(strip_ws(c))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; false for null."""
    return F.coalesce(strip_ws(c).rlike(PLAIN_DECIMAL), F.lit(False))


def plain_decimal_value(c: Column | str) -> Column:
    """The value as double when it is a plain decimal number, else null."""
    trimmed = strip_ws(c)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp as an int ``yyyyMMdd``."""
    d = F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp rounded down to the start of its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (toward minus infinity)."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def day_string(day_int: Column | str) -> Column:
    """An int ``yyyyMMdd`` as its 8-character text."""
    return F.lpad(col_of(day_int).cast("string"), 8, "0")


def checked_int(text: Column, type_name: str) -> Column:
    """Strictly parse an optional minus sign and digits into ``type_name``.

    Returns null when the text is not of that form or does not fit the type.
    """
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(type_name))
