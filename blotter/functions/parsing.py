"""Column expressions that type the delivered text.

Every parser here is a native Spark expression, so it runs inside whole-stage
codegen and never leaves the JVM.  Two kinds exist:

* lenient parsers turn bad text into NULL and the row is kept;
* strict parsers also give NULL for bad text, and :func:`strict_failed` tells
  a caller that a non-empty value failed, so that the load can quarantine the
  row or abort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year/month/day hour:minute:second AM|PM on a 12-hour clock; fields may be unpadded.
_TS_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])\z"
_DATE_PATTERN = r"^\d{4}/\d{2}/\d{2}\z"
_TIME_PATTERN = r"^([01]\d|2[0-3]):([0-5]\d)\z"
_INT_PATTERN = r"^\s*[+-]?\d+\s*\z"
_DOUBLE_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; nothing is trimmed, so a single space survives."""
    return F.nullif(col_of(c), F.lit(""))


def lenient_bigint(c: str | Column) -> Column:
    """Text to a whole number rounded half away from zero; junk or overflow is NULL.

    ``12.0`` is 12, ``12.5`` is 13, ``1e3`` is 1000.
    """
    return blank_to_null(c).try_cast("decimal(38,0)").try_cast("bigint")


def lenient_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy/M/d h:m:s AM`` (12-hour clock) to a wall-clock timestamp_ntz.

    The text is checked against the layout once, then read by Spark's
    datetime parser with an explicit UTC offset appended, so the instant never
    depends on the session time zone (no daylight-saving gap can move it);
    that instant, counted from the epoch, is the wall-clock value.
    Impossible dates or clock values give NULL.
    """
    s = blank_to_null(c)
    instant = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy/M/d h:m:s a Z"))
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(s.rlike(_TS_PATTERN), wall)


def strict_date(c: str | Column) -> Column:
    """``yyyy/MM/dd`` to a date; anything else is NULL."""
    s = blank_to_null(c)
    return F.when(s.rlike(_DATE_PATTERN), F.try_to_date(s, "yyyy/MM/dd"))


def strict_time(c: str | Column) -> Column:
    """``HH:mm`` on a 24-hour clock, kept as that text; anything else is NULL."""
    s = blank_to_null(c)
    return F.when(s.rlike(_TIME_PATTERN), s)


def strict_int(c: str | Column, dtype: str = "int") -> Column:
    """Integer text to ``dtype`` (int or smallint); fractions, junk and overflow are NULL."""
    s = blank_to_null(c)
    return F.when(s.rlike(_INT_PATTERN), s.try_cast(dtype))


def strict_smallint(c: str | Column) -> Column:
    """Integer text within the 16-bit range, returned as int."""
    return strict_int(c, "smallint").cast("int")


def strict_double(c: str | Column) -> Column:
    """A decimal number to a double; type suffixes, hexadecimal and other notations are NULL."""
    s = blank_to_null(c)
    return F.when(s.rlike(_DOUBLE_PATTERN), s.try_cast("double"))


def parse_flag(c: str | Column) -> Column:
    """True only for case-insensitive ``true``; everything else, NULL included, is false."""
    return F.lower(col_of(c)).eqNullSafe(F.lit("true"))


def strict_failed(text: str | Column, parsed: Column) -> Column:
    """A non-empty value that the strict parser rejected."""
    return blank_to_null(text).isNotNull() & parsed.isNull()


PARSERS = {
    "lenient_id": lenient_bigint,
    "lenient_ts": lenient_timestamp,
    "strict_date": strict_date,
    "strict_time": strict_time,
    "strict_smallint": strict_smallint,
    "strict_int": strict_int,
    "strict_double": strict_double,
    "text": blank_to_null,
    "flag": parse_flag,
}
