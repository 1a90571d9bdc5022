"""Conversions between the exchange form (epoch milliseconds) and readable times.

All conversions are zone-independent: timestamps are wall-clock
``timestamp_ntz`` values, and the milliseconds count from
1970-01-01 00:00:00 read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.parsing import col_of

MS_PER_DAY = 86_400_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def ms_to_timestamp(c: str | Column) -> Column:
    """Epoch ms to a wall-clock timestamp, dropping the sub-second part (floor)."""
    ms = col_of(c)
    return F.timestamp_add("SECOND", F.floor(ms / 1000).cast("bigint"), _epoch_ntz())


def ms_to_date(c: str | Column) -> Column:
    """Epoch ms to the calendar date it falls on."""
    ms = col_of(c)
    return F.date_add(_epoch_date(), F.floor(ms / MS_PER_DAY).cast("int"))


def ms_to_hhmm(c: str | Column) -> Column:
    """Milliseconds since midnight to zero-padded ``HH:mm``; NULL stays NULL."""
    ms = col_of(c)
    hh = F.lpad(F.floor(ms / 3_600_000).cast("string"), 2, "0")
    mm = F.lpad(F.floor((ms % 3_600_000) / 60_000).cast("string"), 2, "0")
    return F.when(ms.isNotNull(), F.concat(hh, F.lit(":"), mm))


def timestamp_to_ms(c: str | Column) -> Column:
    """Wall-clock timestamp_ntz to epoch ms (read as UTC)."""
    ts = col_of(c)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ts).cast("bigint")


def date_to_ms(c: str | Column) -> Column:
    """A date to the epoch ms of its midnight."""
    d = col_of(c)
    return F.datediff(d, _epoch_date()).cast("bigint") * MS_PER_DAY


def hhmm_to_ms(c: str | Column) -> Column:
    """``HH:mm`` text to milliseconds since midnight."""
    s = col_of(c)
    hh = F.substring(s, 1, 2).cast("bigint")
    mm = F.substring(s, 4, 2).cast("bigint")
    return F.when(s.isNotNull(), hh * 3_600_000 + mm * 60_000)
