"""Small expressions for class labels, display names and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.parsing import col_of

UNKNOWN = "Unknown"


def decode_index(labels: str | Column, index: str | Column) -> Column:
    """Class index (a double) to its name in ``labels``.

    A whole number from 0 to len(labels) - 1 picks that element; any other
    value, NULL, or a NULL label list gives ``Unknown``.
    """
    arr, i = col_of(labels), col_of(index)
    ok = (i == F.floor(i)) & (i >= 0) & (i < F.size(arr))
    return F.coalesce(F.when(ok, F.get(arr, i.cast("int"))), F.lit(UNKNOWN))


def display_model_name(c: str | Column) -> Column:
    """``linear_svc`` to ``Linear Svc``: underscores become spaces, words capitalised."""
    return F.initcap(F.regexp_replace(col_of(c), "_", " "))


def fill_unknown(c: str | Column) -> Column:
    """A NULL district or neighbourhood becomes ``Unknown``."""
    return F.coalesce(col_of(c), F.lit(UNKNOWN))


def percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``part * 100 / whole`` rounded half away from zero to ``places`` decimals.

    Computed in integer arithmetic on the exact ratio, so no binary rounding
    of an intermediate double can move a value across a rounding boundary.
    Both inputs must be non-negative counts; NULL when ``whole`` is 0.
    """
    p, w = col_of(part).cast("bigint"), col_of(whole).cast("bigint")
    scale = 10 ** places
    numer = p * (200 * scale) + w
    denom = w * 2
    rounded = whole_div(numer, denom)
    return F.when(w > 0, rounded.cast("double") / float(scale))


def whole_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs (SQL ``div``), without a double in between."""
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, 0.0 where den is 0."""
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(d != 0, n / d).otherwise(F.lit(0.0))
