"""Missing-value tests, rounding and key helpers.

Spark keeps NaN apart from NULL and orders NaN above every number, so
``5 < NaN`` is true.  The landed data marks a missing value with either, so
every rule and every completeness test goes through :func:`is_missing` or
:func:`nan_to_null` first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """True when the value is NULL, or NaN for floating-point columns.

    Without a type the column is treated as floating point.
    """
    col = _col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL (no division-by-zero error in ANSI mode)."""
    den = _col(b)
    return F.when(den != 0, _col(a) / den)


def any_missing(schema: T.StructType, cols: Iterable[str]) -> Column:
    """True when any of ``cols`` is NULL (or NaN for floating columns)."""
    types = {f.name: f.dataType for f in schema.fields}
    terms = [is_missing(c, types[c]) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so comparisons behave as for a missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round6(c: str | Column) -> Column:
    """Round to six decimals, ties to even on value x 10^6.

    ``F.round`` rounds half up on the decimal representation and ``F.bround``
    rounds the decimal value; both differ from scaling to micro-units and
    rounding to the nearest integer with ties to even, which ``rint`` does.
    """
    return F.rint(_col(c) * F.lit(1_000_000.0)) / F.lit(1_000_000.0)


def year_of(c: str | Column = "date") -> Column:
    return F.year(_col(c)).cast("int")


def null_safe_key(cols: Iterable[str]) -> Column:
    """A struct of ``cols`` usable as a grouping key where NULL equals NULL."""
    return F.struct(*[F.col(c) for c in cols])


def normalized_double(c: str | Column) -> Column:
    """Canonical form of a double for equality of whole rows.

    Maps every NaN payload to the one NaN literal and -0.0 to 0.0, so rows that
    are equal as values are equal as bytes (grouping, deduplication state).
    """
    col = _col(c)
    return F.when(F.isnan(col), F.lit(float("nan"))).otherwise(col + F.lit(0.0))
