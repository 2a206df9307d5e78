"""Numeric column expressions with explicit null, NaN and zero policies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN counts as missing: turn it into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """Null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def fill_int(c: Column | str, default: int = 0) -> Column:
    """Fill nulls (and NaN) with ``default``, then truncate toward zero to a long."""
    c = _col(c)
    return F.coalesce(nan_to_null(c.cast("double")), F.lit(float(default))).cast("long")


def lenient_long(c: Column | str, default: int = 0) -> Column:
    """Text read as a number and truncated toward zero; null, blank or unparseable gives ``default``."""
    text = F.trim(_col(c).cast("string"))
    # The cast alone would also take the suffixes of literals, as in 12d.
    parsed = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    parsed = F.when(F.isnan(parsed) | (F.abs(parsed) == float("inf")), None).otherwise(parsed)
    return F.coalesce(parsed.try_cast("long"), F.lit(default).cast("long"))


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b``, null when ``b`` is null or zero."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def positive_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b``, null when ``b`` is null, zero or negative."""
    a, b = _col(a), _col(b)
    return F.when(b > 0, a.cast("double") / b.cast("double"))


def ratio_zero_on_zero(a: Column | str, b: Column | str) -> Column:
    """``a / b``, 0 when ``b`` is 0."""
    a, b = _col(a), _col(b)
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def finite_or_default(c: Column | str, default: int = 0) -> Column:
    """Infinity, NaN and null become ``default``, then integer."""
    c = _col(c).cast("double")
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(bad, F.lit(default)).otherwise(c).cast("long")


def lenient_double(c: Column | str, default: float = 0.0) -> Column:
    """Text read as a number; null, blank, unparseable or non-finite gives ``default``."""
    text = F.trim(_col(c).cast("string"))
    # The cast alone would also take the suffixes of literals, as in 12d.
    parsed = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    parsed = F.when(F.isnan(parsed) | (F.abs(parsed) == float("inf")), None).otherwise(parsed)
    return F.coalesce(parsed, F.lit(float(default)))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as not holding)."""
    return F.coalesce(condition, F.lit(False)).cast("int")
