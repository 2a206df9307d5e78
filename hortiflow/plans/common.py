"""Shared run parameters and small helpers for the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Load time stamped on rows when a caller gives none; fixed so reruns compare equal.
DEFAULT_LOAD_TIME = _dt.datetime(2025, 12, 31, 18, 0, 0)
# Day at which ages are measured and batches count as closed when a caller gives none.
DEFAULT_AS_OF = _dt.date(2025, 12, 31)


def outcome(value: str) -> Column:
    return F.lit(value).alias("outcome")


def tagged(df: DataFrame, value: str) -> DataFrame:
    """Prefix a frame with a constant ``outcome`` column."""
    return df.select(F.lit(value).alias("outcome"), *[F.col(f"`{c}`") for c in df.columns])
