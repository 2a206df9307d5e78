"""Date and time column expressions.

Staging dates arrive as typed text; parsing is strict ISO ``yyyy-MM-dd`` and
never raises: anything else becomes null (or the open-end sentinel).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity interval for batches and statuses.
OPEN_END = _dt.date(2099, 12, 31)
# Open end of a crew assignment.
CREW_OPEN_END = _dt.date(2099, 12, 30)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text of a real day as a date, anything else null."""
    c = _col(c)
    # The pattern pins the layout; the cast then rejects days that do not exist (2024-02-30, 2024-13-01).
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def open_end_date(c: Column | str, sentinel: _dt.date = OPEN_END) -> Column:
    """:func:`iso_date`, with null, blank or unparseable text read as the open-end sentinel."""
    return F.coalesce(iso_date(c), F.lit(sentinel))


def month_text(c: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c: Column | str) -> Column:
    """First day of a date's month."""
    return F.trunc(_col(c), "month")


def _stamp_text(value: _dt.datetime) -> str:
    return value.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")


def stamp(value: _dt.datetime) -> Column:
    """A run's load time as a local (zone-less) timestamp literal."""
    return F.lit(_stamp_text(value)).cast("timestamp_ntz")


def stamp_zoned(value: _dt.datetime) -> Column:
    """A run's load time as a timestamp read in the session time zone."""
    return F.lit(_stamp_text(value)).cast("timestamp")


def stamp_text(value: _dt.datetime, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A run's load time formatted as text."""
    return F.date_format(stamp(value), pattern)
