"""Parsing the naive local times stored as text.

Scheduled call times and reading times arrive as text in several shapes. Only
ISO 8601 date-times are accepted: ``YYYY-MM-DD``, a space or ``T``,
``HH:MM``, then optional seconds and an optional fraction. Anything else
(a bare time, a day-first date, ``N/A``, free text) and impossible dates
give NULL, so a bad time loses the field and never the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a time: date, space or T, hours and minutes, optional
# seconds with an optional fraction, and nothing after it, not even a line feed.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"


def parse_local_time(text: Column) -> Column:
    """Text to ``timestamp_ntz``, NULL when the text is not an ISO date-time."""
    return F.when(
        text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def to_day(ts: Column) -> Column:
    """Calendar date of a parsed time."""
    return F.to_date(ts)


def day_text(ts: Column) -> Column:
    """Calendar date of a parsed time formatted ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def hour_start(ts: Column) -> Column:
    """Start of the hour containing a parsed time, still without a zone."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")
