"""Timestamp parsing and truncation to UTC days and Monday-based weeks.

Timestamps are stored as UTC wall-clock values without a time zone (``timestamp_ntz``), so their
dates, weeks and hours do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"[+-]\d\d(?::?\d\d)?"


def _to_utc_sql(timestamp: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"


def parse_timestamp(text: str) -> Column:
    """Parse an ISO-8601 date or date-time, assuming UTC unless it has an offset.

    Invalid dates and all other input return null. The patterns reject values that a plain cast
    would accept, such as ``2024`` or ``18:22``. The cast requires seconds before an offset, so
    they are added when missing.
    """
    with_seconds = f"regexp_replace({text}, '^(.{{16}})(?!:)', '$1:00')"
    return F.expr(rf"""
        CASE
          WHEN {text} RLIKE r'^{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?\z'
            THEN try_cast(substring_index({text}, 'Z', 1) AS timestamp_ntz)
          WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z'
            THEN {_to_utc_sql(f"try_cast({with_seconds} AS timestamp)")}
        END
        """)


def column_as_utc_timestamp(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column of ``df`` to a UTC timestamp."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return F.expr(_to_utc_sql(column))
    return parse_timestamp(f"string({column})")


def to_day(timestamp: str) -> Column:
    """Cast a timestamp to a date."""
    return F.expr(f"CAST({timestamp} AS date)")


def to_week_start(timestamp: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(to_day(timestamp), "week")
