"""Column expressions for dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_day(records: DataFrame, moment: str) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    if isinstance(records.schema[moment].dataType, T.TimestampNTZType):
        return F.col(moment).cast("date")
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
