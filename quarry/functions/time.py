"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(c) -> Column:
    """UTC calendar day of a timestamp, whatever spark.sql.session.timeZone says."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(c) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")
