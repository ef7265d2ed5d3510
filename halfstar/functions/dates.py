"""Date expressions for epoch seconds, always in UTC regardless of the session time zone.

Values that overflow the result type return null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000


def epoch_to_timestamp(seconds: str = "rated_ts") -> Column:
    """Convert epoch ``seconds`` (a column name or SQL expression) to a timestamp."""
    return F.expr(
        f"timestamp_seconds(if({seconds} <= {_MAX_TIMESTAMP_SECONDS}, {seconds}, NULL))"
    )


def epoch_day(seconds: str = "rated_ts") -> Column:
    """Return the number of whole days since the epoch."""
    return F.expr(f"floor({seconds} / {SECONDS_PER_DAY})")


def utc_date(seconds: str = "rated_ts") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(seconds).try_cast("int"))


def utc_year(seconds: str = "rated_ts") -> Column:
    """Extract the UTC year from epoch seconds."""
    return F.year(utc_date(seconds))
