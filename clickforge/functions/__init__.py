"""Column-level helpers shared by the operators and jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_floor(ts: Column, seconds: int) -> Column:
    """``ts`` truncated to a whole multiple of ``seconds`` since the epoch (UTC),
    the same whatever the session time zone."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
