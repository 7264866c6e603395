"""Functions for dates and TIMESTAMP_NTZ values, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains a timestamp."""
    return expr(
        f"({timestamp} - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {seconds:d} SECONDS"
    )


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS TIMESTAMP_NTZ))"
    )


def count_distinct_days(date_col: str, condition: str = "true") -> Column:
    """Count the distinct dates matching a SQL condition. Each group must span at most one month.

    Deduplicates with a day-of-month bitmask, avoiding the extra shuffle of ``count(DISTINCT)``.
    """
    return expr(
        f"bit_count(bit_or(if({condition}, shiftleft(1L, day({date_col})), 0)))"
    )
