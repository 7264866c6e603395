"""Functions for sanitizing untrusted numeric values reported by clients."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rollcall.vocabulary import COUNTER_CAP

# The first day of year 1 and the last of year 9999, in days since 1970-01-01.
_MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days
_MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def plausible_count(counter: str, cap: int = COUNTER_CAP) -> Column:
    """Return the counter if it is in ``0..cap``, else 0, so outliers cannot overflow or skew sums."""
    return expr(f"if({counter} >= 0 AND {counter} <= {cap:d}, {counter}, 0)")


def date_or_null(epoch_days: str) -> Column:
    """Convert days since 1970-01-01 to a date; null outside the years 1 to 9999."""
    in_range = f"{epoch_days} >= {_MIN_EPOCH_DAY} AND {epoch_days} <= {_MAX_EPOCH_DAY}"
    return expr(f"if({in_range}, date_from_unix_date(int({epoch_days})), NULL)")
