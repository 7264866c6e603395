"""Skew detection: finding hot keys, which have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.days import sql_date
from rollcall.functions.names import format_column_list

# Maximum rows per key to collect in one task: a few megabytes of pings.
HOT_KEY_ROWS = 5_000
# Maximum number of hot keys to inline in a query plan.
MAX_HOT_KEYS = 100_000
# Expected sample size for a key at the threshold. The odds of sampling only half are 1 in 10 ** 7.
_SAMPLES_AT_THRESHOLD = 100


def hot_key_predicate(
    df: DataFrame,
    keys: Sequence[str],
    crowd_rows: int = HOT_KEY_ROWS,
    max_keys: int = MAX_HOT_KEYS,
    day_key: str | None = None,
) -> str | None:
    """Return a SQL predicate matching all keys with over ``crowd_rows`` rows, or None if none exist.

    Callers route hot keys through a skew-tolerant path, and the rest through a cheaper one. Both
    paths must give the same result, because false positives are possible: the predicate may match
    a key with a colliding hash or with half as many rows, and it matches all keys if more than
    ``max_keys`` are hot. Detection takes one scan of the key columns, and hashes and shuffles only
    a sample: 2% of rows at the default threshold.

    ``day_key`` names a date column among the keys. The predicate then also lists the days with hot
    keys, so a scan for their rows can prune the files of all other days, which a hash filter
    alone would not allow.
    """
    key_hash = f"xxhash64({format_column_list(keys)})"
    if crowd_rows > _SAMPLES_AT_THRESHOLD:
        df = df.sample(_SAMPLES_AT_THRESHOLD / crowd_rows, seed=0)
        crowd_rows = _SAMPLES_AT_THRESHOLD // 2
    hashed_df = df.selectExpr(
        f"{key_hash} AS hash", f"date({day_key or 'NULL'}) AS day"
    )
    counts_df = hashed_df.groupBy("hash", "day").count()
    hot_keys = (
        counts_df.filter(f"count > {crowd_rows:d}")
        .orderBy("hash")
        .limit(max_keys + 1)
        .collect()
    )
    if not hot_keys:
        return None
    if len(hot_keys) > max_keys:
        return "true"
    hash_predicate = (
        f"{key_hash} IN ({', '.join(str(row['hash']) for row in hot_keys)})"
    )
    days = {row["day"] for row in hot_keys}
    if None in days:
        return hash_predicate
    day_predicate = f"{day_key} IS NOT NULL AND {day_key} IN ({', '.join(map(sql_date, sorted(days)))})"
    return f"({day_predicate} AND {hash_predicate})"
