"""Generic DataFrame transformations over dates and ids, independent of any product or table.

last_seen, activity    rolling 28-day state, as full rows or bitmasks
modes, ranking         per-group modes, top-N rows and exact percentiles
runs, funnel, asof     consecutive runs, sessions, funnel steps and as-of joins per id
series, jackknife      weekly lags of daily counts, and error estimates from id buckets
copies, skew, diff     duplicate rows, hot keys, and diffs between two versions
components             connected components of linked ids
"""
