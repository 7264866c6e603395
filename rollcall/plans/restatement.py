"""Process restatements: partitions that upstream has corrected and redelivered."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.days import (
    DATE_COLUMN,
    DayRange,
    collect_distinct_days,
    get_affected_ranges,
    merge_ranges,
)
from rollcall.functions.names import flatten_struct
from rollcall.operators.copies import deduplicate
from rollcall.operators.diff import diff_by_key
from rollcall.plans.desktop import Desktop
from rollcall.plans.family import Family
from rollcall.sources.inputs import DELIVERY_DATE, Inputs


def partition_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the client-days that a restatement would add, remove or change, without applying it."""
    inputs = Inputs(spark, source_dir)
    restated_df = inputs.read("desktop_restated")
    is_restated_day = col(DELIVERY_DATE).isin(
        collect_distinct_days(restated_df, DELIVERY_DATE)
    )
    stored_df = inputs.read("desktop_daily").filter(is_restated_day)
    keys = ["client_id", DELIVERY_DATE]
    old_df = deduplicate(stored_df, keys)
    new_df = deduplicate(restated_df, keys)
    return diff_by_key(old_df, new_df, keys).selectExpr(
        DELIVERY_DATE,
        "client_id",
        "status",
        "array_join(changed_columns, ',') AS changed_columns",
    )


def replace_partitions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite restated partitions of the desktop deliveries table, and return the full table.

    All restated partitions are replaced atomically, and the others are left untouched. Partitions
    that the table has never held are first loaded from the original delivery.
    """
    desktop = Desktop(spark, source_dir, warehouse_dir)
    desktop.store_originals(~col(DELIVERY_DATE).isin(desktop.deliveries.days()))
    restated_days = desktop.accept(desktop.inputs.read_as_delivered("desktop_restated"))
    stored_df = flatten_struct(desktop.deliveries.read(), "attribution")
    return stored_df.withColumn("restated", col(DELIVERY_DATE).isin(restated_days))


def restate_partitions(
    family: Family, changed_days: Collection[date], end_date: date
) -> None:
    """Rewrite the downstream partitions affected by changes to the raw rows for ``changed_days``.

    This covers each changed day and the following 27 days, up to ``end_date``. The last-seen
    partitions are replaced atomically. The family's other tables are also refreshed if they
    exist, so that later runs and views do not read stale rows.
    """
    if family.daily.exists():
        for days in merge_ranges(map(DayRange.single, changed_days)):
            family.store_daily(days)
    affected_ranges = get_affected_ranges(changed_days, end_date)
    if affected_ranges:
        family.backfill_last_seen(*affected_ranges)
    if family.active_users.exists():
        for days in affected_ranges:
            family.store_active_users(days)
    family.refresh_side_tables(changed_days)


def repair_after_restatement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply a restatement to the desktop tables, and return the last-seen rows that changed.

    Missing last-seen partitions are first backfilled from the previous delivery.
    """
    desktop = Desktop(spark, source_dir, warehouse_dir)
    restated_df = desktop.inputs.read_as_delivered("desktop_restated")
    combined_df = desktop.delivered().unionByName(restated_df, allowMissingColumns=True)
    span = DayRange.spanning(combined_df, DELIVERY_DATE)
    pending_days = desktop.last_seen.unfinished(span)
    if pending_days or not desktop.last_seen.exists():
        desktop.backfill_last_seen(pending_days)

    restated_days = desktop.accept(restated_df)
    affected_days = {
        day for days in get_affected_ranges(restated_days, span.last) for day in days
    }
    keys = [DATE_COLUMN, "client_id"]
    value_columns = ["country", "days_since_seen", "days_since_visited_5_uri"]
    before_df = desktop.last_seen.read(affected_days).selectExpr(*keys, *value_columns)
    restate_partitions(desktop, restated_days, span.last)
    after_df = desktop.last_seen.read(affected_days).selectExpr(*keys, *value_columns)

    # Spark sorts on a prefix of the first key, so put the id before the low-cardinality date.
    return diff_by_key(before_df, after_df, ["client_id", DATE_COLUMN]).selectExpr(
        *keys,
        "status AS change_kind",
        *(
            f"{side}.{column} AS {side}_{column}"
            for column in value_columns
            for side in ("old", "new")
        ),
    )
