"""Lifetime summary with one row per desktop client, updated incrementally in batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.days import DATE_COLUMN
from rollcall.plans.desktop import filter_identified_rows
from rollcall.sources.tables import Table, Warehouse
from rollcall.vocabulary import VISITED_5_URI


def merge_lifetimes(table: Table, batch_df: DataFrame) -> None:
    """Upsert a batch's clients into the lifetime table.

    A client's active days are stored as one bitmask per month, and all other fields as a minimum
    or maximum. The merge is idempotent and order-independent, so batches may overlap, repeat or
    arrive out of order, and an interrupted batch can safely be retried.
    """
    lifetimes_df = _aggregate_lifetimes(batch_df)
    if table.exists():
        joined_df = (
            table.read()
            .alias("old")
            .join(lifetimes_df.alias("new"), "client_id", "full")
        )
        lifetimes_df = joined_df.selectExpr(
            "client_id",
            "least(old.earliest, new.earliest) AS earliest",
            "greatest(old.latest, new.latest) AS latest",
            "greatest(old.last_visited_5_uri, new.last_visited_5_uri) AS last_visited_5_uri",
            """coalesce(
                map_zip_with(old.months, new.months, (_, a, b) -> nvl(a, 0) | nvl(b, 0)),
                old.months,
                new.months) AS months""",
        )
    table.overwrite(lifetimes_df)


def client_lifetimes(batches: Iterable[DataFrame], warehouse: Warehouse) -> DataFrame:
    """Merge batches of delivered desktop rows into the lifetime table, and return the table."""
    table = warehouse.table("desktop_lifetimes", day_column=None)
    for batch_df in batches:
        merge_lifetimes(table, batch_df)
    return table.read().selectExpr(
        "client_id",
        "earliest.day AS first_seen",
        "latest.day AS last_seen",
        "aggregate(map_values(months), 0L, (days, mask) -> days + bit_count(mask)) AS active_days",
        "earliest.source AS first_source",
        "latest.country AS last_country",
        "last_visited_5_uri",
    )


def _aggregate_lifetimes(batch_df: DataFrame) -> DataFrame:
    min_max_aggs = [
        expr("min(earliest) AS earliest"),
        expr("max(latest) AS latest"),
        expr("max(last_visited_5_uri) AS last_visited_5_uri"),
    ]
    daily_df = filter_identified_rows(batch_df).selectExpr(
        "client_id",
        f"trunc({DATE_COLUMN}, 'month') AS month",
        f"shiftleft(1, day({DATE_COLUMN}) - 1) AS mask",
        f"struct({DATE_COLUMN} AS day, attribution.source) AS earliest",
        f"struct({DATE_COLUMN} AS day, country) AS latest",
        f"if({VISITED_5_URI}, {DATE_COLUMN}, NULL) AS last_visited_5_uri",
    )
    monthly_df = daily_df.groupBy("client_id", "month").agg(
        *min_max_aggs, expr("bit_or(mask) AS mask")
    )
    return monthly_df.groupBy("client_id").agg(
        *min_max_aggs,
        expr("map_from_entries(collect_list(struct(month, mask))) AS months"),
    )
