"""Register the stored tables and reporting views in the catalog for SQL users."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rollcall.days import DATE_COLUMN
from rollcall.plans import accounts, desktop, mobile
from rollcall.plans.schedule import FAMILIES
from rollcall.session import run_concurrently
from rollcall.sources.folders import Folder
from rollcall.sources.tables import Warehouse
from rollcall.sources.views import View, define_view
from rollcall.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_SOURCE_FILE = "source.txt"


def aggregate_views(
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> dict[str, list[View]]:
    """Return the reporting views for each active-users table."""
    account_views = [
        accounts.dimensions_view(vocabulary),
        accounts.totals_view(vocabulary),
    ]
    return {
        "desktop_active_users": [desktop.TOTALS_VIEW],
        "mobile_active_users": [
            mobile.DIMENSIONS_VIEW,
            mobile.products_view(vocabulary),
        ],
        "accounts_active_users": account_views,
    }


def publish_views(
    spark: SparkSession,
    warehouse_dir: str,
    source_dir: str | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    lasting: bool = True,
) -> list[str]:
    """Register the stored tables and their views without computing data, and return the names.

    The views reference directories rather than files, so they pick up new logs and overwritten
    partitions without being registered again. With ``lasting``, they are persisted in the current
    database and visible to every session that shares the catalog. Two views read raw rows; the
    warehouse saves the first ``source_dir`` it is given as their default source.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    folder = Folder(spark, warehouse_dir)
    base_tables = {
        f"{family.name}_{layer}": []
        for family in FAMILIES
        for layer in ("daily", "last_seen")
    }
    queries = {}
    for name, views in (base_tables | aggregate_views(vocabulary)).items():
        if (table := warehouse.table(name)).exists():
            queries |= {name: table.live_query()} | {
                view.name: view.over(table) for view in views
            }

    if folder.has(_SOURCE_FILE):
        source_dir = source_dir or folder.read_text(_SOURCE_FILE)
    elif source_dir:
        folder.publish_text(_SOURCE_FILE, Folder(spark, source_dir).path)
    if source_dir:
        desktop_family = desktop.Desktop(spark, source_dir, warehouse_dir)
        if all(
            Folder(spark, source_dir).has(f"{log_table}.parquet")
            for log_table in accounts.LOG_TABLES.values()
        ):
            queries["account_all_events"] = accounts.all_events_query(
                desktop_family.inputs
            )
        if desktop_family.by_country.exists():
            queries |= dict.fromkeys(
                desktop.COUNTRY_VIEW_NAMES, desktop_family.countries_query()
            )

    run_concurrently(
        spark, (partial(define_view, spark, *view, lasting) for view in queries.items())
    )
    return list(queries)


def view_coverage_report(spark: SparkSession) -> DataFrame:
    """Return daily row and user counts per published reporting view, to check its date coverage."""
    aggregate_view_names = [
        view.name for views in aggregate_views().values() for view in views
    ]
    columns_by_view = dict.fromkeys(
        [*aggregate_view_names, "mostly_materialized_view"], f"{DATE_COLUMN}, mau, dau"
    )
    columns_by_view["account_all_events"] = (
        "date(submission_timestamp), bigint(NULL), bigint(NULL)"
    )
    queries = (
        f"""SELECT '{name}' AS view_name, {DATE_COLUMN},
            count(*) AS row_count, sum(mau) AS mau, sum(dau) AS dau
        FROM (SELECT {columns} FROM {name}) AS days({DATE_COLUMN}, mau, dau) GROUP BY {DATE_COLUMN}"""
        for name, columns in columns_by_view.items()
    )
    reports = run_concurrently(spark, (partial(spark.sql, query) for query in queries))
    return reduce(DataFrame.unionByName, reports)
