"""Apply user deletion requests to the stored tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, expr, lit, octet_length

from rollcall.days import DATE_COLUMN, collect_distinct_days, sql_date
from rollcall.functions.names import quote
from rollcall.plans.desktop import Desktop
from rollcall.plans.family import Family
from rollcall.plans.schedule import FAMILIES
from rollcall.session import materialize, run_concurrently
from rollcall.sources.tables import Table, Warehouse
from rollcall.vocabulary import DEFAULT_DAYS

# Maps each family to its name in the deletion requests and the SQL that normalizes the id.
_REQUEST_MAPPINGS = {
    "desktop": ("desktop", "subject_id"),
    "mobile": ("mobile", "lower(subject_id)"),
    "accounts": ("accounts", "subject_id"),
    "export": ("accounts", "subject_id"),
}

# Per-executor memory limit for the broadcast ids; fits over half a million UUIDs.
MAX_BROADCAST_BYTES = 64 * 2**20
# Hash table overhead per id, in addition to the id string itself.
_ENTRY_BYTES = 64


def erase_requested_ids(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_DAYS.last,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Apply deletion requests made up to ``cutoff`` to every day of all daily and last-seen tables.

    Missing tables are built first. Only partitions containing a requested id are rewritten, so
    the job is idempotent and a rerun completes an interrupted run. The report has one row per
    table and day. Aggregates and the raw source are not modified, so run this again after any
    job that rebuilds past days.
    """
    folder = Warehouse(spark, warehouse_dir).folder

    def erase_from_family(family: Family) -> DataFrame:
        request_family, id_expr = _REQUEST_MAPPINGS[family.name]
        requests = family.inputs.read("deletion_requests").filter(
            f"family = '{request_family}' AND date(requested_at) <= {sql_date(cutoff)}"
        )
        ids = materialize(
            requests.selectExpr(f"{id_expr} AS {family.rule.id_column}").distinct()
        )
        reports = (
            erase_ids(table, ids).selectExpr(
                f"'{family.name}' AS source", f"'{layer}' AS layer", "*"
            )
            for layer, table in _ensure_id_tables(family).items()
        )
        return reduce(DataFrame.unionByName, reports)

    jobs = (
        partial(erase_from_family, family_cls(spark, source_dir, folder))
        for family_cls in FAMILIES
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))


def erase_ids(
    table: Table, ids: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Atomically delete rows matching ``ids``, and return erased and remaining row counts per day.

    If the ids fit in ``broadcast_bytes``, they are broadcast so that the affected partitions are
    filtered and rewritten without a shuffle. Otherwise a regular join is used.

    Superseded files written by this run are deleted. The library does not delete files from
    earlier runs: they are logged, and the erasure is complete once a retention job removes them.
    """
    estimated_bytes = F.sum(octet_length(concat_ws("", *ids.columns)) + _ENTRY_BYTES)
    if (
        can_broadcast := (ids.select(estimated_bytes).first()[0] or 0)
        <= broadcast_bytes
    ):
        ids = broadcast(ids)
    erased_by_day = (
        table.read()
        .join(ids, ids.columns, "semi")
        .groupBy(col(table.day_column).alias(DATE_COLUMN))
    )
    erased_by_day = materialize(erased_by_day.agg(expr("count(*) AS rows_erased")))
    if affected_days := collect_distinct_days(erased_by_day):
        rows = table.read(affected_days)
        retained_rows = rows.join(ids, ids.columns, "anti").selectExpr(
            *map(quote, rows.columns)
        )
        table.rewrite(retained_rows, affected_days, arranged=can_broadcast)
    if undeleted_paths := table.discard_superseded():
        logging.getLogger(__name__).warning(
            "erased rows may remain in %s", ", ".join(undeleted_paths)
        )
    remaining_by_day = table.read().groupBy(col(table.day_column).alias(DATE_COLUMN))
    counts = erased_by_day.join(
        remaining_by_day.agg(expr("count(*) AS rows_left")), DATE_COLUMN, "full"
    ).fillna(0)
    return counts.selectExpr("*", "rows_erased > 0 AS rewritten")


def _ensure_id_tables(family: Family) -> dict[str, Table]:
    """Return the family's tables that contain ids, building any missing daily or last-seen table."""
    layers = {"daily": family.daily, "last_seen": family.last_seen}
    optional_tables = {"handed_over": family.handed_over}
    if isinstance(family, Desktop):
        # Desktop input is already at daily grain, so the deliveries table can serve as the daily table.
        if family.daily.exists():
            optional_tables["deliveries"] = family.deliveries
        else:
            layers["daily"] = family.deliveries
            if not family.deliveries.note("has_originals"):
                family.store_originals(lit(True))
    elif not family.daily.exists():
        family.store_daily(family.span().with_lookback())
    if not family.last_seen.exists():
        family.backfill_last_seen(family.span())
    return layers | {
        name: table for name, table in optional_tables.items() if table.exists()
    }
