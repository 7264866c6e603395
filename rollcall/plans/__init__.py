"""The jobs that build and maintain the stored tables, and the views over them.

Every job takes a session and the folder of raw tables, and returns a DataFrame. Jobs that write
also take ``warehouse_dir``; without it they write to a new folder in the shared scratch space.
``days`` is one date, a ``DayRange``, or None for all days of the source.
"""

from rollcall.plans.accounts import (
    account_all_events,
    account_last_seen,
    account_mau_by_dimensions,
    account_mau_raw,
    account_mau_total,
    account_users_daily,
    export_last_seen,
    export_users_daily,
)
from rollcall.plans.backfill import backfill_resume, desktop_serial_replay
from rollcall.plans.compaction import compact_raw_pings
from rollcall.plans.custom import custom_sql_job
from rollcall.plans.desktop import (
    desktop_last_seen_backfill,
    desktop_last_seen_init,
    desktop_last_seen_step,
    desktop_mau_by_dimensions,
    desktop_mau_total,
    mostly_materialized_view,
)
from rollcall.plans.erasure import erase_requested_ids
from rollcall.plans.loading import (
    detect_landing_schema,
    load_desktop_ndjson,
    load_export_csv,
)
from rollcall.plans.mobile import (
    mobile_clients_daily,
    mobile_last_seen,
    mobile_last_seen_init,
    mobile_mau_by_dimensions,
    mobile_mau_by_product,
)
from rollcall.plans.restatement import (
    partition_diff,
    repair_after_restatement,
    replace_partitions,
)
from rollcall.plans.schedule import (
    rebucket_aggregates,
    scheduled_day_run,
    warehouse_rebuild,
)

__all__ = [
    "account_all_events",
    "account_last_seen",
    "account_mau_by_dimensions",
    "account_mau_raw",
    "account_mau_total",
    "account_users_daily",
    "backfill_resume",
    "compact_raw_pings",
    "custom_sql_job",
    "desktop_last_seen_backfill",
    "desktop_last_seen_init",
    "desktop_last_seen_step",
    "desktop_mau_by_dimensions",
    "desktop_mau_total",
    "desktop_serial_replay",
    "detect_landing_schema",
    "erase_requested_ids",
    "export_last_seen",
    "export_users_daily",
    "load_desktop_ndjson",
    "load_export_csv",
    "mobile_clients_daily",
    "mobile_last_seen",
    "mobile_last_seen_init",
    "mobile_mau_by_dimensions",
    "mobile_mau_by_product",
    "mostly_materialized_view",
    "partition_diff",
    "rebucket_aggregates",
    "repair_after_restatement",
    "replace_partitions",
    "scheduled_day_run",
    "warehouse_rebuild",
]
