"""Reports built on the same sources and definitions as the warehouse tables.

Every report takes a SparkSession and the raw table directory, and returns a DataFrame. Most also
accept ``days``, a single date or a ``DayRange``, and read only the raw partitions needed for it.
"""

from rollcall.reports.account_usage import (
    account_activity_spells,
    account_calendar_actives,
    account_device_clusters,
    account_mau_by_service,
    account_signup_funnel,
    account_source_reconciliation,
    bounce_country_fill,
)
from rollcall.reports.desktop_clients import (
    desktop_activity_bits,
    desktop_attribute_history,
    desktop_country_moves,
    desktop_usual_dimensions,
)
from rollcall.reports.drift import dimension_drift_check
from rollcall.reports.estimates import (
    approx_cap_quantiles,
    approx_heavy_clients,
    approx_mau_sketches,
    approx_weekly_overlap,
    sampled_mau_estimate,
)
from rollcall.reports.experiments import experiment_branch_effects
from rollcall.reports.headline import (
    desktop_mau_change_drivers,
    desktop_mau_confidence,
    desktop_mau_cube,
    desktop_stickiness_confidence,
    kpi_all_products,
    kpi_change_confidence,
)
from rollcall.reports.ids import (
    client_split_uint128,
    device_id_decode,
    fingerprint_id_buckets,
)
from rollcall.reports.mobile_usage import (
    experiment_active_users,
    mobile_daily_searches,
    mobile_days_active_histogram,
    mobile_engagement,
    mobile_tier1_inclusive,
    mobile_version_adoption,
)
from rollcall.reports.pings import (
    extract_search_keys,
    ping_dedup_latest,
    ping_network_mode,
)
from rollcall.reports.quality import (
    account_arrival_completeness,
    desktop_dau_anomalies,
    partition_volume_check,
    pathological_clients,
    ping_quality_report,
    unknown_app_names,
)
from rollcall.reports.retention import (
    desktop_attribution_retention,
    desktop_growth_accounting,
    desktop_survival_curve,
    mobile_cohort_retention,
    mobile_new_profile_retention,
)

__all__ = [
    "account_activity_spells",
    "account_arrival_completeness",
    "account_calendar_actives",
    "account_device_clusters",
    "account_mau_by_service",
    "account_signup_funnel",
    "account_source_reconciliation",
    "approx_cap_quantiles",
    "approx_heavy_clients",
    "approx_mau_sketches",
    "approx_weekly_overlap",
    "bounce_country_fill",
    "client_split_uint128",
    "desktop_activity_bits",
    "desktop_attribute_history",
    "desktop_attribution_retention",
    "desktop_country_moves",
    "desktop_dau_anomalies",
    "desktop_growth_accounting",
    "desktop_mau_change_drivers",
    "desktop_mau_confidence",
    "desktop_mau_cube",
    "desktop_stickiness_confidence",
    "desktop_survival_curve",
    "desktop_usual_dimensions",
    "device_id_decode",
    "dimension_drift_check",
    "experiment_active_users",
    "experiment_branch_effects",
    "extract_search_keys",
    "fingerprint_id_buckets",
    "kpi_all_products",
    "kpi_change_confidence",
    "mobile_cohort_retention",
    "mobile_daily_searches",
    "mobile_days_active_histogram",
    "mobile_engagement",
    "mobile_new_profile_retention",
    "mobile_tier1_inclusive",
    "mobile_version_adoption",
    "partition_volume_check",
    "pathological_clients",
    "ping_dedup_latest",
    "ping_network_mode",
    "ping_quality_report",
    "sampled_mau_estimate",
    "unknown_app_names",
]
