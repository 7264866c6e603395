"""Business definitions shared by all jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from rollcall.days import DayRange

# Maps tier-1 country names (used by account events) to country codes (used by the browsers).
# The code for the United Kingdom is UK; rows marked GB are not counted as tier 1.
TIER1_COUNTRIES = {
    "United States": "US",
    "France": "FR",
    "Germany": "DE",
    "United Kingdom": "UK",
    "Canada": "CA",
}

# Mobile apps included in the top-line metrics, mapped to their product display names.
MOBILE_PRODUCTS = {
    "Heron": "Heron {os}",
    "HeronHub": "HeronHub",
    "HeronTV": "HeronTV",
    "Lumen": "Lumen {os}",
    "Wren": "Heron Lite",
}
MOBILE_SYSTEMS = ("Android", "iOS")

# Placeholder client ID sent by many unrelated installations instead of their own.
PLACEHOLDER_CLIENT = "c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0"

# Ping counters above this threshold are treated as corrupt and counted as 0.
COUNTER_CAP = 100_000

# Aggregates are split into this many ID buckets so that their error can be estimated.
ID_BUCKETS = 20

# A desktop client counts as actively browsing on days when it visits at least five pages.
PAGES_VISITED = "scalar_parent_browser_engagement_total_uri_count_sum"
VISITED_5_URI = f"{PAGES_VISITED} >= 5"

# The first date on which each source has a full 28-day lookback window. Account metrics come
# from the one-time export until the cutover to the live logs.
FIRST_MOBILE_MAU_DAY = date(2017, 1, 28)
FIRST_EXPORT_MAU_DAY = date(2017, 10, 28)
FIRST_LIVE_MAU_DAY = date(2019, 3, 28)

# Default date range for jobs that require one. It starts the day after the initial desktop
# last-seen snapshot.
DEFAULT_DAYS = DayRange(date(2019, 2, 1), date(2019, 4, 30))


@dataclass(frozen=True)
class Vocabulary:
    """Overridable business definitions for the mobile and account tables.

    Use the same definitions for all runs on a warehouse; changing them requires a full rebuild.
    """

    tier1_countries: Mapping[str, str] = field(default_factory=TIER1_COUNTRIES.copy)
    mobile_products: Mapping[str, str] = field(default_factory=MOBILE_PRODUCTS.copy)
    mobile_systems: Sequence[str] = MOBILE_SYSTEMS
    placeholder_client: str = PLACEHOLDER_CLIENT
    counter_cap: int = COUNTER_CAP
    first_mobile_day: date = FIRST_MOBILE_MAU_DAY
    first_export_day: date = FIRST_EXPORT_MAU_DAY
    first_live_day: date = FIRST_LIVE_MAU_DAY


DEFAULT_VOCABULARY = Vocabulary()
