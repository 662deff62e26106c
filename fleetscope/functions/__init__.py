"""Column helpers shared by the fleet reports."""

from fleetscope.functions.bands import BATTERY_BANDS, battery_band
from fleetscope.functions.buckets import balanced_buckets
from fleetscope.functions.documents import (
    CONTENT_FIELDS,
    newest_per_key,
    unique_documents,
)
from fleetscope.functions.numeric import exact_mean, exact_percent
from fleetscope.functions.time import (
    instant,
    months_before,
    parse_instant,
    trailing_cutoff,
    utc_date,
    utc_hour,
    utc_month,
)

__all__ = [
    "BATTERY_BANDS",
    "balanced_buckets",
    "CONTENT_FIELDS",
    "battery_band",
    "exact_mean",
    "exact_percent",
    "instant",
    "months_before",
    "newest_per_key",
    "parse_instant",
    "trailing_cutoff",
    "unique_documents",
    "utc_date",
    "utc_hour",
    "utc_month",
]
