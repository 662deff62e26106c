"""Battery voltage bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Battery band labels with their lower voltage bounds, checked top-down; the
# first band whose bound the voltage reaches wins, and anything lower (or a
# missing, NULL or NaN voltage) is the last band.
BATTERY_BANDS = [
    ("Excellent (13.0+)", 13.0),
    ("Good (12.5-12.9)", 12.5),
    ("Fair (12.0-12.4)", 12.0),
    ("Low (11.5-11.9)", 11.5),
]
CRITICAL_BAND = "Critical (<11.5)"


def battery_band(voltage: Column | str) -> Column:
    """The band label of a voltage.

    Spark orders NaN above every number, so NaN is tested first: a document
    store ranks it below every threshold, which puts it in the critical band.
    """
    voltage = F.col(voltage) if isinstance(voltage, str) else voltage
    band = F.when(voltage.isNull() | F.isnan(voltage), F.lit(CRITICAL_BAND))
    for label, lower in BATTERY_BANDS:
        band = band.when(voltage >= F.lit(lower), F.lit(label))
    return band.otherwise(F.lit(CRITICAL_BAND))
