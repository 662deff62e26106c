"""Exact decimal arithmetic for averages and percentages.

``avg`` of a DECIMAL(10,2) keeps only six places before the final rounding, so
a true mean of 0.00499975 would round up to 0.01. These helpers divide the
exact decimal sum by the count (twenty places kept) and then round half away
from zero, as a relational database does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_mean(value: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Mean of the non-NULL values, rounded half away from zero; NULL if none.

    The input must be an exact numeric (integer or decimal) column.
    """
    value = F.col(value) if isinstance(value, str) else value
    mean = F.try_divide(F.sum(value), F.count(value))
    return F.round(mean, scale).cast(DecimalType(precision, scale))


def exact_percent(part: Column | str, whole: Column | str, scale: int = 2,
                  precision: int = 5) -> Column:
    """``part * 100 / whole`` on integers, exact, rounded half away from zero."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    ratio = F.try_divide(part.cast(DecimalType(20, 0)) * F.lit(100), whole.cast(DecimalType(20, 0)))
    return F.round(ratio, scale).cast(DecimalType(precision, scale))
