"""Text comparison that forgives spelling habits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column | str) -> Column:
    """``text`` in lower case without leading and trailing white space of any kind."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
