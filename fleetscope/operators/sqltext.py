"""Pieces of DuckDB SQL shared by the statements that state each report's result.

Each report module keeps, next to its function, a SQL statement that states
the same result over tables registered as views under their dataset names.
The tests run those statements in DuckDB and compare. The pieces below keep
the statements exact where the obvious SQL is not (DuckDB averages decimals
as doubles and truncates hours in its own session zone).
"""

from __future__ import annotations

# The reporting instant the jobs default to, as a DuckDB literal.
AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"


def exact_mean(x: str) -> str:
    """Mean of a two-place decimal, exact, rounded half away from zero."""
    s = f"CAST(SUM({x}) * 100 AS HUGEINT)"
    n = f"COUNT({x})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n}))"
        f" * 0.01 AS DECIMAL(10,2)) END"
    )


def exact_percent(part: str, whole: str) -> str:
    """``part * 100 / whole`` for non-negative integers, two places, exact."""
    return (
        f"CAST(((2 * CAST({part} AS HUGEINT) * 10000 + {whole}) // (2 * {whole})) * 0.01"
        f" AS DECIMAL(5,2))"
    )


def utc_hour(ts: str) -> str:
    return f"(date_trunc('hour', {ts} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def utc_date(ts: str) -> str:
    return f"CAST({ts} AT TIME ZONE 'UTC' AS DATE)"


def cutoff(*, hours: int = 0, days: int = 0) -> str:
    return f"({AS_OF} - INTERVAL '{days * 24 + hours} hours')"


def battery_band(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL OR isnan({v}) THEN 'Critical (<11.5)'"
        f" WHEN {v} >= 13.0 THEN 'Excellent (13.0+)'"
        f" WHEN {v} >= 12.5 THEN 'Good (12.5-12.9)'"
        f" WHEN {v} >= 12.0 THEN 'Fair (12.0-12.4)'"
        f" WHEN {v} >= 11.5 THEN 'Low (11.5-11.9)'"
        f" ELSE 'Critical (<11.5)' END"
    )


def unique(table: str) -> str:
    """One row per ``_id`` of a telemetry collection (copies are identical)."""
    return f"(SELECT DISTINCT ON (_id) * FROM {table})"
