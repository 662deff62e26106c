"""Every report with a SQL statement of its result gives the same rows in DuckDB.

Checked on the sf0.01 tables and on the copy with odd rows (NULLs, repeated
rows and keys). Reports with an order are also checked row by row in order.
"""

from __future__ import annotations

import pytest

from fleetscope.operators import (
    quality,
)
from fleetscope.plans import reports
from tests.conftest import duck_for, normalise, rows_of, same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_invalid_readings_match_sql(spark, folder):
    from fleetscope.plans.tables import FleetData

    got = rows_of(quality.invalid_readings(FleetData(spark, folder).sensor_readings))
    con = duck_for(folder)
    want = [tuple(normalise(v) for v in row)
            for row in con.execute(quality.INVALID_READINGS_SQL).fetchall()]
    assert same_rows(got, want)


def test_collapsed_readings_match_sql(spark, folder):
    got = rows_of(reports.collapse_resent_readings(spark, folder))
    want = [tuple(normalise(v) for v in row)
            for row in duck_for(folder).execute(quality.COLLAPSED_READINGS_SQL).fetchall()]
    assert same_rows(got, want)
