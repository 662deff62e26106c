"""The command-line runner."""

from __future__ import annotations

from fleetscope.__main__ import jobs, main


def test_lists_jobs_of_spark_and_location():
    found = jobs()
    assert "vehicle_utilization" in found and "stream_latest_reading" in found
    assert "FleetData" not in found


def test_runs_a_job_into_a_folder(spark, data_root, scratch):
    out = f"{scratch}/risk"
    assert main(["run", "high_risk_drivers", f"{data_root}/sf0.01", "--param",
                 "risk_threshold=3", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["driver_id", "name", "high_alert_count", "total_alerts"]
    assert written.count() > 0


def test_registered_views_answer_sql_like_the_reports(spark, data_root):
    from fleetscope.plans import reports
    from fleetscope.plans.tables import register_views
    from tests.conftest import rows_of

    folder = f"{data_root}/sf0.01"
    names = register_views(spark, folder, prefix="fleet_")
    assert len(names) == 9
    by_sql = spark.sql("""
        SELECT vehicle_id, manufacturer, vehicle_model, engine_type, last_service_date
        FROM fleet_vehicle ORDER BY last_service_date ASC NULLS LAST, vehicle_id""")
    assert rows_of(by_sql) == rows_of(reports.vehicle_overview(spark, folder))
    gps = spark.sql("SELECT count(*) FROM fleet_sensor_readings WHERE meta.sensor_type = 'gps'")
    assert gps.first()[0] > 0


def test_runs_a_job_into_json(spark, data_root, scratch):
    out = f"{scratch}/stats"
    assert main(["run", "alert_statistics", f"{data_root}/sf0.01", "--output", out,
                 "--format", "json"]) == 0
    assert spark.read.json(out).count() > 0
