"""Spark ML jobs, refresh entry points and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.models import battery, maintenance_need, road_conditions
from fleetscope.plans import refresh, reports
from fleetscope.plans.tables import FleetData


def test_road_condition_classifier_holds_out_last_week(spark, data_root):
    d = FleetData(spark, f"{data_root}/sf0.01")
    result = road_conditions.road_condition_classifier(d.env_readings)
    assert result.holdout_accuracy is not None and result.holdout_accuracy >= 0.75
    pred = result.predictions
    assert pred.columns == ["_id", "predicted_condition"]
    assert {r[0] for r in pred.select("predicted_condition").distinct().collect()} <= set(
        road_conditions.ROAD_CONDITIONS)
    expected = (
        d.env_readings.dropDuplicates(["_id"])
        .where("readings.temperature IS NOT NULL AND readings.humidity IS NOT NULL")
        .where(F.col("ts") >= F.lit("2024-03-25 00:00:00").cast("timestamp"))
        .where(F.col("ts") < F.lit("2024-04-01 00:00:00").cast("timestamp"))
    )
    assert pred.count() == expected.count() == pred.select("_id").distinct().count()


def test_battery_anomalies_flag_planted_outlier(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{i:024d}", t + dt.timedelta(minutes=i), ("V1", "battery"), None, None, None,
             (12.6 + 0.01 * (i % 5),)) for i in range(40)]
    rows.append(("f" * 24, t, ("V1", "battery"), None, None, None, (9.0,)))
    rows.append(("e" * 24, t, ("V1", "battery"), None, None, None, (float("nan"),)))
    df = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    flagged = {r["_id"] for r in battery.battery_anomaly_model(df).where("is_anomaly").collect()}
    assert flagged == {"f" * 24, "e" * 24}
    # A vehicle's only readings are measured against the fleet's.
    short = [("c" * 24, t, ("V2", "battery"), None, None, None, (3.0,)),
             ("d" * 24, t, ("V2", "battery"), None, None, None, (12.62,))]
    both = df.unionByName(spark.createDataFrame(short, schemas.SENSOR_READINGS))
    flagged = {r["_id"] for r in battery.battery_anomaly_model(both).where("is_anomaly").collect()}
    assert flagged == {"f" * 24, "e" * 24, "c" * 24}


def test_maintenance_need_scores_every_vehicle(spark, data_root):
    d = FleetData(spark, f"{data_root}/sf0.01")
    result = maintenance_need.maintenance_need_model(d.vehicle, d.maintenance, d.alert,
                                                     d.sensor_readings)
    scores = result.scores.collect()
    assert len(scores) == d.vehicle.count()
    assert all(0.0 <= r.need_probability <= 1.0 for r in scores)
    assert result.holdout_auc is not None and result.holdout_auc > 0.5


def test_maintenance_features_by_hand(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    day = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
    services = [dt.date(2017, 1, 1), dt.date(2023, 5, 1), dt.date(2024, 3, 20)]
    out = maintenance_need.snapshot_features(
        frame([("V1",), ("V2",)], "vehicle_id string"),
        frame([(i, "V1", None, d, None) for i, d in enumerate(services)], schemas.MAINTENANCE),
        frame([("V1", "High", day), ("V1", "Low", day)],
              "vehicle_id string, severity_level string, alert_timestamp timestamp"),
        frame([("a", day, ("V1", "engine"), None, None, 90.0, None)] * 2, schemas.SENSOR_READINGS),
        "2024-04-01T00:00:00Z", horizon_days=30, windows=12)
    rows = {(r.vehicle_id, r.k): tuple(r)[2:] for r in out.collect()}
    assert set(rows) == {(v, k) for v in ("V1", "V2") for k in range(13)}
    # Days since service, never serviced, services in a year, alerts, high alerts,
    # mean engine temperature, engine readings, serviced in the next window.
    assert rows["V1", 0] == (12.0, 0.0, 2.0, 2.0, 1.0, 90.0, 1.0, None)
    assert rows["V1", 1] == (306.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 1.0)
    assert rows["V1", 2] == (276.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert rows["V1", 12] == (2287.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0)
    assert rows["V2", 0] == (9999.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, None)


def test_role_views_follow_tags(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    out = {r.query_name: r.row_count for r in
           refresh.refresh_role_views(spark, folder, "Safety", output=scratch).collect()}
    assert set(out) == {"driver_performance", "alert_statistics", "high_risk_drivers",
                        "trip_distance_summary", "speed_by_vehicle"}
    assert out["trip_distance_summary"] == 1
    assert spark.read.parquet(f"{scratch}/alert_statistics").count() == out["alert_statistics"]
    assert refresh.refresh_role_views(spark, folder, "all", output=scratch).count() == 0
    assert refresh.refresh_role_views(spark, folder, "nobody", output=scratch).count() == 0


def test_every_role_gets_its_views(spark, data_root, scratch):
    out = refresh.refresh_all_role_views(spark, f"{data_root}/sf0.01", output=scratch).collect()
    by_role = {(r.role, r.query_name): r.row_count for r in out}
    assert len(out) == len(by_role) == 13
    assert by_role["safety", "driver_performance"] == by_role["fleet_manager", "driver_performance"]
    for (_, name), count in by_role.items():
        assert spark.read.parquet(f"{scratch}/{name}").count() == count, name


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plans_push_filters_and_prune_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    plan = _plan(reports.hourly_average_speed(spark, folder))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(ts," in plan
    assert "EqualTo(meta.sensor_type,gps)" in plan
    assert "fuel_level" not in plan and "engine_temp" not in plan
    plan = _plan(reports.active_alerts(spark, folder))
    assert "GreaterThanOrEqual(alert_timestamp," in plan


def test_no_python_udf_and_no_cartesian_products(spark, data_root):
    import inspect

    folder = f"{data_root}/sf0.01"
    jobs = [fn for name, fn in vars(reports).items()
            if inspect.isfunction(fn) and fn.__module__ == reports.__name__
            and not name.startswith("_")]
    assert len(jobs) > 50
    for job in jobs:
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__
        assert "BroadcastNestedLoopJoin" not in plan, job.__name__
