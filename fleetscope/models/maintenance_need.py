"""Maintenance need: which vehicles are likely to be serviced soon.

History is cut into windows of ``horizon_days`` ending at ``as_of``. At the
start of each window (a snapshot) a vehicle is described by what was known
then: days since its last service, services in the windows of the year before, alerts and
high alerts in the previous window, and its mean engine temperature and
reading count in the previous window. The label is whether it was serviced
during the window. A logistic regression (Spark ML) is trained on older
snapshots, checked on the most recent complete one, and applied at ``as_of``.

Every record falls into exactly one window, found by arithmetic on its time,
so each table is aggregated once per (vehicle, window); nothing is joined
against a range and no table is multiplied by the number of snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.time import InstantLike, instant, parse_instant
from fleetscope.session import saved

DEFAULT_AS_OF = "2024-04-01T00:00:00Z"
FEATURES = ["days_since_service", "never_serviced", "services_last_year", "alerts_recent",
            "high_alerts_recent", "engine_temp_recent", "engine_readings_recent"]


@dataclass
class MaintenanceNeedResult:
    model: PipelineModel
    scores: DataFrame
    holdout_auc: float | None


def _window_of_date(day: Column, as_of_day, horizon: int) -> Column:
    # A date d in [as_of - (b+1)H, as_of - bH) falls in window b.
    return F.floor((F.datediff(F.lit(as_of_day), day) - F.lit(1)) / F.lit(horizon))


def _window_of_time(ts: Column, as_of: InstantLike, horizon: int) -> Column:
    span = horizon * 86_400_000_000
    age = F.unix_micros(instant(as_of)) - F.unix_micros(ts)
    return F.floor((age - F.lit(1)) / F.lit(span))


def snapshot_features(vehicle: DataFrame, maintenance: DataFrame, alert: DataFrame,
                      sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                      horizon_days: int = 30, windows: int = 12) -> DataFrame:
    """One row per (vehicle, snapshot ``k``) for k = 0..windows, with features
    and ``label`` (serviced within the window starting at the snapshot; NULL
    for k = 0, whose window has not happened yet)."""
    as_of_day = parse_instant(as_of).date()
    per_year = max(1, 365 // horizon_days)
    last = F.lit(windows)
    # The oldest snapshot looks back a year; anything older only tells the last service.
    oldest = F.lit(windows + per_year)
    services = (
        maintenance.where(F.col("maintenance_date").isNotNull()
                          & (F.col("maintenance_date") < F.lit(as_of_day)))
        .select("vehicle_id", "maintenance_date",
                F.least(_window_of_date(F.col("maintenance_date"), as_of_day, horizon_days),
                        oldest).alias("w"))
        .groupBy("vehicle_id", "w")
        .agg(F.count(F.lit(1)).alias("services"), F.max("maintenance_date").alias("last_date"))
    )
    alerts = (
        alert.where(F.col("alert_timestamp") < instant(as_of))
        .select("vehicle_id", "severity_level",
                _window_of_time(F.col("alert_timestamp"), as_of, horizon_days).alias("w"))
        .where(F.col("w") <= last)
        .groupBy("vehicle_id", "w")
        .agg(F.count(F.lit(1)).alias("alerts"),
             F.count_if(F.col("severity_level") == F.lit("High")).alias("high_alerts"))
    )
    engine = (
        sensor_readings.where((F.col("meta.sensor_type") == F.lit("engine"))
                              & (F.col("ts") < instant(as_of)))
        .select(F.col("meta.vehicle_id").alias("vehicle_id"), "_id", "engine_temp",
                _window_of_time(F.col("ts"), as_of, horizon_days).alias("w"))
        .where(F.col("w") <= last)
        .distinct()
        .groupBy("vehicle_id", "w")
        .agg(F.avg("engine_temp").alias("engine_temp"), F.count(F.lit(1)).alias("engine_n"))
    )
    grid = vehicle.select("vehicle_id", F.explode(F.sequence(F.lit(0), oldest)).alias("w"))
    per_window = (
        grid.join(services, ["vehicle_id", "w"], "left")
        .join(alerts, ["vehicle_id", "w"], "left")
        .join(engine, ["vehicle_id", "w"], "left")
    )
    older = Window.partitionBy("vehicle_id").orderBy(F.desc("w"))
    # Snapshot k sees windows w >= k (the past); its label is window k - 1.
    seen = older.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = Window.partitionBy("vehicle_id").orderBy("w").rangeBetween(0, per_year - 1)
    next_window = Window.partitionBy("vehicle_id").orderBy("w")
    last_service = F.max("last_date").over(seen)
    snap_day = F.date_sub(F.lit(as_of_day), F.col("w") * F.lit(horizon_days))
    return per_window.select(
        "vehicle_id", F.col("w").alias("k"),
        F.coalesce(F.datediff(snap_day, last_service), F.lit(9999)).cast("double")
        .alias("days_since_service"),
        last_service.isNull().cast("double").alias("never_serviced"),
        F.coalesce(F.sum("services").over(year), F.lit(0)).cast("double")
        .alias("services_last_year"),
        F.coalesce("alerts", F.lit(0)).cast("double").alias("alerts_recent"),
        F.coalesce("high_alerts", F.lit(0)).cast("double").alias("high_alerts_recent"),
        F.coalesce("engine_temp", F.lit(0.0)).alias("engine_temp_recent"),
        F.coalesce("engine_n", F.lit(0)).cast("double").alias("engine_readings_recent"),
        F.when(F.col("w") > 0,
               (F.coalesce(F.lag("services", 1).over(next_window), F.lit(0)) > 0).cast("double"))
        .alias("label"),
    ).where(F.col("k") <= last)


def maintenance_need_model(vehicle: DataFrame, maintenance: DataFrame, alert: DataFrame,
                           sensor_readings: DataFrame, as_of: InstantLike = DEFAULT_AS_OF,
                           horizon_days: int = 30, windows: int = 12,
                           threshold: float = 0.5) -> MaintenanceNeedResult:
    """Train on snapshots 2..windows-1, check on snapshot 1, score at ``as_of``.

    Classes are weighted to equal total weight, so ``need_probability`` is
    relative to a balanced prior and ``needs_service`` flags vehicles whose
    features look more like serviced ones than not.
    """
    snaps = saved(snapshot_features(vehicle, maintenance, alert, sensor_readings, as_of,
                                    horizon_days, windows), "maintenance-snapshots")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=50, regParam=0.01),
    ])
    train = snaps.where((F.col("k") >= 2) & (F.col("k") < windows))
    # Few vehicles are serviced in any one window; weighting both classes to
    # equal total weight makes a probability of 0.5 mean "more likely than usual".
    positive_rate = train.agg(F.avg("label")).first()[0] or 0.0
    if 0.0 < positive_rate < 1.0:
        weight = F.when(F.col("label") > 0, F.lit(0.5 / positive_rate)) \
            .otherwise(F.lit(0.5 / (1.0 - positive_rate)))
    else:
        weight = F.lit(1.0)
    model = pipeline.fit(train.withColumn("weight", weight))
    holdout = model.transform(snaps.where(F.col("k") == 1))
    auc = None
    if holdout.select("label").distinct().count() > 1:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(holdout)
    current = model.transform(snaps.where(F.col("k") == 0))
    probability = vector_to_array("probability")[1]
    scores = current.join(vehicle.select("vehicle_id", "manufacturer", "vehicle_model"),
                          "vehicle_id").select(
        "vehicle_id", "manufacturer", "vehicle_model",
        *[F.col(f) for f in FEATURES if f != "never_serviced"],
        probability.alias("need_probability"),
        (probability >= F.lit(threshold)).alias("needs_service"),
    )
    return MaintenanceNeedResult(model, scores, auc)
