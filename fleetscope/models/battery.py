"""Battery anomalies: readings unusual for their own vehicle.

Each vehicle's voltage history gives a robust centre and spread: the median
and the median absolute deviation (MAD), both from Spark's mergeable quantile
sketch, so a vehicle with a tenth of all readings costs no more memory than
any other. A reading whose robust z-score ``0.6745 * (v - median) / MAD``
exceeds the threshold in size is flagged; a NaN voltage is always flagged.
A vehicle with too short a history is measured against the whole fleet's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.bands import battery_band
from fleetscope.functions.documents import unique_documents
from fleetscope.session import saved

Z_THRESHOLD = 3.5
# Scale that makes the MAD of normally distributed values match their standard deviation.
MAD_SCALE = 0.6745


def battery_anomaly_model(sensor_readings: DataFrame, threshold: float = Z_THRESHOLD,
                          accuracy: int = 10_000, min_readings: int = 5) -> DataFrame:
    """Score every battery reading of a known vehicle against its vehicle's history.

    Returns ``_id, vehicle_id, ts, voltage, band, median_voltage, mad,
    robust_z, is_anomaly``. For vehicles with fewer than ``min_readings`` numeric
    voltages the median and MAD are those of all readings; a vehicle whose own
    MAD is zero keeps its median and takes the fleet's MAD.
    """
    docs = saved(unique_documents(
        sensor_readings.where((F.col("meta.sensor_type") == F.lit("battery"))
                              & F.col("meta.vehicle_id").isNotNull())
        .select("_id", F.col("meta.vehicle_id").alias("vehicle_id"), "ts",
                F.col("readings.voltage").alias("voltage"))
    ), "battery-readings")
    numeric = docs.where(F.col("voltage").isNotNull() & ~F.isnan("voltage"))
    centre = numeric.groupBy("vehicle_id").agg(
        F.percentile_approx("voltage", 0.5, accuracy).alias("median_voltage"),
        F.count(F.lit(1)).alias("n"),
    )
    spread = (
        numeric.join(centre, "vehicle_id")
        .groupBy("vehicle_id")
        .agg(F.percentile_approx(F.abs(F.col("voltage") - F.col("median_voltage")), 0.5,
                                 accuracy).alias("mad"))
    )
    def fleet_median(value: Column) -> Column:
        return F.lit(numeric.agg(F.percentile_approx(value, 0.5, accuracy)).first()[0]) \
            .cast("double")

    fleet_centre = fleet_median(F.col("voltage"))
    fleet_mad = fleet_median(F.abs(F.col("voltage") - fleet_centre))
    stats = centre.join(spread, "vehicle_id").where(F.col("n") >= F.lit(min_readings))
    scored = docs.join(stats, "vehicle_id", "left").select(
        *docs.columns, F.coalesce("median_voltage", fleet_centre).alias("median_voltage"),
        F.when(F.col("mad") > 0, F.col("mad")).otherwise(fleet_mad).alias("mad"))
    z = F.when(F.col("mad") > 0,
               F.lit(MAD_SCALE) * (F.col("voltage") - F.col("median_voltage")) / F.col("mad"))
    return scored.select(
        "_id", "vehicle_id", "ts", "voltage", battery_band("voltage").alias("band"),
        "median_voltage", "mad", z.alias("robust_z"),
        (F.coalesce(F.isnan("voltage"), F.lit(False))
         | F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False))).alias("is_anomaly"),
    )
