"""The air quality index recomputed from pollutant concentrations, to check reported values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Index values at which a pollutant's scale bends, and the concentrations (µg/m³, co in mg/m³) at these values.
LEVELS = [50, 100, 200, 300, 400]
BREAKPOINTS = {
    "pm2_5": [30, 60, 90, 120, 250],
    "pm10": [50, 100, 250, 350, 430],
    "no2": [40, 80, 180, 280, 400],
    "o3": [50, 100, 168, 208, 748],
    "so2": [40, 80, 380, 800, 1600],
    "nh3": [200, 400, 800, 1200, 1800],
    "co": [1, 2, 10, 17, 34],
}
BANDS = ["Good", "Satisfactory", "Moderate", "Poor", "Very Poor"]
WORST_BAND, WORST_INDEX = "Severe", 500.0


def sub_index(value: Column, breakpoints) -> Column:
    """The index of one pollutant: linear between its breakpoints, 500 above the last; null for null and negative values."""
    points = list(zip([0, *breakpoints], breakpoints, [0, *LEVELS], LEVELS))
    out = F.when(value < 0, F.lit(None).cast("double"))
    for low, high, index, next_index in points:
        out = out.when(value <= high, index + (value - low) * (next_index - index) / (high - low))
    return out.when(value.isNotNull(), F.lit(WORST_INDEX))


def band(index: Column) -> Column:
    """The name of the band that an index value lies in."""
    out = F.when(index.isNull(), F.lit(None).cast("string"))
    for level, name in zip(LEVELS, BANDS):
        out = out.when(index <= level, F.lit(name))
    return out.otherwise(F.lit(WORST_BAND))


def check_index(readings: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Adds the expected index and band, and whether the reported ones agree with them within ``tolerance``.

    Indices above the last breakpoint all count as equal, since the scale ends there. A check is null when the reported
    or the expected side is missing.
    """
    subs = [sub_index(F.col(c), points) for c, points in BREAKPOINTS.items()]
    expected, top = F.col("expected_aqi"), LEVELS[-1]
    near = [band(F.round(expected + d, 6)) for d in (-tolerance, 0.0, tolerance)]
    return readings.withColumn("expected_aqi", F.round(F.greatest(*subs), 6)).withColumns({
        "expected_bucket": band(expected),
        "aqi_ok": (F.round(F.abs(F.col("aqi") - expected), 6) <= tolerance) | ((F.col("aqi") > top) & (expected > top)),
        "bucket_ok": F.when(expected.isNotNull(), F.col("aqi_bucket").isin(*near)),
    })


def inconsistent_per_station(checked: DataFrame) -> DataFrame:
    """Per source and station: rows with at least one check, and rows of which a check failed."""
    compared = F.coalesce("aqi_ok", "bucket_ok").isNotNull()
    failed = ~F.coalesce("aqi_ok", F.lit(True)) | ~F.coalesce("bucket_ok", F.lit(True))
    return checked.groupBy("source", "stationid").agg(F.count_if(compared).alias("compared"), F.count_if(failed).alias("inconsistent"))
