"""Linear forecasts of when storage will run out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import EPOCH, timestamp_lit, seconds_between

SECONDS_PER_DAY = 86_400
MIN_POLLS = 3
# A slope this close to zero, in MB per day, is rounding noise.
FLAT_SLOPE_THRESHOLD = 0.001


def forecast_growth(
    readings: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest `used_mb` and `max_mb`, growth rate and days until full for each key with enough readings."""
    slope = (
        F.regr_slope("used_mb", seconds_between(timestamp_lit(EPOCH), F.col(time_col)))
        * SECONDS_PER_DAY
    )
    trends = readings.groupBy(*keys).agg(
        F.count("*").alias("polls"),
        F.max_by("used_mb", time_col).alias("used_mb"),
        F.max_by("max_mb", time_col).alias("max_mb"),
        F.when(F.abs(slope) > FLAT_SLOPE_THRESHOLD, slope)
        .otherwise(0.0)
        .alias("growth_mb_per_day"),
    )
    growth = F.col("growth_mb_per_day")
    headroom = F.greatest(F.col("max_mb") - F.col("used_mb"), F.lit(0.0))
    return trends.filter(F.col("polls") >= MIN_POLLS).withColumn(
        "days_to_full", F.when(growth > 0, headroom / growth)
    )
