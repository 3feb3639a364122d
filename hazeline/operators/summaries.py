"""Mergeable daily sketches, which can be stored and rolled up to longer periods without rescanning the readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    to_date,
    trunc,
    xxhash64,
)

from hazeline.columns import STATE_COLUMNS, STATION
from hazeline.functions.times import to_epoch_hour
from hazeline.functions.values import normalize_state_name
from hazeline.operators.series import unpivot_measurements

# A KLL sketch of this size has a rank error below 0.3% at 99% confidence.
KLL_SIZE = 1024
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14


def build_daily_value_sketches(hours: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch of the measured values per state, pollutant and day."""
    measurements = unpivot_measurements(
        hours.withColumn("measurement_date", to_date("hour_ts"))
    )
    return measurements.groupBy("measurement_date", *STATE_COLUMNS, "pollutant").agg(
        count("*").alias("station_hours"),
        kll_sketch_agg_double(col("value").cast("double"), KLL_SIZE).alias("sketch"),
    )


def estimate_monthly_quantiles(
    sketches: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Merge the sketches from `build_daily_value_sketches` and estimate quantiles per month."""
    monthly_sketches = sketches.groupBy(
        *STATE_COLUMNS,
        "pollutant",
        trunc("measurement_date", "month").alias("month_start"),
    ).agg(
        F.sum("station_hours").alias("station_hours"),
        kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
    )
    quantiles = {
        f"p{p}": kll_sketch_get_quantile_double("sketch", lit(p / 100))
        for p in percentiles
    }
    return monthly_sketches.withColumns(quantiles).drop("sketch")


def build_daily_coverage_sketches(readings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct stations and station-hours per country, feed and day."""
    group_columns = ["measurement_date", "country", "feed"]
    # Sketches use sort-based object aggregation, so a cheap hash aggregate first cuts their input rows to a seventh.
    station_hours = (
        readings.dropna(subset=STATION)
        .withColumn("state", normalize_state_name())
        .withColumn("measurement_date", to_date("index_record_ts"))
        .groupBy(
            *group_columns,
            xxhash64(*STATION).alias("station_id"),
            to_epoch_hour("index_record_ts").alias("hour_number"),
        )
        .count()
    )
    return station_hours.groupBy(*group_columns).agg(
        F.sum("count").alias("readings"),
        hll_sketch_agg("station_id", HLL_PRECISION).alias("stations"),
        hll_sketch_agg(xxhash64("station_id", "hour_number"), HLL_PRECISION).alias(
            "station_hours"
        ),
    )


def estimate_weekly_coverage(sketches: DataFrame) -> DataFrame:
    """Merge the sketches from `build_daily_coverage_sketches` and estimate distinct counts per country and week."""
    return sketches.groupBy(
        "country", trunc("measurement_date", "week").alias("week_start")
    ).agg(
        F.sum("readings").alias("readings"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("stations", "station_hours")
        ),
    )
