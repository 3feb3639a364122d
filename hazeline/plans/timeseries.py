"""Time series jobs for stations and cities."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import lead_lag, series, statistics, thinning
from hazeline.operators.station_hours import aggregate_valid_station_aqi
from hazeline.plans import derived
from hazeline.sources.inputs import STATION_READINGS


def measured_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's unrounded hourly value per pollutant, omitting hours with no measurement."""
    return series.unpivot_measurements(
        derived.load_hourly_measurements(spark, data_dir)
    ).select(*series.SENSOR_KEY, "hour_ts", "value")


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 8-hour and 24-hour means for every measurement."""
    return series.compute_rolling_means(
        derived.load_hourly_measurements(spark, data_dir)
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured series with gaps of up to three hours filled by linear interpolation."""
    return series.interpolate_gaps(derived.load_hourly_measurements(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a sensor reported the same value."""
    return series.find_repeated_value_runs(
        derived.load_hourly_measurements(spark, data_dir)
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a station had no measurements, including ongoing outages."""
    return series.find_outages(derived.load_hourly_measurements(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of consecutive hours with AQI above 200, with their duration and peak."""
    return series.find_severe_episodes(derived.StarSchema(spark, data_dir).city_hours())


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's location history, with a validity interval per location."""
    return series.build_location_history(STATION_READINGS.read(spark, data_dir))


def station_level_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an outlier-robust rate of change per day for each station and pollutant."""
    return statistics.robust_trends(derived.load_hourly_measurements(spark, data_dir))


def city_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose PM2.5 leads that of other cities in the same state, using lagged correlation up to six hours."""
    return lead_lag.lagged_correlations(
        derived.load_hourly_measurements(spark, data_dir, ["PM25"])
    )


def thin_aqi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each station's AQI history to within a tolerance of 10 AQI points."""
    return thinning.downsample_series(
        aggregate_valid_station_aqi(derived.load_wide_table(spark, data_dir))
    )
