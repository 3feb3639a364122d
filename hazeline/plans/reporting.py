"""Jobs that aggregate air quality by location and time period."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import limits, reports, statistics, summaries
from hazeline.plans import derived
from hazeline.sources.inputs import POLLUTANT_LIMITS, STATION_READINGS
from hazeline.sources.warehouse import Table, Warehouse

VALUE_SKETCHES = Table(
    "summary",
    "value_sketches",
    "measurement_date date, country string, state string, pollutant string, station_hours bigint, sketch binary",
    dated_by="measurement_date",
)
COVERAGE_SKETCHES = Table(
    "summary",
    "coverage_sketches",
    "measurement_date date, country string, feed string, readings bigint, stations binary, station_hours binary",
    dated_by="measurement_date",
)


def state_day_max_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's highest city AQI per day and the city that recorded it."""
    return reports.state_day_peaks(derived.StarSchema(spark, data_dir).city_days())


def worst_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ten most polluted cities per day, with their previous day's rank."""
    return reports.most_polluted_cities(derived.StarSchema(spark, data_dir).city_days())


def city_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily AQI with the previous day, the trailing week and its record high."""
    return reports.daily_trends(derived.StarSchema(spark, data_dir).city_days())


def aqi_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly share of station-hours per AQI colour band, with each band's dominant pollutant."""
    return reports.band_shares(derived.load_wide_table(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly AQI to station, city, state, country and overall level in one table."""
    return reports.geography_subtotals(derived.load_wide_table(spark, data_dir))


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which a station's daily or 8-hour mean exceeded a legal limit, per limit, city and year."""
    return limits.count_exceedances(
        derived.load_hourly_measurements(spark, data_dir),
        POLLUTANT_LIMITS.read(spark, data_dir),
    )


def daily_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's pollutant levels by hour of day, comparing weekdays with weekends."""
    return statistics.hour_of_day_profiles(
        derived.load_hourly_measurements(spark, data_dir)
    )


def city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 98th percentiles per city and pollutant over the full history."""
    return statistics.pollutant_percentiles(
        derived.load_hourly_measurements(spark, data_dir)
    )


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each city."""
    return statistics.pollutant_correlations(
        derived.load_hourly_measurements(spark, data_dir)
    )


def approx_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that account for at least 0.5% of their country's values above 200."""
    return statistics.hotspots(derived.load_hourly_measurements(spark, data_dir))


def approx_state_quantiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily quantile sketches per state and pollutant, and estimate monthly quantiles from them."""
    sketches = summaries.build_daily_value_sketches(
        derived.load_hourly_measurements(spark, data_dir)
    )
    return summaries.estimate_monthly_quantiles(
        Warehouse(spark, root).replace(VALUE_SKETCHES, sketches)
    )


def approx_network_coverage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily distinct-count sketches per country and feed, and estimate weekly coverage from them."""
    sketches = summaries.build_daily_coverage_sketches(
        STATION_READINGS.read(spark, data_dir)
    )
    return summaries.estimate_weekly_coverage(
        Warehouse(spark, root).replace(COVERAGE_SKETCHES, sketches)
    )
