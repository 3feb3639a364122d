"""Derive the modelled tables directly from ``station_readings``, for jobs that don't need them persisted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import POLLUTANT_LABELS
from hazeline.operators import series, star, station_hours
from hazeline.runtime import checkpoint
from hazeline.sources.inputs import STATION_READINGS


def hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled station-hours."""
    return station_hours.station_hours(STATION_READINGS.read(spark, data_dir))


def load_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-hours with calendar and AQI score columns."""
    return station_hours.build_wide_table(hours(spark, data_dir))


def load_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension."""
    return star.build_date_dimension(STATION_READINGS.read(spark, data_dir))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension."""
    return star.build_location_dimension(STATION_READINGS.read(spark, data_dir))


def load_hourly_measurements(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = POLLUTANT_LABELS
) -> DataFrame:
    """Return the hourly measurements, with missing values left as null."""
    return series.pivot_hourly_measurements(
        STATION_READINGS.read(spark, data_dir), labels
    )


class StarSchema:
    """The star schema and its rollups. The fact and dimension tables share a single scan of the readings."""

    def __init__(self, spark: SparkSession, data_dir: str):
        checkpointed_hours = checkpoint(hours(spark, data_dir))
        self.fact = star.build_fact_table(checkpointed_hours)
        self.locations = star.build_location_dimension(checkpointed_hours)

    def city_hours(self) -> DataFrame:
        """Return the city rollup per snapshot time."""
        return star.city_hours(self.fact, self.locations)

    def city_days(self) -> DataFrame:
        """Return the city rollup per day."""
        return star.city_days(self.city_hours())
