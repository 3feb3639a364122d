"""Geospatial jobs based on station locations."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import linkage, proximity, spatial
from hazeline.plans import derived
from hazeline.runtime import checkpoint
from hazeline.sources.inputs import STATION_READINGS


def _read_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.get_distinct_points(STATION_READINGS.read(spark, data_dir))


def nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station point's five nearest neighbours within 50 km."""
    return proximity.find_nearest_neighbours(_read_distinct_points(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each point's hourly AQI with the median of its nearest neighbours, and flag outliers."""
    point_hours = checkpoint(
        spatial.aggregate_point_hours(derived.load_wide_table(spark, data_dir))
    )
    return spatial.flag_spatial_outliers(
        point_hours,
        proximity.find_nearest_neighbours(proximity.get_distinct_points(point_hours)),
    )


def aqi_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the daily AQI between stations on a 0.1-degree grid."""
    return spatial.interpolate_aqi_surface(derived.load_wide_table(spark, data_dir))


def map_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily AQI into map cells at three zoom levels."""
    return spatial.aggregate_map_cells(derived.load_wide_table(spark, data_dir))


def monitoring_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station points into connected areas, regardless of city and state names."""
    return linkage.find_connected_areas(_read_distinct_points(spark, data_dir))


def station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each location to its physical station, following chains of renames and relocations."""
    return linkage.resolve_physical_stations(derived.locations(spark, data_dir))


def smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect smog events as clusters of adjacent map cells and hours."""
    return linkage.detect_smog_clusters(derived.load_wide_table(spark, data_dir))
