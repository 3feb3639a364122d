"""Spatial AQI analyses: outlier detection, interpolation between stations and map cell aggregation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    expr,
    sort_array,
    to_date,
)

from hazeline.columns import COORDINATE_COLUMNS
from hazeline.functions.geo import EARTH_RADIUS_M, distance_m, on_earth
from hazeline.functions.times import to_epoch_hour, from_epoch_hour
from hazeline.functions.values import sorted_array_median
from hazeline.operators.joins import materialize_keys
from hazeline.operators.proximity import NEIGHBOUR_POINT, DEFAULT_NEIGHBOUR_COUNT

MIN_NEIGHBOURS = 3

NODES_PER_DEGREE = 10
INTERPOLATION_RADIUS_M = 25_000
MIN_WEIGHT_DISTANCE_M = 1000

# Map cell size in degrees, indexed by zoom level.
CELL_DEGREES = (4, 1, 0.25)


def _aggregate_point_days(scored_hours: DataFrame) -> DataFrame:
    valid_hours = scored_hours.filter(on_earth()).filter("aqi > 0")
    point_days = valid_hours.groupBy(
        to_date("index_record_ts").alias("measurement_date"), *COORDINATE_COLUMNS
    )
    return point_days.agg(
        count("*").alias("station_hours"),
        F.sum("aqi").alias("aqi_sum"),
        F.max("aqi").alias("max_aqi"),
    )


def aggregate_point_hours(scored_hours: DataFrame) -> DataFrame:
    """Return the maximum AQI per point and clock hour, including zero values."""
    return scored_hours.groupBy(
        *COORDINATE_COLUMNS, to_epoch_hour("index_record_ts").alias("hour")
    ).agg(F.max("aqi").alias("aqi"))


def flag_spatial_outliers(point_hours: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Flag `aggregate_point_hours` rows as 'high' above twice their neighbours' median, or 'low' below half of it.

    Each value is fanned out to the points that have it as a neighbour, and to its own point at position 0.
    """
    self_pairs = neighbours.selectExpr(*COORDINATE_COLUMNS, *COORDINATE_COLUMNS, "0")
    neighbour_pairs = materialize_keys(
        neighbours.select(*COORDINATE_COLUMNS, *NEIGHBOUR_POINT, "position").union(
            self_pairs
        )
    )
    own_aqi_expr, *neighbour_aqi_exprs = (
        f"max(if(position = {position}, sent, NULL))"
        for position in range(DEFAULT_NEIGHBOUR_COUNT + 1)
    )
    neighbour_stats = (
        point_hours.filter("aqi > 0")
        .toDF(*NEIGHBOUR_POINT, "hour", "sent")
        .join(neighbour_pairs, NEIGHBOUR_POINT)
        .groupBy(*COORDINATE_COLUMNS, "hour")
        .agg(
            expr(f"{own_aqi_expr} AS aqi"),
            expr(f"array({', '.join(neighbour_aqi_exprs)}) AS levels"),
            expr("int(count_if(position > 0)) AS neighbours"),
        )
        .filter(f"aqi IS NOT NULL AND neighbours >= {MIN_NEIGHBOURS}")
        .withColumn("levels", sort_array(array_compact("levels")))
        .withColumn("neighbour_median", sorted_array_median("levels"))
    )
    verdict_expr = "if(aqi > 2 * neighbour_median, 'high', if(2 * aqi < neighbour_median, 'low', 'ok'))"
    hour_ts = from_epoch_hour("hour").alias("hour_ts")
    return neighbour_stats.select(
        *COORDINATE_COLUMNS,
        hour_ts,
        "aqi",
        "neighbours",
        "neighbour_median",
        expr(verdict_expr).alias("verdict"),
    )


def interpolate_aqi_surface(scored_hours: DataFrame) -> DataFrame:
    """Estimate the daily AQI at grid nodes by inverse distance weighting (power 2) of all points in range.

    Each point-day is exploded to its nearby nodes, which avoids a join and lets each node's sums be
    partially aggregated before the shuffle, however many points surround it.
    """
    angular_radius = (INTERPOLATION_RADIUS_M + 1) / EARTH_RADIUS_M
    max_grid_row = 90 * NODES_PER_DEGREE
    num_grid_cols = 360 * NODES_PER_DEGREE

    def build_node_range_sql(centre: str, half_span: str) -> str:
        lower, upper = (
            f"(double({centre}) {sign} degrees({half_span})) * {NODES_PER_DEGREE}"
            for sign in "-+"
        )
        return f"sequence(int(ceil({lower})), int(floor({upper})))"

    # Sine of the maximum longitude difference within the radius. At 1 or above, the radius covers a pole.
    sine_sql = f"{math.sin(angular_radius)}D / cos(radians(latitude))"
    nearby_cols_sql = f"if({sine_sql} < 1, {build_node_range_sql('longitude', f'asin({sine_sql})')}, sequence(1, {num_grid_cols}))"
    point_node_pairs = (
        _aggregate_point_days(scored_hours)
        .withColumn(
            "grid_row",
            explode(expr(build_node_range_sql("latitude", f"{angular_radius}D"))),
        )
        .filter(f"abs(grid_row) <= {max_grid_row}")
        .withColumn("grid_col", explode(expr(nearby_cols_sql)))
        .withColumn(
            "grid_col",
            expr(
                f"pmod(grid_col + {num_grid_cols // 2}, {num_grid_cols}) - {num_grid_cols // 2}"
            ),
        )
        .withColumn(
            "metres",
            distance_m(
                *COORDINATE_COLUMNS,
                f"grid_row / {NODES_PER_DEGREE}",
                f"grid_col / {NODES_PER_DEGREE}",
            ),
        )
        .filter(col("metres") <= INTERPOLATION_RADIUS_M)
        .withColumn(
            "weight", expr(f"1 / pow(greatest(metres, {MIN_WEIGHT_DISTANCE_M}), 2)")
        )
    )
    return point_node_pairs.groupBy("measurement_date", "grid_row", "grid_col").agg(
        count("*").alias("points"),
        F.min("metres").alias("nearest_m"),
        expr("sum(weight * aqi_sum / station_hours) / sum(weight) AS aqi_estimate"),
    )


def aggregate_map_cells(scored_hours: DataFrame) -> DataFrame:
    """Aggregate the daily AQI per map cell and zoom level. Rows are pre-aggregated to point-days before the per-level explode."""
    cells_per_degree = ", ".join(str(1 / degrees) for degrees in CELL_DEGREES)
    return (
        _aggregate_point_days(scored_hours)
        .selectExpr(
            "*", f"posexplode(array({cells_per_degree})) AS (zoom, cells_per_degree)"
        )
        .groupBy(
            "measurement_date",
            "zoom",
            expr("int(floor(latitude * cells_per_degree)) AS cell_row"),
            expr("int(floor(longitude * cells_per_degree)) AS cell_col"),
        )
        .agg(
            F.sum("station_hours").alias("station_hours"),
            count("*").alias("points"),
            expr("sum(aqi_sum) / sum(station_hours) AS mean_aqi"),
            F.max("max_aqi").alias("max_aqi"),
        )
    )
