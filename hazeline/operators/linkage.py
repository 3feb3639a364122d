"""Connected-component grouping of physical stations, monitoring areas and smog events."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
)

from hazeline.columns import LOCATION_COLUMNS, COORDINATE_COLUMNS, STATION
from hazeline.functions.aqi import SEVERE_AQI
from hazeline.functions.geo import on_earth
from hazeline.functions.times import to_epoch_hour, from_epoch_hour
from hazeline.operators.components import with_connected_component
from hazeline.operators.joins import join_group_aggregates
from hazeline.operators.proximity import with_area_component
from hazeline.runtime import checkpoint_to_parquet

SMOG_CELLS_PER_DEGREE = 4
# Exceeds the range of row and column indices, so (hour, row, col) packs into one long without collisions.
_CELL_HOUR_RADIX = 2048


def resolve_physical_stations(locations: DataFrame) -> DataFrame:
    """Group location rows connected transitively by relocations (same names) or renames (same coordinates).

    Each row gets an edge only to the lowest row ID sharing its names or coordinates, avoiding all-pairs edges.
    """
    vertices = checkpoint_to_parquet(
        locations.withColumn("row_id", monotonically_increasing_id())
    )

    def build_edges_to_min_id(df: DataFrame, keys: list[str]) -> DataFrame:
        min_ids = df.groupBy(*keys).agg(F.min("row_id").alias("dst"))
        return join_group_aggregates(df, min_ids, keys).selectExpr(
            "row_id AS src", "dst"
        )

    edges = build_edges_to_min_id(vertices.dropna(subset=STATION), STATION).union(
        build_edges_to_min_id(vertices.filter(on_earth()), COORDINATE_COLUMNS)
    )
    members = with_connected_component(vertices, "row_id", edges).withColumnRenamed(
        "component", "identity_id"
    )
    identities = members.groupBy("identity_id").agg(
        count("*").alias("members"), F.min("location_pk").alias("least_location_pk")
    )
    return join_group_aggregates(members, identities, ["identity_id"]).select(
        *LOCATION_COLUMNS, *identities.columns
    )


def find_connected_areas(points: DataFrame) -> DataFrame:
    """Label each point with its area's lowest-sorting point and point count. Points within 10 km are connected."""
    members = with_area_component(points)
    areas = members.groupBy("component").agg(
        F.min(struct(*COORDINATE_COLUMNS)).alias("first"),
        count("*").alias("area_points"),
    )
    return join_group_aggregates(members, areas, ["component"]).selectExpr(
        *COORDINATE_COLUMNS,
        "first.latitude AS area_latitude",
        "first.longitude AS area_longitude",
        "area_points",
    )


def detect_smog_clusters(
    scored_hours: DataFrame, threshold: int = SEVERE_AQI
) -> DataFrame:
    """Return one row per cluster of cell-hours that are adjacent in space and time and have an AQI above ``threshold``."""
    cell_hours = checkpoint_to_parquet(
        scored_hours.filter(on_earth() & (F.col("aqi") > threshold))
        .groupBy(
            to_epoch_hour("index_record_ts").alias("hour"),
            expr(f"int(floor(latitude * {SMOG_CELLS_PER_DEGREE})) AS row"),
            expr(f"int(floor(longitude * {SMOG_CELLS_PER_DEGREE})) AS col"),
        )
        .agg(F.max("aqi").alias("aqi"))
        .withColumn(
            "spot",
            expr(
                f"(bigint(hour) * {_CELL_HOUR_RADIX} + row) * {_CELL_HOUR_RADIX} + col"
            ),
        )
    )
    offsets = [
        (hour * _CELL_HOUR_RADIX + row) * _CELL_HOUR_RADIX + col
        for hour, row, col in product((-1, 0, 1), repeat=3)
    ]
    forward_neighbours_sql = ", ".join(
        f"spot + {offset}" for offset in offsets if offset > 0
    )
    candidate_edges = cell_hours.selectExpr(
        "spot AS src", f"explode(array({forward_neighbours_sql})) AS dst"
    )
    edges = candidate_edges.join(
        cell_hours.selectExpr("spot AS dst"), "dst", "left_semi"
    )
    clusters = with_connected_component(cell_hours, "spot", edges).groupBy("component")
    return clusters.agg(
        from_epoch_hour("min(hour)").alias("first_hour"),
        min_by("row", "spot").alias("first_row"),
        min_by("col", "spot").alias("first_col"),
        from_epoch_hour("max(hour)").alias("last_hour"),
        count("*").alias("spots"),
        count_distinct("row", "col").alias("cells"),
        F.max("aqi").alias("peak_aqi"),
    ).drop("component")
