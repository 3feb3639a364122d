"""Exact nearest-neighbour and fixed-radius searches over geographic points.

Both searches use a grid index over earth-centred coordinates. A fixed grid would compare all pairs
in a dense cell, so the grid is refined adaptively.
"""

from collections.abc import Iterator
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    greatest,
    lit,
    nth_value,
    row_number,
    shiftright,
    struct,
    when,
)

from hazeline.columns import COORDINATE_COLUMNS
from hazeline.functions.geo import chord_m, distance_m, on_earth, position
from hazeline.operators.components import with_connected_component
from hazeline.operators.joins import union_all, join_group_aggregates
from hazeline.runtime import checkpoint, checkpoint_to_parquet, repartition_small_scan

NEIGHBOUR_POINT = ["neighbour_latitude", "neighbour_longitude"]
DEFAULT_NEIGHBOUR_COUNT = 5
# Halving 50 km this many times gives cells under one metre, the precision that distances are rounded to.
FINEST_LEVEL = 16
LEVELS_PER_PASS = 8
BRUTE_FORCE_MAX_POINTS = 32

_AXES = "xyz"
_ORIGIN = [f"origin_{axis}" for axis in _AXES]
_CELL_RADIX = 2**21
_STEPS_PER_DEGREE = 10**7
_BITS_PER_DESCENT = 2


def get_distinct_points(df: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates in ``df``."""
    return df.filter(on_earth()).select(*COORDINATE_COLUMNS).distinct()


def _grid_cell(cell_size: float, level: int | str) -> Column:
    """Return the grid cell containing each position, with ``cell_size`` halved ``level`` times."""
    return expr(
        f"struct({', '.join(f'floor({axis} / {cell_size}D * pow(2, {level})) AS {axis}' for axis in _AXES)})"
    )


def _bounding_box_aggs() -> list[Column]:
    bounds = [
        expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for axis in _AXES
        for agg_name in ("min", "max")
    ]
    return [F.count("*").alias("points"), *bounds]


def _vector_norm_sql(component_template: str) -> str:
    """Build SQL for a Euclidean norm, substituting each axis for ``{0}`` in ``component_template``."""
    return f"sqrt({' + '.join(f'pow({component_template.format(axis)}, 2)' for axis in _AXES)})"


def find_nearest_neighbours(
    points: DataFrame, k: int = DEFAULT_NEIGHBOUR_COUNT, max_distance_m: int = 50_000
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within ``max_distance_m``, breaking ties by lowest coordinates."""
    distance_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(
        "distance_m", *NEIGHBOUR_POINT
    )
    return (
        union_all(
            pairs
            for pairs, is_final in generate_search_pairs(points, k, max_distance_m)
            if is_final
        )
        .filter(_is_other_point() & (col("distance_m") <= max_distance_m))
        .select(
            *COORDINATE_COLUMNS,
            row_number().over(distance_window).alias("position"),
            *NEIGHBOUR_POINT,
            "distance_m",
        )
        .filter(col("position") <= k)
    )


def generate_search_pairs(
    points: DataFrame, k: int, max_distance_m: int
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield ``(pairs, is_final)`` for every batch of point pairs that the neighbour search evaluates.

    Final pairs are result candidates; the rest are only used for pruning. Each point is queried at
    the finest level where its cell still contains ``k`` neighbours, with a radius limited by the
    bounding box of that cell's points. Few points per cell stop at any level, since more would have
    filled a finer cell, so the pair count grows linearly with the input. Only points in dense cells
    continue to finer levels, and those at the finest level go to `_branch_and_bound`.
    """
    max_radius = max_distance_m + 1
    output_columns = [*COORDINATE_COLUMNS, *NEIGHBOUR_POINT, "distance_m"]
    reference_points = repartition_small_scan(
        checkpoint(points.withColumns(position())), "x"
    )
    query_points = reference_points.withColumn("radius", lit(max_radius))
    for min_level in range(0, FINEST_LEVEL, LEVELS_PER_PASS):
        max_level = min_level + LEVELS_PER_PASS
        query_points = checkpoint(
            _with_search_level(query_points, min_level, max_level, k, max_radius)
        )
        if min_level:
            reference_points = _filter_reachable_points(
                reference_points, query_points, min_level, max_radius
            )
        # Spark's size estimate ignores the per-level explode, so hint a sort-merge join to prevent a broadcast.
        grid_index = (
            _assign_grid_cells(reference_points, min_level, max_level - 1, max_radius)
            .withColumnsRenamed(dict(zip(COORDINATE_COLUMNS, NEIGHBOUR_POINT)))
            .hint("merge")
        )
        pairs = _explode_probe_cells(
            query_points.filter(f"level < {max_level}"), max_radius
        ).join(grid_index, ["level", "box"])
        pairs = pairs.filter(f"{_vector_norm_sql('{0} - origin_{0}')} <= radius")
        yield pairs.withColumn(
            "distance_m", distance_m(*COORDINATE_COLUMNS, *NEIGHBOUR_POINT)
        ).select(output_columns), True
        query_points = query_points.filter(f"level = {max_level}")
        if query_points.isEmpty():
            return
    for pairs, is_final in _branch_and_bound(
        query_points, reference_points, k, max_radius
    ):
        yield pairs.select(output_columns), is_final


def _is_other_point() -> Column:
    return expr("latitude != neighbour_latitude OR longitude != neighbour_longitude")


def _assign_grid_cells(
    points: DataFrame, min_level: int, max_level: int, max_radius: int
) -> DataFrame:
    point_levels = points.withColumn(
        "level", expr(f"explode(sequence({min_level}, {max_level}))")
    )
    return point_levels.withColumn("box", _grid_cell(max_radius, "level"))


def _with_search_level(
    points: DataFrame, min_level: int, max_level: int, k: int, max_radius: int
) -> DataFrame:
    grid_index = _assign_grid_cells(points, min_level, max_level, max_radius).hint(
        "merge"
    )
    bounding_boxes = (
        grid_index.groupBy("level", "box")
        .agg(*_bounding_box_aggs())
        .filter(f"points > {k} OR level = {min_level}")
    )
    # The 1.01 m margin includes points that tie with the k-th neighbour after rounding.
    max_distance_sql = _vector_norm_sql("greatest({0} - min_{0}, max_{0} - {0})")
    radius_sql = f"min(if(points > {k}, least({max_distance_sql} + 1.01, radius), radius)) AS radius"
    points_with_bounds = join_group_aggregates(
        grid_index, bounding_boxes, ["level", "box"]
    )
    return points_with_bounds.groupBy(*COORDINATE_COLUMNS, *_AXES).agg(
        F.max("level").alias("level"), expr(radius_sql)
    )


def _explode_probe_cells(query_points: DataFrame, max_radius: int) -> DataFrame:
    """Explode each query point to one row per cell at its ``level`` that may intersect its search ``radius``."""
    probes = query_points.withColumnsRenamed(dict(zip(_AXES, _ORIGIN)))
    for axis in _AXES:
        min_index_sql, max_index_sql = (
            f"floor((origin_{axis} {sign} radius) / {max_radius}D * pow(2, level))"
            for sign in "-+"
        )
        probes = probes.withColumn(
            axis, expr(f"explode(sequence({min_index_sql}, {max_index_sql}))")
        )
    return probes.select(
        *COORDINATE_COLUMNS, *_ORIGIN, "radius", "level", struct(*_AXES).alias("box")
    )


def _filter_reachable_points(
    reference_points: DataFrame, query_points: DataFrame, level: int, max_radius: int
) -> DataFrame:
    """Keep the reference points in cells that a query point probes at ``level``, adding the cell as ``box``."""
    probed_cells = (
        _explode_probe_cells(query_points.withColumn("level", lit(level)), max_radius)
        .select("box")
        .distinct()
    )
    return checkpoint(
        reference_points.withColumn("box", _grid_cell(max_radius, level)).join(
            probed_cells, "box", "left_semi"
        )
    )


def _branch_and_bound(
    query_points: DataFrame, reference_points: DataFrame, k: int, max_radius: int
) -> Iterator[tuple[DataFrame, bool]]:
    """Run a branch-and-bound search over points so dense that most distances tie after rounding.

    Cells are recursively split into latitude/longitude tiles, down to single points. Each tile's
    lowest-sorting point is a real candidate, so the k-th best of these is an upper bound. A tile is
    pruned if that point would rank after the bound even at the tile's minimum possible distance.
    """
    level = FINEST_LEVEL - 2
    fixed_point_coords = {
        f"{axis}_steps": expr(f"bigint({axis} * {_STEPS_PER_DEGREE})")
        for axis in COORDINATE_COLUMNS
    }
    reference_points = _filter_reachable_points(
        reference_points, query_points, level, max_radius
    ).withColumns(fixed_point_coords)
    widths = reference_points.groupBy("box").agg(
        greatest(*(F.max(axis) - F.min(axis) for axis in fixed_point_coords)).alias(
            "width"
        )
    )
    max_zoom_out = (
        widths.select(F.max("width")).first()[0].bit_length() // _BITS_PER_DESCENT
    )

    def tile_key(zoom_out: int) -> Column:
        if zoom_out > max_zoom_out:
            return array().cast("array<bigint>")
        return array(
            *(
                shiftright(axis, zoom_out * _BITS_PER_DESCENT)
                for axis in fixed_point_coords
            )
        )

    min_distance_sql = _vector_norm_sql(
        "greatest(0, min_{0} - origin_{0}, origin_{0} - max_{0})"
    )
    lower_bound = struct(
        expr(f"floor({min_distance_sql} + 0.499999D)").alias("distance_m"),
        *NEIGHBOUR_POINT,
    )
    candidate = when(_is_other_point(), struct("distance_m", *NEIGHBOUR_POINT))
    candidate_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(
        asc_nulls_last("offer")
    )
    candidate_window = candidate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_bound = nth_value("offer", k).over(candidate_window)

    frontier = _explode_probe_cells(
        query_points.withColumn("level", lit(level)), max_radius
    ).withColumn("parent", tile_key(max_zoom_out + 1))
    for zoom_out in range(max_zoom_out, -1, -1):
        tiles = reference_points.groupBy(
            "box",
            tile_key(zoom_out + 1).alias("parent"),
            tile_key(zoom_out).alias("square"),
        )
        tiles = tiles.agg(
            *_bounding_box_aggs(), F.min(struct(*COORDINATE_COLUMNS)).alias("least")
        )
        tiles = tiles.withColumns(
            {
                name: col("least")[axis]
                for name, axis in zip(NEIGHBOUR_POINT, COORDINATE_COLUMNS)
            }
        )
        pairs = join_group_aggregates(frontier, tiles, ["box", "parent"])
        pairs = pairs.withColumn(
            "distance_m", distance_m(*COORDINATE_COLUMNS, *NEIGHBOUR_POINT)
        )
        yield pairs, zoom_out == 0
        if zoom_out:
            bounded_pairs = pairs.select(
                *COORDINATE_COLUMNS,
                *_ORIGIN,
                "box",
                "square",
                lower_bound.alias("at_best"),
                candidate.alias("offer"),
            )
            unpruned_pairs = bounded_pairs.withColumn("bound", upper_bound).filter(
                "bound IS NULL OR at_best <= bound"
            )
            frontier = checkpoint_to_parquet(
                unpruned_pairs.selectExpr(
                    *COORDINATE_COLUMNS, *_ORIGIN, "box", "square AS parent"
                )
            )


def with_area_component(
    points: DataFrame, link_m: int = 10_000, few_points: int = BRUTE_FORCE_MAX_POINTS
) -> DataFrame:
    """Add each point's connected ``component``, linking points that are at most ``link_m`` apart.

    Cells are sized so that all points in a cell are linked, so the graph needs only one vertex per cell.
    """
    if link_m < 20:
        raise ValueError(
            "link_m must be at least 20, or the grid has more cells than a long can number."
        )
    cell_size = chord_m(link_m) / 3**0.5
    indexed_points = checkpoint_to_parquet(
        points.withColumns(position())
        .withColumn("box", _grid_cell(cell_size, 0))
        .selectExpr(
            *COORDINATE_COLUMNS,
            *_AXES,
            f"(box.x * {_CELL_RADIX} + box.y) * {_CELL_RADIX} + box.z AS cell",
        )
    )
    edges = _build_cell_edges(indexed_points, cell_size, link_m, few_points)
    return with_connected_component(indexed_points, "cell", edges).select(
        *COORDINATE_COLUMNS, "component"
    )


def _build_cell_edges(
    indexed_points: DataFrame, cell_size: float, link_m: int, few_points: int
) -> DataFrame:
    """Return an edge for each pair of cells containing points within ``link_m`` of each other.

    Most pairs are resolved by their bounding boxes or by one sample point from each cell. The rest
    are compared by brute force if either side has at most ``few_points`` points, or else subdivided.
    """

    def get_bounding_boxes(level: int, alias: str) -> DataFrame:
        grouped = indexed_points.groupBy(
            "cell",
            _grid_cell(cell_size, level - 1).alias("parent"),
            _grid_cell(cell_size, level).alias("box"),
        )
        return grouped.agg(
            *_bounding_box_aggs(), F.min(struct(*COORDINATE_COLUMNS)).alias("sample")
        ).select(struct("*").alias(alias))

    def get_box_points(level: int, alias: str) -> DataFrame:
        return indexed_points.select(
            _grid_cell(cell_size, level).alias(f"{alias}_box"),
            struct(*COORDINATE_COLUMNS).alias(alias),
        )

    def is_within_link_distance(a: str, b: str) -> Column:
        return (
            distance_m(
                f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude"
            )
            <= link_m
        )

    offsets = [
        (x * _CELL_RADIX + y) * _CELL_RADIX + z
        for x, y, z in product(range(-2, 3), repeat=3)
    ]
    forward_offsets = expr(
        f"explode(array{tuple(offset for offset in offsets if offset > 0)})"
    )
    pairs = (
        get_bounding_boxes(0, "a")
        .withColumn("offset", forward_offsets)
        .join(get_bounding_boxes(0, "b"), expr("a.cell + offset = b.cell"))
    )
    min_distance_sql = _vector_norm_sql(
        "greatest(0, a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0})"
    )

    edge_batches = []
    for level in count():
        candidate_pairs = checkpoint_to_parquet(
            pairs.filter(f"{min_distance_sql} <= {chord_m(link_m + 0.501)}").select(
                col("a.cell").alias("src"),
                col("b.cell").alias("dst"),
                col("a.box").alias("a_box"),
                col("b.box").alias("b_box"),
                is_within_link_distance("a.sample", "b.sample").alias("linked"),
                expr(f"least(a.points, b.points) > {few_points} AS crowded"),
            )
        )
        sample_edges = candidate_pairs.filter("linked").select("src", "dst")
        unresolved_pairs = candidate_pairs.join(
            sample_edges, ["src", "dst"], "left_anti"
        )
        point_pairs = (
            unresolved_pairs.filter("NOT crowded")
            .join(get_box_points(level, "a"), "a_box")
            .join(get_box_points(level, "b"), "b_box")
        )
        edge_batches += [
            sample_edges,
            point_pairs.filter(is_within_link_distance("a", "b")).select("src", "dst"),
        ]
        dense_pairs = unresolved_pairs.filter("crowded").select("a_box", "b_box")
        if dense_pairs.isEmpty():
            return union_all(edge_batches)
        pairs = dense_pairs.join(
            get_bounding_boxes(level + 1, "a"), expr("a_box = a.parent")
        )
        pairs = pairs.join(get_bounding_boxes(level + 1, "b"), expr("b_box = b.parent"))
