"""Downsample long AQI series for charts, with a bounded vertical error."""

from collections.abc import Sequence
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from hazeline.columns import STATION
from hazeline.operators.joins import union_all
from hazeline.operators.ranking import with_running_total
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

TOLERANCE = 10
POINTS_PER_BLOCK = 1024

# (timestamp in microseconds, AQI)
Point = Sequence[int]


def downsample_series(
    series: DataFrame,
    tolerance: int = TOLERANCE,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Drop points until every remaining one is required to keep the line within ``tolerance`` of all dropped points.

    Each task processes one block of a series and preserves the block's two endpoints. Longer series
    take additional passes, with block boundaries offset by half a block, until every retained point has
    been tested against its final neighbours. Each retained point stores the envelope (``outline``) of
    the points dropped before it, so errors do not accumulate across passes.
    """
    if points_per_block < 4:
        raise ValueError(
            "A block needs at least four points for its ends to move inside when it shifts."
        )
    points = series.selectExpr(
        *STATION,
        "measurement_time",
        "aqi",
        "bigint(NULL) AS series_points",
        "CAST(array() AS array<array<bigint>>) AS outline",
        "false AS needed",
    )
    converged_dfs = []
    for offset in cycle((0, points_per_block // 2)):
        blocks = (
            with_running_total(points, STATION, ["measurement_time"], lit(1))
            .withColumn("series_points", coalesce("series_points", "total"))
            .withColumn("series_end", expr("running IN (1, total)"))
            .withColumn(
                "block", expr(f"(running - 1 + {offset}) div {points_per_block}")
            )
            .groupBy(*STATION, "block")
        )
        downsampled = blocks.applyInArrow(
            lambda block: _downsample_block(block, tolerance),
            points.schema.toNullable(),
        )
        points = checkpoint_to_parquet(downsampled)
        pending_stations = points.filter("NOT needed").select(*STATION).distinct()
        if pending_stations.isEmpty():
            return union_all([points, *converged_dfs]).drop("outline", "needed")
        converged_dfs.append(points.join(pending_stations, STATION, "left_anti"))
        points = points.join(pending_stations, STATION, "left_semi")


def _downsample_block(block: pa.Table, tolerance: int) -> pa.Table:
    block = block.sort_by("measurement_time")
    block_points = np.column_stack(
        [block["measurement_time"].cast(pa.int64()), block["aqi"]]
    )
    envelopes = block["outline"].combine_chunks()
    envelope_sizes = envelopes.value_lengths().to_numpy()
    envelope_points = envelopes.flatten().flatten().to_numpy().reshape(-1, 2)
    polyline = np.insert(
        block_points,
        np.repeat(np.arange(len(block_points)), envelope_sizes),
        envelope_points,
        axis=0,
    ).tolist()
    candidate_indices = (np.cumsum(envelope_sizes + 1) - 1).tolist()

    retained_rows = select_required_indices(polyline, candidate_indices, tolerance)

    # Block endpoints are not tested in this pass. An earlier result is valid only if the endpoint's neighbour was retained.
    is_required = [True] * len(retained_rows)
    for endpoint, neighbour in (
        (0, min(1, retained_rows[-1])),
        (-1, max(0, retained_rows[-1] - 1)),
    ):
        is_required[endpoint] = block["series_end"][endpoint].as_py() or (
            block["needed"][endpoint].as_py() and neighbour in retained_rows
        )
    segment_bounds = [-1, *(candidate_indices[row] for row in retained_rows)]
    is_whole_series = block.num_rows == block["total"][0].as_py()
    new_envelopes = [
        [] if is_whole_series else _get_envelope_points(polyline[start + 1 : stop])
        for start, stop in pairwise(segment_bounds)
    ]
    return (
        block.select([*STATION, "measurement_time", "aqi", "series_points"])
        .take(retained_rows)
        .append_column(
            "outline", pa.array(new_envelopes, pa.list_(pa.list_(pa.int64())))
        )
        .append_column("needed", pa.array(is_required))
    )


def select_required_indices(
    polyline: list[Point], candidate_indices: list[int], tolerance: int
) -> list[int]:
    """Return the positions in ``candidate_indices`` of the ``polyline`` points to retain.

    A candidate is dropped if the segment between its neighbours stays within ``tolerance`` of all intermediate points.
    """
    retained_rows, slope_bounds = [], []
    for row, end in enumerate(candidate_indices):
        while len(retained_rows) > 1 and slope_bounds[-2].reaches(end):
            del retained_rows[-1], slope_bounds[-1]
        retained_rows.append(row)
        slope_bounds.append(_SlopeBounds(polyline, end, tolerance))
    return retained_rows


class _SlopeBounds:
    """The range of slopes for which a line from an origin point stays within tolerance of all later points seen so far.

    Bounds are stored as exact fractions. The range only narrows, so each point is visited once,
    and no more points are visited once the range is empty.
    """

    __slots__ = ("_line", "_origin", "_tolerance", "_seen", "_slopes")

    def __init__(self, polyline: list[Point], start: int, tolerance: int):
        self._line = polyline
        self._origin = polyline[start]
        self._tolerance = tolerance
        self._seen = start + 1
        self._slopes = -1, 0, 1, 0

    def reaches(self, end: int) -> bool:
        """Return whether the segment from the origin to index ``end`` is within tolerance of all intermediate points."""
        if self._slopes is None:
            return False
        (origin_time, origin_aqi), (low_dy, low_dt, high_dy, high_dt) = (
            self._origin,
            self._slopes,
        )
        for index in range(self._seen, end):
            time, aqi = self._line[index]
            dt = time - origin_time
            min_dy = aqi - origin_aqi - self._tolerance
            max_dy = aqi - origin_aqi + self._tolerance
            if min_dy * low_dt > low_dy * dt:
                low_dy, low_dt = min_dy, dt
            if max_dy * high_dt < high_dy * dt:
                high_dy, high_dt = max_dy, dt
            if low_dy * high_dt > high_dy * low_dt:
                self._slopes = None
                return False
        self._seen, self._slopes = end, (low_dy, low_dt, high_dy, high_dt)
        dt = self._line[end][0] - origin_time
        dy = self._line[end][1] - origin_aqi
        return low_dy * dt <= dy * low_dt and dy * high_dt <= high_dy * dt


def _get_envelope_points(dropped_points: list[Point]) -> list[Point]:
    """Return the first and last point for each AQI value.

    A straight line within tolerance of these is also within tolerance of all points between them.
    """
    last_by_aqi = {aqi: (time, aqi) for time, aqi in dropped_points}
    first_by_aqi = {aqi: (time, aqi) for time, aqi in reversed(dropped_points)}
    return sorted({*first_by_aqi.values(), *last_by_aqi.values()})
