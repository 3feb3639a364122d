"""Tests that approximate results stay within their error bounds."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hazeline.operators.thinning import (
    TOLERANCE,
    select_required_indices,
    downsample_series,
)
from hazeline.plans import reporting
from hazeline.plans.timeseries import thin_aqi_series
from hazeline.sources.tables import STATION_COLUMNS
from tests.building import at_hour, make_dataframe
from tests.comparing import run_reference_sql, connect_duckdb


def test_monthly_quantile_rank_error_is_within_one_percent(spark, samples):
    data_dir = str(samples / "sf0.01")
    series = run_reference_sql("measured_series", data_dir).to_pandas()
    series = series.assign(
        value=series.value.astype(float), month=series.hour_ts.dt.month
    )
    monthly_groups = series.groupby(["country", "state", "pollutant", "month"]).value
    estimates = reporting.approx_state_quantiles(spark, data_dir).collect()

    assert len(estimates) == monthly_groups.ngroups
    for row in estimates:
        values = monthly_groups.get_group(
            (row.country, row.state, row.pollutant, row.month_start.month)
        )
        assert row.station_hours == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                np.mean(values < estimate) <= quantile + 0.01
                and np.mean(values <= estimate) >= quantile - 0.01
            )


def test_weekly_coverage_is_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT country, date_trunc('week', index_record_ts)::DATE, count(*), count(DISTINCT names),
               count(DISTINCT (names, date_trunc('hour', index_record_ts)))
        FROM (SELECT *, [replace(state, '_', ' '), city, station] AS names FROM station_readings)
        WHERE country || state || city || station IS NOT NULL GROUP BY ALL""")
    estimates = reporting.approx_network_coverage(spark, data_dir).collect()

    for estimated_row, exact_row in zip(
        sorted(estimates), sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def assert_valid_downsampling(series: list[tuple], downsampled: list[tuple]) -> None:
    def is_within_tolerance(start: tuple, end: tuple) -> bool:
        microsecond = timedelta(microseconds=1)
        slope = Fraction(end[1] - start[1], (end[0] - start[0]) // microsecond)
        segment = series[series.index(start) : series.index(end)]
        return all(
            abs(start[1] + slope * ((time - start[0]) // microsecond) - aqi)
            <= TOLERANCE
            for time, aqi in segment
        )

    assert (downsampled[0], downsampled[-1]) == (series[0], series[-1])
    assert all(is_within_tolerance(start, end) for start, end in pairwise(downsampled))
    assert not any(
        is_within_tolerance(start, end)
        for start, end in zip(downsampled, downsampled[2:])
    )


@pytest.mark.parametrize("swing, kept", [(3, 2), (300, 1000)])
def test_downsampling_does_linear_work_on_stable_and_volatile_series(swing, kept):
    class AccessCountingList(list):
        looks = 0

        def __getitem__(self, index):
            self.looks += 1
            return super().__getitem__(index)

    points = AccessCountingList((time, 100 + time % 2 * swing) for time in range(1000))
    assert len(select_required_indices(points, list(range(1000)), TOLERANCE)) == kept
    assert points.looks <= 4 * len(points)


def test_downsampling_leaves_no_redundant_points_across_block_boundaries(spark):
    rng = random.Random(4)
    aqi_by_station = {
        "single": [70],
        "flat": [100] * 150,
        "curve": [1 + hour * hour // 60 for hour in range(150)],
        "noisy": [100 + rng.randint(-12, 12) for _ in range(150)],
        "walk": list(500 + np.cumsum([rng.randint(-6, 6) for _ in range(150)])),
    }
    series = {
        station: [(at_hour(n + n // 7 * 2.5), int(aqi)) for n, aqi in enumerate(values)]
        for station, values in aqi_by_station.items()
    }
    rows = [
        ("c", "s", "c", station, *point)
        for station, points in series.items()
        for point in points
    ]
    schema = f"{STATION_COLUMNS}, measurement_time timestamp_ntz, aqi bigint"
    downsampled_df = downsample_series(
        make_dataframe(spark, schema, rows), points_per_block=24
    )

    result = downsampled_df.collect()
    for station, points in series.items():
        assert_valid_downsampling(
            points,
            sorted(
                (row.measurement_time, row.aqi)
                for row in result
                if row.station == station
            ),
        )
        assert {row.series_points for row in result if row.station == station} == {
            len(points)
        }
