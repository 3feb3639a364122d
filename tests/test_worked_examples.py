"""Test jobs against hand-computed results on small synthetic datasets. Malformed values are intentional."""

from decimal import Decimal
from typing import NamedTuple

import pytest

from hazeline.jobs import discover_jobs
from hazeline.sources import inputs
from tests.building import (
    append_input_rows,
    at_hour,
    make_document,
    make_landed_file,
    make_readings_for_aqi,
    make_reading,
    records,
)

DAY_1, DAY_2, DAY_3 = (at_hour(hours).date() for hours in (0, 24, 48))
# At the equator, 0.05 degrees of longitude is 5560 metres.
HERE, NEARBY = (0, 0), (0, 0.05)
ALPHA_AQI = {0: 10, 1: 20, 2: 30, 3: 40, 4: 50, 5: 60, 8: 90, 24: 210, 25: 230, 48: 100}

TWO_CITIES_INPUTS = {
    inputs.STATION_READINGS: [
        *(
            row
            for hour, aqi in ALPHA_AQI.items()
            for row in make_readings_for_aqi(at_hour(hour), aqi, point=HERE)
        ),
        *(make_reading(at_hour(hour), "SO2", str(3 - hour), HERE) for hour in range(3)),
        *make_readings_for_aqi(at_hour(0), 300, point=NEARBY, city="Beta", station="B"),
        *make_readings_for_aqi(at_hour(24), 20, point=NEARBY, city="Beta", station="B"),
    ],
    inputs.DASHBOARD_REQUESTS: [
        (1, at_hour(24.1), "trend", "Test State", "Alpha", "A", DAY_3),
        (2, at_hour(0), "trend", "Test State", "Beta", "B", DAY_3),
        (3, at_hour(0), "map", "Test State", None, None, DAY_2),
    ],
    inputs.POLLUTANT_LIMITS: [
        (1, "Testland", "PM25", 8, Decimal("48.333333"), None, DAY_1),
        (2, "Testland", "PM25", 8, Decimal("48.333334"), DAY_1, None),
        (3, "Testland", "PM25", 8, Decimal(1), DAY_2, None),
        (4, "Testland", "PM25", 24, Decimal(1), None, None),
    ],
}
# Station A is renamed to New on the second day, and moves on the third.
RENAMED_STATION_INPUTS = {
    inputs.STATION_READINGS: [
        *(
            make_reading(at_hour(0), "PM2.5", value, HERE)
            for value in ("9", "99.9", "100", "n/a", "-1", None)
        ),
        make_reading(at_hour(24), "CO", "NA", HERE, station="New"),
        make_reading(at_hour(48), "CO", "5", NEARBY, station="New"),
    ],
    inputs.RESENT_READINGS: [
        make_reading(
            at_hour(48), pollutant, "6", NEARBY, station="New", file_load_ts=at_hour(60)
        )
        for pollutant in ("CO", "NH3")
    ],
    inputs.DASHBOARD_REQUESTS: [
        (request_id, at_hour(0), "trend", "Test State", "Alpha", *selection)
        for request_id, selection in enumerate(
            [("A", DAY_2), ("A", DAY_3), ("Z", DAY_1), ("A", None)]
        )
    ],
}
FOUR_NEIGHBOURS_INPUTS = {
    inputs.STATION_READINGS: [
        row
        for i, aqi in enumerate((10, 40, 50, 101))
        for row in make_readings_for_aqi(at_hour(0), aqi, point=(0, i / 100))
    ]
}
# Beta has the same series as Alpha, lagged by two hours.
LAGGED_SERIES_INPUTS = {
    inputs.STATION_READINGS: [
        make_reading(
            at_hour(hour + lag_hours), "PM2.5", str(hour * hour % 17), city=city
        )
        for city, lag_hours in (("Alpha", 0), ("Beta", 2))
        for hour in range(24)
    ]
}
VALID_FILE_NAME = "test_feed/2024_03_05/air_quality_data_2024_03_05_00_00_00.json.gz"
LANDED_FILE_INPUTS = {
    inputs.LANDED_FILES: [
        make_landed_file(VALID_FILE_NAME, make_document(records(at_hour(0), 50))),
        make_landed_file(
            "fix.json",
            make_document(
                records(at_hour(0), 60) + records(at_hour(-1), 80, "B", "Beta"),
                total=10,
            ),
            at_hour(1),
        ),
        make_landed_file("air_quality_data_é.json.gz", '{"é'),
    ],
    inputs.LOAD_HISTORY: [(1, VALID_FILE_NAME, None), (2, VALID_FILE_NAME, None)],
}


class Example(NamedTuple):
    """A job test case: the input ``tables`` and expected ``rows`` after filtering on ``condition`` and selecting ``columns``."""

    job: str
    tables: dict
    columns: str
    rows: list[tuple]
    condition: str = "true"


ALPHA_PM25_FILTER = "city = 'Alpha' AND pollutant = 'PM25'"
DAY_2_FILTER = f"measurement_date = '{DAY_2}'"
EXAMPLES = [
    Example(
        "measured_series",
        RENAMED_STATION_INPUTS,
        "station, pollutant, value",
        [("A", "PM25", 100), ("New", "CO", 5)],
    ),
    Example(
        "rolling_means",
        TWO_CITIES_INPUTS,
        "hours_8, mean_8, hours_24, mean_24, max_24",
        [(6, 290 / 6, 7, 300 / 7, 90)],
        f"{ALPHA_PM25_FILTER} AND hour(hour_ts) = 8",
    ),
    Example(
        "fill_short_gaps",
        TWO_CITIES_INPUTS,
        "hour_ts, value",
        [(at_hour(6), 70), (at_hour(7), 80)],
        f"filled AND {ALPHA_PM25_FILTER}",
    ),
    Example(
        "stuck_sensors",
        TWO_CITIES_INPUTS,
        "pollutant, last_hour, hours",
        [("CO", at_hour(5), 6), ("NO2", at_hour(5), 6)],
    ),
    Example(
        "station_outages",
        TWO_CITIES_INPUTS,
        "first_hour, hours, ongoing",
        [
            (at_hour(1), 23, False),
            (at_hour(6), 2, False),
            (at_hour(9), 15, False),
            (at_hour(25), 24, True),
            (at_hour(26), 22, False),
        ],
    ),
    Example(
        "pollution_episodes",
        TWO_CITIES_INPUTS,
        "hours, peak_aqi, peak_hour",
        [(1, 300, at_hour(0)), (2, 230, at_hour(25))],
    ),
    Example(
        "station_level_trends",
        TWO_CITIES_INPUTS,
        "slope_per_day, rising_pairs, falling_pairs",
        [(30, 2, 1)],
        ALPHA_PM25_FILTER,
    ),
    Example(
        "city_lead_lag",
        LAGGED_SERIES_INPUTS,
        "lead_city, lag_hours, observations, correlation",
        [("Alpha", 2, 24, 1.0)],
    ),
    Example(
        "station_location_history",
        RENAMED_STATION_INPUTS,
        "station, version, valid_from, valid_to",
        [
            ("A", 1, at_hour(0), None),
            ("New", 1, at_hour(24), at_hour(48)),
            ("New", 2, at_hour(48), None),
        ],
    ),
    Example(
        "state_day_max_aqi",
        TWO_CITIES_INPUTS,
        "cities, max_aqi, worst_city",
        [(2, 220, "Alpha")],
        DAY_2_FILTER,
    ),
    Example(
        "worst_cities",
        TWO_CITIES_INPUTS,
        "position, city, previous_position",
        [(1, "Alpha", 2), (2, "Beta", 1)],
        DAY_2_FILTER,
    ),
    Example(
        "city_day_trend",
        TWO_CITIES_INPUTS,
        "week_days, aqi, day_change, week_mean, record_high",
        [
            (1, 43, None, 43, True),
            (2, 220, 177, 131.5, True),
            (3, 100, -120, 121, False),
        ],
        "city = 'Alpha'",
    ),
    Example(
        "aqi_band_shares",
        TWO_CITIES_INPUTS,
        "band, share",
        [(1, 0.5), (2, 0.3), (5, 0.2)],
        "city = 'Alpha'",
    ),
    Example(
        "geography_rollup",
        TWO_CITIES_INPUTS,
        "rated_hours, hours_above_200, mean_aqi",
        [(12, 3, 1160 / 12)],
        "level = 'all'",
    ),
    Example(
        "daily_rhythm",
        TWO_CITIES_INPUTS,
        "mean_value, median_value",
        [(320 / 3, 100)],
        f"{ALPHA_PM25_FILTER} AND hour = 0",
    ),
    Example(
        "city_percentiles",
        TWO_CITIES_INPUTS,
        "station_hours, p50, p90, p98",
        [(10, 50, 210, 230)],
        ALPHA_PM25_FILTER,
    ),
    Example(
        "pollutant_correlation",
        TWO_CITIES_INPUTS,
        "observations, correlation",
        [(3, -1.0)],
        "pollutant_b = 'SO2'",
    ),
    Example(
        "approx_hotspots",
        TWO_CITIES_INPUTS,
        "station, estimated_count, total",
        [("A", 2, 3), ("B", 1, 3)],
    ),
    Example(
        "limit_exceedances",
        TWO_CITIES_INPUTS,
        "limit_id, exceedance_days, max_mean",
        [(1, 1, 290 / 6), (2, 0, 290 / 6)],
    ),
    Example(
        "zero_fill_bias",
        TWO_CITIES_INPUTS,
        "published, measured_mean, hours",
        [(1, 2, 3)],
        "pollutant = 'SO2' AND hours > 0",
    ),
    Example(
        "station_completeness",
        TWO_CITIES_INPUTS,
        "hours, sufficient",
        [(1, False), (2, False), (7, False)],
        ALPHA_PM25_FILTER,
    ),
    Example(
        "feed_freshness",
        TWO_CITIES_INPUTS,
        "snapshots, missing_hours[0], max_delay",
        [(1, 1, 600), (2, 2, 600), (7, 6, 600)],
    ),
    Example(
        "reading_quality",
        RENAMED_STATION_INPUTS,
        "numbers, null_values, unreadable, negatives",
        [(4, 1, 1, 1)],
        "pollutant = 'PM25'",
    ),
    Example(
        "conflicting_readings",
        RENAMED_STATION_INPUTS,
        "candidates, text_winner, numeric_max, differs",
        [(4, "99.9", 100, True)],
    ),
    Example(
        "star_fan_out",
        RENAMED_STATION_INPUTS,
        "longitude, location_rows, fact_rows, joined_rows",
        [(0, 2, 2, 4)],
    ),
    Example(
        "correction_diff",
        RENAMED_STATION_INPUTS,
        "change, old_values, new_values",
        [("added", None, ["6"]), ("changed", ["5"], ["6"])],
    ),
    Example(
        "station_identities",
        RENAMED_STATION_INPUTS,
        "station, members",
        [("A", 3), ("New", 3), ("New", 3)],
    ),
    Example(
        "nearest_points",
        TWO_CITIES_INPUTS,
        "position, distance_m",
        [(1, 5560), (1, 5560)],
    ),
    Example(
        "monitoring_areas",
        TWO_CITIES_INPUTS,
        "area_longitude, area_points",
        [(0, 2), (0, 2)],
    ),
    Example(
        "neighbour_check",
        FOUR_NEIGHBOURS_INPUTS,
        "aqi, neighbour_median, verdict",
        [(10, 50, "low"), (40, 50, "ok"), (50, 40, "ok"), (101, 40, "high")],
    ),
    Example(
        "aqi_surface",
        TWO_CITIES_INPUTS,
        "points, nearest_m, aqi_estimate",
        [(2, 0, (220 / 1000**2 + 20 / 5560**2) / (1 / 1000**2 + 1 / 5560**2))],
        f"{DAY_2_FILTER} AND grid_row = 0 AND grid_col = 0",
    ),
    Example(
        "map_grid_levels",
        TWO_CITIES_INPUTS,
        "zoom, points, mean_aqi",
        [(zoom, 2, 460 / 3) for zoom in range(3)],
        DAY_2_FILTER,
    ),
    Example(
        "smog_events",
        TWO_CITIES_INPUTS,
        "first_hour, spots, cells, peak_aqi",
        [(at_hour(0), 1, 1, 300), (at_hour(24), 2, 1, 230)],
    ),
    Example(
        "city_anchors",
        TWO_CITIES_INPUTS,
        "city, station",
        [("Alpha", "A"), ("Beta", "B")],
    ),
    Example(
        "map_center",
        TWO_CITIES_INPUTS,
        "selected_date, bubbles, latitude, longitude",
        [(DAY_2, 2, 0, 0.025)],
    ),
    Example(
        "chart_series",
        TWO_CITIES_INPUTS,
        "chart, series, lat",
        [("aqi", "AQI", None), ("point", "AQI", 0), ("pollutants", "PM2.5", None)],
        "value = 100",
    ),
    Example(
        "first_rollup_rows",
        TWO_CITIES_INPUTS,
        "position, aqi",
        list(enumerate((43, 220, 100, 300, 20), 1)),
        "grain = 'day'",
    ),
    Example(
        "aqi_as_of_request",
        TWO_CITIES_INPUTS,
        "request_id, aqi, age_seconds",
        [(1, 90, 57_960), (2, None, None)],
    ),
    Example(
        "unanswered_requests",
        RENAMED_STATION_INPUTS,
        "request_id, reason",
        [(1, "no_readings"), (2, "unknown_place"), (3, "incomplete")],
    ),
    Example(
        "list_landing_files",
        LANDED_FILE_INPUTS,
        "folder, times_loaded",
        [("", 0), ("test_feed/2024_03_05", 2)],
    ),
    Example(
        "scan_landing_folder",
        LANDED_FILE_INPUTS,
        "is_json, records",
        [(False, None), (True, 3), (True, 6)],
    ),
    Example(
        "unloadable_files",
        LANDED_FILE_INPUTS,
        "file_name, fault",
        [("air_quality_data_é.json.gz", "invalid_json")],
    ),
    Example(
        "snapshot_versions",
        LANDED_FILE_INPUTS,
        "version_rank, file_name, same_as_winner",
        [(1, "fix.json", True), (2, VALID_FILE_NAME, False)],
    ),
    Example(
        "snapshot_audit",
        LANDED_FILE_INPUTS,
        "records_missing, other_time_records, misfiled",
        [(0, 0, False), (4, 3, True)],
    ),
    Example(
        "city_day_lineage",
        LANDED_FILE_INPUTS,
        "file_name, aqi, readings, borrowed_readings",
        [("fix.json", 70, 6, 3)] * 2,
    ),
    Example(
        "stream_current_aqi",
        TWO_CITIES_INPUTS,
        "station, aqi, silent",
        [("A", 100, False), ("B", 20, True)],
    ),
    Example(
        "stream_location_upsert",
        TWO_CITIES_INPUTS,
        "station, last_seen, readings",
        [("A", at_hour(48), 33), ("B", at_hour(24), 6)],
    ),
    Example(
        "stream_sliding_city_pm25",
        TWO_CITIES_INPUTS,
        "city, station_hours, mean_pm25",
        [("Alpha", 3, 530 / 3), ("Beta", 1, 20)],
        f"window_start = TIMESTAMP_NTZ '{at_hour(6)}'",
    ),
]


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.job)
def test_job_returns_expected_rows(spark, tmp_path, example):
    for table, rows in example.tables.items():
        append_input_rows(tmp_path, table, rows)
    result_df = discover_jobs()[example.job](spark, str(tmp_path)).filter(
        example.condition
    )
    expected_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in example.rows
    ]
    assert (
        sorted(map(tuple, result_df.selectExpr(example.columns.split(", ")).collect()))
        == expected_rows
    )
