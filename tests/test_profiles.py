"""Test that hour-of-day profiles minimize shuffling and stay exact whether or not a city-hour fits in one task."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from hazeline.plans.reporting import daily_rhythm
from hazeline.sources.inputs import STATION_READINGS
from tests.building import append_input_rows, at_hour, make_reading


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every checkpointed DataFrame."""
    captured_plans = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_plan_capture(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_plan_capture)
    return captured_plans


@pytest.fixture
def one_large_city(tmp_path) -> str:
    """Write synthetic readings for a 200-station and a two-station city, with duplicates, missing names, and empty or invalid values."""
    large_city_rows = [
        make_reading(
            at_hour(0), "PM2.5", str(station * 7 % 31 / 4), station=str(station)
        )
        for station in range(200)
    ]
    small_city_rows = [
        make_reading(at_hour(hour), "CO", name, city="Beta", station=name)
        for hour in (0, 24, 96)
        for name in "12"
    ]
    edge_case_rows = [
        make_reading(at_hour(0), "NO2", value) for value in (None, "", "NA", "-1", "0")
    ]
    edge_case_rows += [
        make_reading(at_hour(0), "CO", "5", city=None),
        make_reading(at_hour(0), "CO", "5", city=""),
        make_reading(at_hour(1), None, "5"),
    ]
    append_input_rows(
        tmp_path,
        STATION_READINGS,
        large_city_rows + 2 * (small_city_rows + edge_case_rows),
    )
    return str(tmp_path)


def test_empty_input_returns_no_profiles(spark, tmp_path):
    append_input_rows(tmp_path, STATION_READINGS, [])
    assert daily_rhythm(spark, str(tmp_path)).isEmpty()
