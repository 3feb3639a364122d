"""End-to-end tests from readings to dashboards, using hand-computed results for one city and day."""

from datetime import date
from decimal import Decimal

import pytest

from hazeline.operators.star import star_join
from hazeline.plans import modelling, serving
from hazeline.sources import tables
from hazeline.sources.inputs import READING_COLUMNS
from hazeline.sources.warehouse import Warehouse
from tests.building import at_hour, make_dataframe, make_readings_for_aqi, make_reading

DAY = date(2024, 3, 5)
NAME_WITH_APOSTROPHE = "St. John's"


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    def make_station_readings(hour, values_by_pollutant, **location):
        return [
            make_reading(at_hour(hour), pollutant, value, **location)
            for pollutant, value in values_by_pollutant.items()
        ]

    readings = [
        *make_station_readings(
            0, {"PM2.5": "80.5", "PM10": "120", "NO2": "30", "CO": "40"}
        ),
        *make_station_readings(
            0,
            {"PM2.5": "NA", "PM10": "61", "NO2": "11", "SO2": "n/a"},
            station=NAME_WITH_APOSTROPHE,
            point=(13, 77),
        ),
        *make_station_readings(
            23, {"PM2.5": "200", "PM10": "100", "NO2": "20", "Ozone": "9"}
        ),
        *make_readings_for_aqi(
            at_hour(24), 60, city="Twins", station="X", point=(1, 1)
        ),
        *make_readings_for_aqi(
            at_hour(24), 30, city="Twins", station="Y", point=(1, 1)
        ),
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("model")))
    modelling.store_model(make_dataframe(spark, READING_COLUMNS, readings), warehouse)
    return warehouse


def rows(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).collect()]


def test_city_hour_treats_missing_as_zero_and_keeps_decimals(built):
    hourly_df = built.read(tables.CITY_HOUR, [DAY]).orderBy("measurement_time")
    assert rows(hourly_df, "pm25_avg", "co_avg", "prominent_pollutant", "aqi") == [
        (Decimal("40.5"), 20, "PM10", Decimal("90.5")),
        (200, 0, "PM25", 200),
    ]


def test_city_day_weights_hours_equally_and_rounds_half_up(built):
    columns = (
        "pm25_avg",
        "pm10_avg",
        "no2_avg",
        "co_avg",
        "o3_avg",
        "prominent_pollutant",
        "aqi",
    )
    assert rows(built.read(tables.CITY_DAY, [DAY]), *columns) == [
        (120, 95, 20, 10, 5, "PM25", 120)
    ]


def test_unparseable_values_are_quarantined(built):
    assert rows(built.read(tables.REJECTED_READINGS), "station", "pollutant_avg") == [
        (NAME_WITH_APOSTROPHE, "n/a")
    ]


def test_sql_star_join_fans_out_for_colocated_stations(spark, built):
    serving.create_views(built)
    joined_df = spark.sql("""
        SELECT aqi_hour, city, count(*) AS pairs, count(DISTINCT aqi_pk) AS keys
        FROM air_quality_fact JOIN dim_date ON date_fk = date_pk JOIN dim_location ON location_fk = location_pk
        GROUP BY ALL ORDER BY ALL""")
    assert rows(joined_df, "*") == [
        (1, "Alpha", 2, 2),
        (1, "Twins", 4, 1),
        (24, "Alpha", 1, 1),
    ]


def test_city_hour_matches_unweighted_mean_over_star_join(built):
    joined_df = star_join(
        *map(
            built.read, (tables.AIR_QUALITY_FACT, tables.DIM_DATE, tables.DIM_LOCATION)
        )
    )
    means_df = joined_df.groupBy("measurement_time", "city").avg("pm25_avg")
    assert set(rows(means_df, "*")) == set(
        rows(built.read(tables.CITY_HOUR), "measurement_time", "city", "pm25_avg")
    )


def test_station_trend_is_sorted_by_time_and_reads_one_date_partition(built):
    trend_df = serving.serve_station_trend(built, "Test State", "Alpha", "A", DAY)
    assert rows(trend_df, "hour", "pm25_avg", "aqi") == [(0, 81, 120), (23, 200, 200)]
    assert {
        str(DAY) in path
        for path in trend_df.inputFiles()
        if tables.AIR_QUALITY_FACT.name in path
    } == {True}


def test_filter_values_are_safe_from_sql_injection(built):
    assert rows(
        serving.serve_station_trend(
            built, "Test State", "Alpha", NAME_WITH_APOSTROPHE, DAY
        ),
        "aqi",
    ) == [(0,)]
    assert serving.serve_state_map(built, "x' OR '1'='1", DAY).isEmpty()


def test_missing_required_filters_raise_error(built):
    with pytest.raises(ValueError, match="city, day"):
        serving.serve_station_trend(built, "Test State", None, "A", None)
    with pytest.raises(ValueError, match="state"):
        serving.serve_state_map(built, None, DAY)


def test_unknown_station_returns_empty_and_unbuilt_warehouse_raises(built, warehouse):
    assert serving.serve_station_trend(
        built, "Test State", "Alpha", "Nowhere", DAY
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        serving.serve_filter_options(warehouse)


def test_state_map_has_one_bubble_per_anchor_location(built):
    assert rows(
        serving.serve_state_map(built, "Test State", DAY), "city", "color", "radius"
    ) == [("Alpha", [255, 126, 0, 160], 18_000)]
    assert (
        rows(
            serving.serve_state_map(built, "Test State", date(2024, 3, 6)),
            "city",
            "aqi",
        )
        == [("Twins", 45)] * 2
    )
    assert serving.serve_state_map(built, "Test State", date(2030, 1, 1)).isEmpty()


def test_filter_options_cascade(built):
    assert rows(serving.serve_filter_options(built), "state") == [("Test State",)]
    assert rows(serving.serve_filter_options(built, "Test State"), "city") == [
        ("Twins",),
        ("Alpha",),
    ]
    assert rows(
        serving.serve_filter_options(built, "Test State", "Alpha"), "station"
    ) == [(NAME_WITH_APOSTROPHE,), ("A",)]
    dates_df = serving.serve_filter_options(built, "Test State", "Alpha", "A")
    assert rows(dates_df, "measurement_date") == [(date(2024, 3, 6),), (DAY,)]


def test_table_overview_limits_preview_rows(built):
    overview = modelling.get_table_overview(
        built, tables.STATION_HOUR, preview_rows=3
    ).first()
    assert (overview.row_count, overview.preview_rows, len(set(overview.preview))) == (
        5,
        3,
        3,
    )
