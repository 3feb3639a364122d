"""Tests for column expressions, with expected values computed by hand or in plain Python."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.columns import MEASURE_COLUMNS
from hazeline.functions import aqi, keys, times, values
from hazeline.sources.tables import POINT_COLUMNS, columns_ddl
from tests.building import to_decimal_degrees, make_dataframe

# Each case: (seven pollutant values, expected prominent pollutant, expected coverage score, expected AQI).
RULE_CASES = [
    ((80, 120, 10, 30, 5, 40, 20), "PM10", 3, 120),
    ((50, 50, 50, 50, 0, 0, 0), "PM25", 3, 50),
    ((0, 40, 0, 0, 0, 70, 70), "CO", 3, 70),
    ((0, 0, 10, 200, 5, 40, 20), "NO2", 2, 0),
    ((90, 140, 0, 30, 0, 0, 0), "PM10", 2, 0),
    ((0,) * 7, "PM25", 0, 0),
    ((None,) * 7, "PM25", 0, 0),
    ((10, 0, -1, -2, 0, 0, 0), "PM25", 3, 10),
    ((-5, 0, 3, 4, 0, 0, 0), "NO2", 2, 0),
    ((-1, -1, None, -1, -1, -1, -1), "SO2", 2, 0),
    ((99.9, None, 1, 1, None, 0, 0), "PM25", 3, 99.9),
]


def evaluate(spark, schema, rows, *columns) -> list[tuple]:
    return [
        tuple(row)
        for row in make_dataframe(spark, schema, rows).select(*columns).collect()
    ]


def round_half_up(number: Decimal, places: int = 0) -> Decimal:
    return number.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def test_scoring_rules(spark):
    rules = (
        aqi.prominent_pollutant(MEASURE_COLUMNS),
        aqi.coverage_score(MEASURE_COLUMNS),
        aqi.aqi(MEASURE_COLUMNS),
    )
    results = evaluate(
        spark,
        columns_ddl(MEASURE_COLUMNS, "double"),
        [case[0] for case in RULE_CASES],
        *rules,
    )
    assert results == [case[1:] for case in RULE_CASES]


def test_scoring_rules_in_sql(spark):
    aqi.register_sql_functions(spark)
    row = spark.sql(
        "SELECT prominent_index(1, 2, NULL, 9, 9, 0, 0), three_sub_index_criteria(0, 2, 1, 0, 0, 0, 0),"
        " get_int(99.9), get_int(-2.7), get_int(NULL)"
    ).first()
    assert tuple(row) == ("NO2", 2, 99, -2, 0)


def test_band_bounds_are_inclusive(spark):
    boundary_rows = [
        (limit + offset,) for limit in aqi.BAND_LIMITS for offset in (0, 1)
    ]
    results = evaluate(
        spark, "aqi bigint", boundary_rows, aqi.aqi_band("aqi"), aqi.aqi_color("aqi")
    )
    assert results == [
        (band, list(aqi.BAND_COLORS[band - 1]))
        for band in (1, 2, 2, 3, 3, 4, 4, 5, 5, 6)
    ]


def test_bubble_radius_has_lower_bound(spark):
    assert evaluate(
        spark, "aqi bigint", [(0,), (13,), (14,)], aqi.bubble_radius("aqi")
    ) == [(2000,), (2000,), (2100,)]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.sets(
        st.from_regex(r"-?[0159]{1,9}(\.[0459]{1,6})?", fullmatch=True), min_size=20
    )
)
def test_text_rank_preserves_lexicographic_order_and_rounded_value(spark, numbers):
    texts = sorted(
        {
            *numbers,
            "NA",
            "-0",
            "-0.5",
            "0.9",
            "00",
            "000000000.5",
            "000000001",
            "1.9",
            "10",
            "999999999.9",
        }
    )
    ranked_df = make_dataframe(
        spark, "text string", [(text,) for text in texts]
    ).select(values.encode_text_rank("text").alias("rank"))
    ranks, decoded_values = zip(
        *ranked_df.select("rank", values.decode_text_rank("rank")).collect()
    )

    assert list(ranks) == sorted(ranks)
    assert list(decoded_values) == [
        0 if text == "NA" else round_half_up(Decimal(text)) for text in texts
    ]


@pytest.mark.parametrize("places", [0, 6])
def test_division_rounds_half_up_without_double_rounding(spark, places):
    pairs = [(9, 2), (-9, 2), (1, 3), (-2, 3), (0, 5)]
    pairs += [(1, 2_000_000), (-1, 2_000_000), (1, 2_000_001), (10**18, 10**9 + 7)]
    results = evaluate(
        spark,
        "total bigint, n bigint",
        pairs,
        values.divide_and_round("total", "n", places),
    )
    assert results == [
        (round_half_up(Decimal(total) / n, places),) for total, n in pairs
    ]


def test_feed_time_parsing_is_strict_and_day_first(spark):
    valid_cases = {
        "05-03-2024 13:00:00": datetime(2024, 3, 5, 13),
        "31-3-2024 2:3:4": datetime(2024, 3, 31, 2, 3, 4),
    }
    invalid_cases = [
        "31-2-2024 13:00:00",
        "1-1-2024 24:00:00",
        "1-1-2024 1:00:60",
        "1-1-0000 1:00:00",
        "1-1-2024 1:00",
        "",
        None,
    ]
    results = evaluate(
        spark,
        "text string",
        [(text,) for text in [*valid_cases, *invalid_cases]],
        times.parse_feed_time("text"),
    )
    assert results == [(timestamp,) for timestamp in valid_cases.values()] + [
        (None,)
    ] * len(invalid_cases)


def test_time_arithmetic_ignores_daylight_saving_and_rounds_down(spark):
    rows = [
        (datetime(2024, 3, 31, 2, 30), datetime(2024, 3, 31, 4)),
        (datetime(1969, 12, 31, 23, 0, 0, 1), datetime(1969, 12, 31, 23)),
    ]
    hours_df = make_dataframe(
        spark, "a timestamp_ntz, b timestamp_ntz", rows
    ).withColumn("hour", times.to_epoch_hour("a"))
    results = hours_df.select(
        times.from_epoch_hour("hour"), times.seconds_between("a", "b")
    ).collect()
    assert [tuple(row) for row in results] == [
        (datetime(2024, 3, 31, 2), 5400),
        (datetime(1969, 12, 31, 23), -1),
    ]


def test_location_keys_distinguish_nulls_and_ignore_ansi_mode(spark, configure):
    points = [
        tuple(map(to_decimal_degrees, point))
        for point in ((0, 1e-7), (None, 5), (5, None), (None, None))
    ]
    ansi_keys = evaluate(spark, POINT_COLUMNS, points, keys.location_key())
    configure({"spark.sql.ansi.enabled": "false"})
    assert evaluate(spark, POINT_COLUMNS, points, keys.location_key()) == ansi_keys
    assert len(set(ansi_keys)) == len(points)
