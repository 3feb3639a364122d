"""Pivot long-format readings into wide station-hours with AQI scores. Missing values are published as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower

from hazeline.columns import (
    LOCATION_COLUMNS,
    MEASURE_COLUMNS,
    POLLUTANTS,
    PUBLISHED_MEASURE_COLUMNS,
    SCORE_COLUMNS,
    STATION,
)
from hazeline.functions import aqi, values
from hazeline.functions.times import calendar_parts

STATION_HOUR_KEY = ["index_record_ts", *LOCATION_COLUMNS]
PIVOT_INPUT_COLUMNS = [*STATION_HOUR_KEY, "pollutant_id", "pollutant_avg"]


def pivot_max_by_pollutant(
    readings: DataFrame, value: Column, *extra_aggs: Column
) -> DataFrame:
    """Pivot readings to one row per timestamp and raw location, with the maximum ``value`` of each pollutant.

    A reading of an unknown pollutant contributes no value but still produces a row. ``extra_aggs`` are
    additional aggregate expressions. Pivoting before the shuffle cuts the shuffled rows to about a seventh.
    """
    prepared = readings.withColumns(
        {"_feed_id": lower("pollutant_id"), "_value": value}
    )
    max_aggs = [
        expr(f"max(if(_feed_id = '{p.feed_id}', _value, NULL)) AS {p.measure}")
        for p in POLLUTANTS
    ]
    return prepared.groupBy(*STATION_HOUR_KEY).agg(*max_aggs, *extra_aggs)


def aggregate_max_ranks(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to station-hours, leaving measures encoded by `encode_text_rank` so later readings can be merged in."""
    return pivot_max_by_pollutant(
        readings, values.encode_text_rank("pollutant_avg"), *extra_aggs
    )


def merge_ranks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two results of `aggregate_max_ranks`. The merge is order-independent and idempotent."""
    return (
        left.unionByName(right)
        .groupBy(*STATION_HOUR_KEY)
        .agg(*(F.max(m).alias(m) for m in MEASURE_COLUMNS))
    )


def decode_ranks(ranks: DataFrame) -> DataFrame:
    """Decode the result of `aggregate_max_ranks` into station-hours.

    State names are normalized after aggregation, so 'A_B' and 'A B' remain separate rows.
    """
    return ranks.withColumns(
        {
            "state": values.normalize_state_name(),
            **{m: values.decode_text_rank(m) for m in MEASURE_COLUMNS},
        }
    )


def station_hours(readings: DataFrame) -> DataFrame:
    """Return one row per snapshot time and location, with seven rounded, zero-filled measures."""
    return decode_ranks(aggregate_max_ranks(readings))


def find_unparseable_readings(readings: DataFrame) -> DataFrame:
    """Return the readings whose average is present but is neither numeric nor 'NA'."""
    return readings.filter(~values.is_valid_reading("pollutant_avg"))


def with_aqi_score(df: DataFrame) -> DataFrame:
    """Add ``prominent_pollutant`` and ``aqi`` to a DataFrame that has the seven measure columns."""
    return df.withColumns(
        {
            "prominent_pollutant": aqi.prominent_pollutant(MEASURE_COLUMNS),
            "aqi": aqi.aqi(MEASURE_COLUMNS),
        }
    )


def build_wide_table(hours: DataFrame) -> DataFrame:
    """Build a denormalized table of station-hours with calendar and AQI score columns."""
    calendar_columns = calendar_parts("index_record_ts")
    return with_aqi_score(hours).select(
        "index_record_ts",
        *calendar_columns,
        *LOCATION_COLUMNS,
        *PUBLISHED_MEASURE_COLUMNS,
        *SCORE_COLUMNS,
    )


def aggregate_valid_station_aqi(scored_hours: DataFrame) -> DataFrame:
    """Return the maximum ``aqi`` per station and ``measurement_time``.

    Rows with a null station key column or too little data for an AQI are excluded.
    """
    valid_hours = scored_hours.dropna(subset=STATION).filter("aqi > 0")
    return valid_hours.groupBy(
        *STATION, col("index_record_ts").alias("measurement_time")
    ).agg(F.max("aqi").alias("aqi"))
