"""The star schema and the city rollups built on it.

The location key is derived from the coordinates only. Stations that share coordinates therefore
each join to all fact rows at that point, on every date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date

from hazeline.columns import (
    CITY,
    MEASURE_COLUMNS,
    COORDINATE_COLUMNS,
    PUBLISHED_MEASURE_COLUMNS,
    SCORE_COLUMNS,
    STATION,
)
from hazeline.functions import aqi, keys
from hazeline.functions.times import calendar_parts
from hazeline.functions.values import divide_and_round, normalize_state_name
from hazeline.operators.joins import skew_aware_join
from hazeline.operators.station_hours import with_aqi_score


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build the date dimension from readings or station-hours, with one row per snapshot time. Hours run from 1 to 24."""
    snapshot_times = df.select(
        col("index_record_ts").alias("measurement_time")
    ).distinct()
    calendar_columns = calendar_parts("measurement_time", first_hour=1)
    return snapshot_times.select(
        keys.date_key("measurement_time").alias("date_pk"),
        "measurement_time",
        *calendar_columns,
    )


def build_location_dimension(df: DataFrame, *group_columns: str) -> DataFrame:
    """Build the location dimension from readings or station-hours, with one row per location and ``group_columns`` value."""
    locations = (
        df.withColumn("state", normalize_state_name())
        .select(*COORDINATE_COLUMNS, *STATION, *group_columns)
        .distinct()
    )
    return locations.select(keys.location_key().alias("location_pk"), "*")


def location_days(df: DataFrame) -> DataFrame:
    """Build the location dimension separately for each ``measurement_date``."""
    return build_location_dimension(
        df.withColumn("measurement_date", to_date("index_record_ts")),
        "measurement_date",
    )


def build_fact_table(hours: DataFrame) -> DataFrame:
    """Build the station-hour fact table of keys, measures and AQI scores. The timestamp is kept so filters on it can prune."""
    foreign_keys = {
        "date_fk": keys.date_key("index_record_ts"),
        "location_fk": keys.location_key(),
    }
    keyed_hours = with_aqi_score(hours).withColumns(foreign_keys)
    aqi_pk = keys.fact_key("date_fk", "location_fk").alias("aqi_pk")
    return keyed_hours.select(
        aqi_pk,
        "date_fk",
        "location_fk",
        "index_record_ts",
        *PUBLISHED_MEASURE_COLUMNS,
        *SCORE_COLUMNS,
    )


def star_join(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """Join the fact table to both dimensions for ad hoc queries. Filter the dimensions first to slice the result."""
    fact_with_dates = fact.join(
        dates.withColumnRenamed("date_pk", "date_fk"), "date_fk"
    )
    locations_by_fk = locations.withColumnRenamed("location_pk", "location_fk")
    return skew_aware_join(
        fact_with_dates,
        locations_by_fk,
        ["location_fk"],
        spread_by=["date_fk", *MEASURE_COLUMNS],
    )


def city_hours(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute city means per snapshot time, rounded to six decimals, and recompute the AQI from them.

    A mean over the star join equals a mean over points weighted by the city's number of station names
    at each. Both sides are pre-aggregated, so a point shared by n stations produces n rows, not n^2.
    The scoring rules are evaluated on means rounded to integers, while the AQI keeps its fractional part.
    """
    point_sums = fact.groupBy(
        col("index_record_ts").alias("measurement_time"), "location_fk"
    ).agg(
        count("*").alias("facts"), *(expr(f"sum({m}) AS {m}") for m in MEASURE_COLUMNS)
    )
    weights = locations.groupBy(col("location_pk").alias("location_fk"), *CITY).agg(
        count("*").alias("names")
    )
    means = (
        skew_aware_join(
            point_sums, weights, ["location_fk"], spread_by=["measurement_time"]
        )
        .groupBy("measurement_time", *CITY)
        .agg(
            *(
                divide_and_round(f"sum({m} * names)", "sum(facts * names)", 6).alias(m)
                for m in PUBLISHED_MEASURE_COLUMNS
            )
        )
    )
    rounded_measures = {
        f"whole_{m}": F.round(m).cast("bigint") for m in MEASURE_COLUMNS
    }
    return means.withColumns(rounded_measures).select(
        *means.columns,
        aqi.prominent_pollutant(list(rounded_measures)).alias("prominent_pollutant"),
        aqi.aqi(MEASURE_COLUMNS, scored_on=list(rounded_measures)).alias("aqi"),
    )


def city_days(hourly_means: DataFrame) -> DataFrame:
    """Compute daily city means rounded to integers, weighting snapshot times equally, and recompute the AQI."""
    daily_groups = hourly_means.groupBy(
        to_date("measurement_time").alias("measurement_date"), *CITY
    )
    return with_aqi_score(
        daily_groups.agg(
            *(
                divide_and_round(f"sum({m})", "count(*)").alias(m)
                for m in PUBLISHED_MEASURE_COLUMNS
            )
        )
    )
