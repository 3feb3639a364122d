"""Compare measured pollutant means with national regulatory limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    year,
)

from hazeline.columns import CITY, POLLUTANT_LABELS, STATION
from hazeline.functions.values import MICROS_PER_UNIT
from hazeline.operators.joins import skew_aware_join
from hazeline.operators.series import unpivot_measurements, station_hour_window

# Averaging window in hours -> minimum number of measured hours required for a valid mean.
MIN_HOURS_BY_WINDOW = {24: 18, 8: 6}


def count_exceedances(station_hours: DataFrame, limits: DataFrame) -> DataFrame:
    """Count, per limit, city and year, the days with a mean subject to the limit and the days that exceed it."""
    join_keys = ["country", "pollutant", "averaging_hours"]
    valid_limits = limits.dropna(subset=[*join_keys, "limit_value"])
    in_validity_period = (
        "coalesce(day >= valid_from, true) AND coalesce(day <= valid_to, true)"
    )
    return (
        skew_aware_join(
            compute_daily_peak_means(station_hours),
            valid_limits,
            join_keys,
            spread_by=["city", "day"],
        )
        .filter(in_validity_period)
        .groupBy(
            "limit_id",
            *CITY,
            year("day").alias("year"),
            "pollutant",
            "averaging_hours",
            "limit_value",
        )
        .agg(
            F.count("*").alias("assessed_days"),
            expr(
                f"count_if(rounded_up > limit_value * {MICROS_PER_UNIT}) AS exceedance_days"
            ),
            F.max("mean").alias("max_mean"),
        )
    )


def compute_daily_peak_means(station_hours: DataFrame) -> DataFrame:
    """Compute the maximum daily mean and trailing 8-hour mean across stations, per city, day and pollutant.

    Trailing windows end at a measured hour. ``rounded_up`` is the mean rounded up to integer millionths,
    which exceeds a limit if and only if the exact mean does.
    """

    def mean_if_valid(total: Column, count: Column, window_hours: int) -> Column:
        rounded_up = call_function("div", total + count - 1, count)
        mean = struct(
            rounded_up.alias("rounded_up"),
            (total / (count * MICROS_PER_UNIT)).alias("mean"),
        )
        return when(count >= MIN_HOURS_BY_WINDOW[window_hours], mean)

    def trailing_8h_mean(label: str) -> Column:
        window = station_hour_window().rangeBetween(-7, 0)
        return when(
            isnotnull(label),
            mean_if_valid(F.sum(label).over(window), F.count(label).over(window), 8),
        )

    def daily_means_agg(label: str) -> Column:
        max_8h_mean = struct(
            *(
                F.max(f"{label}_8.{field}").alias(field)
                for field in ("rounded_up", "mean")
            )
        )
        return create_map(
            lit(24),
            mean_if_valid(F.sum(label), F.count(label), 24),
            lit(8),
            max_8h_mean,
        ).alias(label)

    in_micros = station_hours.withColumns(
        {
            label: expr(f"bigint({label} * {MICROS_PER_UNIT})")
            for label in POLLUTANT_LABELS
        }
    )
    with_trailing_means = in_micros.withColumns(
        {f"{label}_8": trailing_8h_mean(label) for label in POLLUTANT_LABELS}
    )
    station_days = with_trailing_means.groupBy(
        *STATION, to_date("hour_ts").alias("day")
    ).agg(*map(daily_means_agg, POLLUTANT_LABELS))
    return (
        unpivot_measurements(station_days)
        .select(
            *CITY, "day", "pollutant", explode("value").alias("averaging_hours", "peak")
        )
        .filter("peak.mean IS NOT NULL")
        .groupBy(*CITY, "day", "pollutant", "averaging_hours")
        .agg(
            F.max("peak.rounded_up").alias("rounded_up"),
            F.max("peak.mean").alias("mean"),
        )
    )
