"""Estimate each station's PM2.5 bias relative to its city.

The model is ``log(1 + PM2.5) = level(city, hour) + offset(station)``, fitted by alternating means
over the hours in which a city has at least two stations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, expr, lit, log1p

from hazeline.columns import CITY, STATION
from hazeline.operators.joins import (
    materialize_keys,
    semi_join,
    anti_join,
    join_group_aggregates,
)
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

ITERATIONS = 10
ROWS_PER_TASK = 500_000

_RESULT_SCHEMA = "country string, state string, city string, station string, hours bigint, bias_factor double"


def estimate_bias_factors(
    station_hours: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each station's number of comparable hours and its bias factor, ``exp(offset)``.

    A city with at most ``rows_per_task`` rows is fitted in a single task, after one shuffle.
    Larger cities run the same algorithm as distributed aggregations.
    """
    df = checkpoint_to_parquet(
        station_hours.select(*STATION, "hour_number", log1p("PM25").alias("y"))
    )
    large_cities = materialize_keys(
        df.groupBy(*CITY).count().filter(col("count") > rows_per_task).select(*CITY)
    )
    factors = (
        anti_join(df, large_cities)
        .groupBy(*CITY)
        .applyInArrow(_fit_small_city, _RESULT_SCHEMA)
    )
    return (
        factors
        if large_cities.isEmpty()
        else factors.unionByName(
            _fit_large_cities(checkpoint_to_parquet(semi_join(df, large_cities)))
        )
    )


def _fit_large_cities(df: DataFrame) -> DataFrame:
    """Fit the bias factors with distributed aggregations.

    All iterations reuse two shuffles of the input, one by hour and one by station; after that only means
    are shuffled. The input compresses so well that, without the join hints, Spark would rebroadcast it
    in every iteration.
    """
    city_hour_key = [*CITY, "hour_number"]
    with_offset = df.withColumn("offset", lit(0.0))
    for _ in range(ITERATIONS):
        levels = with_offset.groupBy(*city_hour_key).agg(
            expr("avg(y - offset) AS level"), count("*").alias("stations")
        )
        with_level = join_group_aggregates(
            df, levels.filter("stations > 1").hint("shuffle_hash"), city_hour_key
        )
        offsets = with_level.groupBy(*STATION).agg(
            count("*").alias("hours"), expr("avg(y - level) AS offset")
        )
        with_offset = df.join(offsets.hint("shuffle_hash"), STATION)
    return offsets.select(*STATION, "hours", exp("offset").alias("bias_factor"))


def _fit_small_city(city: pa.Table) -> pa.Table:
    _, hour_idx, stations_per_hour = np.unique(
        city["hour_number"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_comparable = stations_per_hour[hour_idx] > 1
    city = city.filter(is_comparable)
    hour_idx = hour_idx[is_comparable]
    codes = city["station"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_row_idx, station_idx, hour_counts = np.unique(
        codes, return_index=True, return_inverse=True, return_counts=True
    )

    y = city["y"].to_numpy()
    offset = np.zeros(len(hour_counts))
    for _ in range(ITERATIONS):
        level = (
            np.bincount(hour_idx, y - offset[station_idx], len(stations_per_hour))
            / stations_per_hour
        )
        offset = (
            np.bincount(station_idx, y - level[hour_idx], len(hour_counts))
            / hour_counts
        )
    stations = city.select(STATION).take(first_row_idx)
    return stations.append_column("hours", pa.array(hour_counts)).append_column(
        "bias_factor", pa.array(np.exp(offset))
    )
