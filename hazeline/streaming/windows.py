"""Sliding 24-hour PM2.5 means per city.

Each station-hour counts once, with its maximum value, and a later reading can increase that value. A
streaming aggregation can't retract the old value, so windows are recomputed from stored hourly rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window
from pyspark.sql.streaming import StreamingQuery

from hazeline.columns import CITY, STATION
from hazeline.operators.joins import materialize_keys, semi_join
from hazeline.operators.series import pivot_hourly_measurements
from hazeline.runtime import checkpoint
from hazeline.sources.inputs import STATION_READINGS
from hazeline.sources.tables import CITY_COLUMNS, STATION_COLUMNS
from hazeline.sources.warehouse import Table, Warehouse, get_partition_dates
from hazeline.streaming.runner import run_stream

HOURLY_PM25 = Table(
    "state",
    "hourly_pm25",
    f"{STATION_COLUMNS}, hour_ts timestamp_ntz, PM25 decimal(18,6)",
    dated_by="hour_ts",
)
CITY_WINDOWS = Table(
    "live",
    "city_pm25_windows",
    f"{CITY_COLUMNS}, window_start timestamp_ntz, station_hours bigint, mean_pm25 double, max_pm25 decimal(18,6)",
    dated_by="window_start",
)


def compute_sliding_means(hours: DataFrame) -> DataFrame:
    """Aggregate PM2.5 per city over 24-hour windows that slide every six hours.

    Rows are pre-aggregated to city-hours so that fewer are replicated into the four overlapping windows.
    """
    city_hours_df = hours.groupBy(*CITY, "hour_ts").agg(
        count("*").alias("stations"),
        F.sum("PM25").alias("total"),
        F.max("PM25").alias("peak"),
    )
    grouped_by_window = _with_window_start(city_hours_df).groupBy(*CITY, "window_start")
    return grouped_by_window.agg(
        F.sum("stations").alias("station_hours"),
        expr("double(sum(total)) / sum(stations) AS mean_pm25"),
        F.max("peak").alias("max_pm25"),
    )


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "window_start", window("hour_ts", "24 hours", "6 hours")["start"]
    )


def maintain_city_windows(
    readings_df: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `CITY_WINDOWS` up to date by recomputing the windows that contain each batch's hours."""

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = checkpoint(
            pivot_hourly_measurements(batch_df, ["PM25"]).drop("hour_number")
        )
        hour_keys_df = materialize_keys(incoming_df.select("hour_ts"))
        partition_dates = get_partition_dates(hour_keys_df, "hour_ts")
        warehouse.recover(HOURLY_PM25)
        combined_df = semi_join(
            warehouse.read(HOURLY_PM25, partition_dates), hour_keys_df
        ).unionByName(incoming_df)
        hourly_max_df = combined_df.groupBy(*STATION, "hour_ts").agg(
            F.max("PM25").alias("PM25")
        )
        warehouse.upsert(HOURLY_PM25, hourly_max_df, [hour_keys_df], partition_dates)

        # A window containing a given hour starts on the same or previous day, and may end on the next day.
        start_dates = {
            day - timedelta(offset) for day in partition_dates for offset in (0, 1)
        }
        window_input_df = warehouse.read(
            HOURLY_PM25, start_dates | {day + timedelta(1) for day in partition_dates}
        )
        window_keys_df = materialize_keys(
            _with_window_start(incoming_df.select("hour_ts").distinct()).select(
                "window_start"
            )
        )
        warehouse.upsert(
            CITY_WINDOWS,
            semi_join(compute_sliding_means(window_input_df), window_keys_df),
            [window_keys_df],
            start_dates,
        )

    projected_df = readings_df.select(
        "index_record_ts", *STATION, "pollutant_id", "pollutant_avg"
    )
    return run_stream(
        projected_df, process_batch, warehouse.stream_progress(CITY_WINDOWS.name), every
    )


def stream_sliding_city_pm25(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``station_readings`` into each city's 24-hour PM2.5 mean, for windows that slide every six hours."""
    warehouse = Warehouse(spark, root)
    maintain_city_windows(STATION_READINGS.stream(spark, data_dir), warehouse)
    return warehouse.read(CITY_WINDOWS)
