"""Live station tables, maintained from individual readings that may arrive out of order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from hazeline.columns import POLLUTANT_LABELS, LOCATION_COLUMNS, STATION
from hazeline.functions.keys import location_key
from hazeline.functions.values import normalize_state_name
from hazeline.operators.joins import materialize_keys, semi_join, replace_matching
from hazeline.operators.station_hours import (
    PIVOT_INPUT_COLUMNS,
    decode_ranks,
    merge_ranks,
    aggregate_max_ranks,
    with_aqi_score,
)
from hazeline.runtime import checkpoint, in_small_tasks
from hazeline.sources.inputs import STATION_READINGS
from hazeline.sources.tables import DIM_LOCATION, STATION_COLUMNS, STATION_HOUR
from hazeline.sources.warehouse import Table, Warehouse, get_partition_dates
from hazeline.streaming.runner import run_stream

STALE_AFTER_HOURS = 3

STATION_RANKS = Table(
    "state", "station_ranks", STATION_HOUR.schema, dated_by="index_record_ts"
)
LATEST_RANKS = Table("state", "latest_ranks", STATION_HOUR.schema)
STATION_AQI = Table(
    "live",
    "station_aqi",
    f"{STATION_HOUR.schema}, prominent_pollutant string, aqi bigint",
    dated_by="index_record_ts",
)
CURRENT_AQI = Table(
    "live",
    "current_aqi",
    f"{STATION_COLUMNS}, measurement_time timestamp_ntz, aqi bigint, prominent_pollutant string, silent boolean",
)
LOCATIONS = Table(
    "live",
    "locations",
    f"{DIM_LOCATION.schema}, first_seen timestamp_ntz, last_seen timestamp_ntz, readings bigint",
)


def merge_into_ranks(
    incoming_df: DataFrame, table: Table, warehouse: Warehouse
) -> tuple[DataFrame, list[date]]:
    """Upsert a batch's `aggregate_max_ranks` output into ``table``, and return the affected timestamps and partition dates.

    Only existing rows with those snapshot timestamps are re-aggregated.
    """
    timestamps_df = materialize_keys(incoming_df.select("index_record_ts"))
    partition_dates = get_partition_dates(timestamps_df, "index_record_ts")
    warehouse.recover(table)
    existing_df = warehouse.read(table, partition_dates)
    merged_df = (
        merge_ranks(semi_join(existing_df, timestamps_df), incoming_df)
        if existing_df.inputFiles()
        else incoming_df
    )
    warehouse.upsert(table, merged_df, [timestamps_df], partition_dates)
    return timestamps_df, partition_dates


def maintain_station_aqi(
    readings_df: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `STATION_AQI` up to date. The merge only takes maximums, so duplicate readings have no effect."""

    def process_batch(batch_df: DataFrame) -> None:
        timestamps_df, partition_dates = merge_into_ranks(
            checkpoint(in_small_tasks(aggregate_max_ranks(batch_df))),
            STATION_RANKS,
            warehouse,
        )
        scored_df = with_aqi_score(
            decode_ranks(
                semi_join(warehouse.read(STATION_RANKS, partition_dates), timestamps_df)
            )
        )
        warehouse.upsert(STATION_AQI, scored_df, [timestamps_df], partition_dates)

    return run_stream(
        readings_df.select(*PIVOT_INPUT_COLUMNS),
        process_batch,
        warehouse.stream_progress(STATION_AQI.name),
        every,
    )


def maintain_current_aqi(
    readings_df: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `CURRENT_AQI` up to date. State holds only each station's latest snapshot, so it doesn't grow over time."""

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = checkpoint(in_small_tasks(aggregate_max_ranks(batch_df)))
        warehouse.rewrite(
            LATEST_RANKS, lambda df: _merge_latest_per_station(df, incoming_df)
        )
        warehouse.replace(CURRENT_AQI, _build_current_aqi(warehouse.read(LATEST_RANKS)))

    return run_stream(
        readings_df.select(*PIVOT_INPUT_COLUMNS),
        process_batch,
        warehouse.stream_progress(CURRENT_AQI.name),
        every,
    )


def _merge_latest_per_station(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    latest_keys_df = (
        existing_df.unionByName(incoming_df)
        .groupBy(*STATION)
        .agg(F.max("index_record_ts").alias("index_record_ts"))
    )
    return merge_ranks(
        semi_join(existing_df, latest_keys_df), semi_join(incoming_df, latest_keys_df)
    )


def _build_current_aqi(latest_ranks_df: DataFrame) -> DataFrame:
    pollutant_priority = (
        f"-array_position(array{tuple(POLLUTANT_LABELS)}, prominent_pollutant)"
    )
    global_max_ts = latest_ranks_df.select(F.max("index_record_ts")).scalar()
    return (
        with_aqi_score(decode_ranks(latest_ranks_df.dropna(subset=STATION)))
        .groupBy(*STATION)
        .agg(
            expr(
                f"max(struct(index_record_ts, aqi, {pollutant_priority}, prominent_pollutant)) AS top"
            )
        )
        .selectExpr(
            *STATION,
            "top.index_record_ts AS measurement_time",
            "top.aqi",
            "top.prominent_pollutant",
        )
        .withColumn(
            "silent",
            expr(f"measurement_time + INTERVAL {STALE_AFTER_HOURS} HOURS")
            < global_max_ts,
        )
    )


def maintain_locations(
    readings_df: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `LOCATIONS` up to date.

    Counts are kept in Spark's state store, which is checkpointed with the stream's offsets. The table
    receives totals rather than increments, so a replayed batch is not double-counted.
    """
    location_stats_df = (
        readings_df.withColumn("state", normalize_state_name())
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.min("index_record_ts").alias("first_seen"),
            F.max("index_record_ts").alias("last_seen"),
            count("*").alias("readings"),
        )
        .withColumn("location_pk", location_key())
    )

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = checkpoint(batch_df)
        warehouse.rewrite(
            LOCATIONS,
            lambda df: replace_matching(
                df, updates_df.select(*LOCATION_COLUMNS), updates_df
            ),
        )

    return run_stream(
        location_stats_df,
        process_batch,
        warehouse.stream_progress(LOCATIONS.name),
        every,
    )


def stream_station_aqi(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``station_readings`` into scored station-hours, which are updated in place as more readings arrive."""
    warehouse = Warehouse(spark, root)
    maintain_station_aqi(STATION_READINGS.stream(spark, data_dir), warehouse)
    return warehouse.read(STATION_AQI)


def stream_current_aqi(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``station_readings`` into a table of each station's latest AQI, flagging stations that stopped reporting."""
    warehouse = Warehouse(spark, root)
    maintain_current_aqi(STATION_READINGS.stream(spark, data_dir), warehouse)
    return warehouse.read(CURRENT_AQI)


def stream_location_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``station_readings`` into the location dimension, with first/last seen timestamps and exact counts."""
    warehouse = Warehouse(spark, root)
    maintain_locations(STATION_READINGS.stream(spark, data_dir), warehouse)
    return warehouse.read(LOCATIONS)
