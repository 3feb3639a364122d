"""Alerts for stations whose AQI crosses the severe threshold, corrected when late readings invalidate them.

An alert depends on the station's previous valid AQI, however old it is. To avoid scanning the full
history, the closing AQI of each station-day is stored. A batch then recomputes only the affected
station-days and the next day with a valid AQI after each, whose opening AQI is their closing AQI.
Each station's last two closing values are also stored in a separate table, so older partitions are
read only for readings that arrive too late for those two to cover.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lit,
    row_number,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.columns import STATION
from hazeline.functions.aqi import SEVERE_AQI
from hazeline.operators.joins import materialize_keys, semi_join, replace_matching
from hazeline.operators.station_hours import (
    PIVOT_INPUT_COLUMNS,
    decode_ranks,
    aggregate_max_ranks,
    with_aqi_score,
)
from hazeline.runtime import checkpoint, in_small_tasks
from hazeline.sources.inputs import STATION_READINGS
from hazeline.sources.tables import STATION_COLUMNS, STATION_HOUR
from hazeline.sources.warehouse import DAY_COLUMN, Table, Warehouse, get_partition_dates
from hazeline.streaming.runner import run_stream
from hazeline.streaming.stations import merge_into_ranks

ALERT_RANKS = Table(
    "state", "alert_ranks", STATION_HOUR.schema, dated_by="index_record_ts"
)
CLOSING_AQI = Table(
    "state",
    "closing_aqi",
    f"{STATION_COLUMNS}, day date, closing_aqi bigint",
    dated_by="day",
)
RECENT_CLOSING_AQI = Table("state", "recent_closings", CLOSING_AQI.schema)
ALERTS = Table(
    "live",
    "alerts",
    f"{STATION_COLUMNS}, measurement_time timestamp_ntz, alert string, aqi bigint, previous_aqi bigint",
    dated_by="measurement_time",
)

_STATION_DAY_KEY = [*STATION, "day"]


def maintain_alerts(
    readings_df: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `ALERTS` in sync with the threshold crossings in all readings received so far."""

    def read_scored_hours(
        station_days_df: DataFrame, partition_dates: list
    ) -> DataFrame:
        scored_df = with_aqi_score(
            decode_ranks(warehouse.read(ALERT_RANKS, partition_dates))
        ).filter("aqi > 0")
        return in_small_tasks(
            _with_day(scored_df).join(station_days_df, _STATION_DAY_KEY)
        )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = checkpoint(in_small_tasks(aggregate_max_ranks(batch_df)))
        _, partition_dates = merge_into_ranks(incoming_df, ALERT_RANKS, warehouse)
        affected_keys_df = materialize_keys(
            _with_day(decode_ranks(incoming_df)).select(*_STATION_DAY_KEY)
        )

        closing_aqi = expr("max(struct(index_record_ts, aqi)).aqi AS closing_aqi")
        new_closing_df = checkpoint(
            read_scored_hours(affected_keys_df, partition_dates)
            .groupBy(*_STATION_DAY_KEY)
            .agg(closing_aqi)
        )
        warehouse.upsert(
            CLOSING_AQI, new_closing_df, [affected_keys_df], partition_dates
        )

        closing_df = checkpoint(
            in_small_tasks(
                _get_relevant_closing_aqi(affected_keys_df, new_closing_df, warehouse)
            )
        )
        stale_df = materialize_keys(
            _get_days_to_recompute(affected_keys_df, closing_df)
        )
        stale_dates = get_partition_dates(stale_df, "day")
        crossings_df = _detect_threshold_crossings(
            read_scored_hours(stale_df, stale_dates)
        )
        warehouse.upsert(
            ALERTS,
            crossings_df,
            [stale_df.select(*STATION, col("day").alias(DAY_COLUMN))],
            stale_dates,
        )

        recency_rank = row_number().over(
            Window.partitionBy(*STATION).orderBy(desc("day"))
        )
        last_two_df = closing_df.withColumn("age", recency_rank).filter("age <= 2")
        warehouse.rewrite(
            RECENT_CLOSING_AQI,
            lambda df: replace_matching(
                df, affected_keys_df.select(*STATION), last_two_df
            ),
        )

    valid_df = readings_df.dropna(subset=STATION).select(*PIVOT_INPUT_COLUMNS)
    return run_stream(
        valid_df, process_batch, warehouse.stream_progress(ALERTS.name), every
    )


def _with_day(hours: DataFrame) -> DataFrame:
    return hours.withColumn("day", to_date("index_record_ts"))


def _get_relevant_closing_aqi(
    affected_keys_df: DataFrame, new_closing_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the closing AQI rows needed for the affected stations.

    These include at least each station's last two rows, and every row from the one preceding its
    first affected day onward.
    """
    warehouse.recover(RECENT_CLOSING_AQI)
    if not warehouse.exists(RECENT_CLOSING_AQI):
        return semi_join(warehouse.read(CLOSING_AQI), affected_keys_df.select(*STATION))
    recent_df = semi_join(
        warehouse.read(RECENT_CLOSING_AQI), affected_keys_df.select(*STATION)
    )
    updated_df = replace_matching(recent_df, affected_keys_df, new_closing_df)
    needs_history_df = materialize_keys(
        recent_df.groupBy(*STATION)
        .agg(count("*").alias("known"), F.min("day").alias("known_from"))
        .join(
            affected_keys_df.groupBy(*STATION).agg(F.min("day").alias("touched_from")),
            STATION,
        )
        .join(
            updated_df.groupBy(*STATION).agg(count("*").alias("remaining")),
            STATION,
            "left",
        )
        .filter(
            "known = 2 AND (touched_from <= known_from OR zeroifnull(remaining) < 2)"
        )
        .select(*STATION)
    )
    if needs_history_df.isEmpty():
        return updated_df
    return replace_matching(
        updated_df,
        needs_history_df,
        semi_join(warehouse.read(CLOSING_AQI), needs_history_df),
    )


def _get_days_to_recompute(
    affected_keys_df: DataFrame, closing_df: DataFrame
) -> DataFrame:
    """Return the affected station-days and the next day with a valid AQI after each, with their ``opening_aqi``."""
    station_window = Window.partitionBy(*STATION).orderBy("day")
    preceding_days_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        closing_df.unionByName(
            affected_keys_df.withColumn("touched", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_STATION_DAY_KEY)
        .agg(
            F.max("closing_aqi").alias("closing_aqi"),
            bool_or("touched").alias("touched"),
        )
        .withColumn(
            "opening_aqi",
            last("closing_aqi", ignorenulls=True).over(preceding_days_window),
        )
        .withColumn("follows_touched", lag("touched").over(station_window))
        .filter("touched OR follows_touched")
        .select(*_STATION_DAY_KEY, "opening_aqi")
    )


def _detect_threshold_crossings(scored_df: DataFrame) -> DataFrame:
    station_day_window = Window.partitionBy(*_STATION_DAY_KEY).orderBy(
        "measurement_time"
    )
    return (
        scored_df.groupBy(
            *_STATION_DAY_KEY,
            "opening_aqi",
            col("index_record_ts").alias("measurement_time"),
        )
        .agg(F.max("aqi").alias("aqi"))
        .withColumn(
            "previous_aqi", coalesce(lag("aqi").over(station_day_window), "opening_aqi")
        )
        .filter(f"(aqi > {SEVERE_AQI}) != (coalesce(previous_aqi, 0) > {SEVERE_AQI})")
        .withColumn("alert", expr(f"if(aqi > {SEVERE_AQI}, 'raised', 'cleared')"))
    )


def stream_aqi_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``station_readings`` into alerts, raised when a station's AQI exceeds 200 and cleared when it drops back."""
    warehouse = Warehouse(spark, root)
    maintain_alerts(STATION_READINGS.stream(spark, data_dir), warehouse)
    return warehouse.read(ALERTS)
