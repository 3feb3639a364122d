"""Sessionize each feed's failed polls into incidents, with at most 90 minutes between consecutive failures.

Spark's session windows need a watermark to emit changes, and shuffle all of a feed's failures to one
task. Instead, failures are pre-aggregated into 90-minute tumbling windows (slots), whose failures always
belong to one incident, and only the slots, at most 16 a day, are sessionized. Each slot stores its
incident's running totals, so a batch resumes just before its first slot and never reads earlier history.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.joins import replace_matching
from hazeline.operators.snapshots import validate_responses
from hazeline.runtime import checkpoint
from hazeline.sources.inputs import FEED_RESPONSES
from hazeline.sources.warehouse import Table, Warehouse, get_partition_dates
from hazeline.streaming.runner import run_stream

MAX_GAP = "90 minutes"

_FAILURE_COLUMNS = "first_failure timestamp_ntz, last_failure timestamp_ntz, failures bigint, http_errors bigint"
_RUNNING_TOTAL_COLUMNS = {
    "first_failure": "began",
    "failures": "failures_so_far",
    "http_errors": "http_errors_so_far",
}
FAILURE_SLOTS = Table(
    "state",
    "failure_slots",
    f"feed string, slot timestamp_ntz, {_FAILURE_COLUMNS},"
    " began timestamp_ntz, failures_so_far bigint, http_errors_so_far bigint",
    dated_by="slot",
)
# Partitioned by end date, so incidents that can still be extended are in the latest partitions.
INCIDENTS = Table(
    "live",
    "feed_incidents",
    f"feed string, {_FAILURE_COLUMNS}",
    dated_by="last_failure",
)


def failure_slots(responses_df: DataFrame) -> DataFrame:
    """Aggregate failed polls by feed and slot. Accepts both streaming and batch DataFrames."""
    failed_df = validate_responses(responses_df).filter("fault IS NOT NULL")
    return failed_df.groupBy(
        "feed", window("requested_at", MAX_GAP)["start"].alias("slot")
    ).agg(
        F.min("requested_at").alias("first_failure"),
        F.max("requested_at").alias("last_failure"),
        count("*").alias("failures"),
        expr("count_if(fault = 'http_error') AS http_errors"),
    )


def assign_slots_to_incidents(slots_df: DataFrame) -> DataFrame:
    """Add per-incident running totals to the output of `failure_slots`, and flag each incident's last slot.

    A feed's first slot keeps any running totals it already has, because they account for earlier slots.
    """
    feed_window = Window.partitionBy("feed").orderBy("slot")
    incident_window = Window.partitionBy("feed", "incident").orderBy("slot")
    exceeds_gap = expr(f"first_failure - INTERVAL {MAX_GAP}") > lag(
        "last_failure"
    ).over(feed_window)
    slot_values = {
        total_col: expr(
            f"nvl2(after_pause, {slot_col}, coalesce({total_col}, {slot_col}))"
        )
        for slot_col, total_col in _RUNNING_TOTAL_COLUMNS.items()
    }
    running_totals = {
        total_col: (F.min if total_col == "began" else F.sum)(value).over(
            incident_window
        )
        for total_col, value in slot_values.items()
    }
    return (
        slots_df.withColumn("after_pause", exceeds_gap)
        .withColumn("incident", count_if("after_pause").over(feed_window))
        .withColumns(
            running_totals
            | {"ends_incident": isnull(lead("slot").over(incident_window))}
        )
    )


def maintain_incidents(
    responses_df: DataFrame, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Keep `INCIDENTS` up to date.

    A late failure can merge two incidents, so the feed's incidents are recomputed from that point onward.
    """

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = checkpoint(batch_df).withColumns(
            dict.fromkeys(_RUNNING_TOTAL_COLUMNS.values(), lit(None))
        )
        # A failure within MAX_GAP before a slot's first failure is at most two slots earlier.
        lower_bounds_df = updates_df.groupBy("feed").agg(
            expr(f"min(slot) - 2 * INTERVAL {MAX_GAP} AS since")
        )
        if not (start_dates := get_partition_dates(lower_bounds_df, "since")):
            return

        def read_rows_to_recompute(table: Table) -> tuple[DataFrame, list[date]]:
            warehouse.recover(table)
            later_dates = [
                day
                for day in map(date.fromisoformat, warehouse.partitions(table))
                if day > start_dates[0]
            ]
            partition_dates = [start_dates[0], *later_dates]
            df = (
                warehouse.read(table, partition_dates)
                .join(lower_bounds_df, "feed")
                .filter(f"{table.dated_by} >= since")
            )
            return df.drop("since"), partition_dates

        existing_df, partition_dates = read_rows_to_recompute(FAILURE_SLOTS)
        slots_df = checkpoint(
            assign_slots_to_incidents(
                replace_matching(
                    existing_df, updates_df.select("feed", "slot"), updates_df
                )
            )
        )
        warehouse.upsert(
            FAILURE_SLOTS, slots_df, [slots_df.select("feed", "slot")], partition_dates
        )

        stale_df, partition_dates = read_rows_to_recompute(INCIDENTS)
        incidents_df = slots_df.filter("ends_incident").withColumns(
            {
                slot_col: col(total_col)
                for slot_col, total_col in _RUNNING_TOTAL_COLUMNS.items()
            }
        )
        warehouse.upsert(
            INCIDENTS,
            incidents_df,
            [checkpoint(stale_df.select("feed", "last_failure"))],
            partition_dates,
        )

    return run_stream(
        failure_slots(responses_df),
        process_batch,
        warehouse.stream_progress(INCIDENTS.name),
        every,
    )


def stream_feed_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``feed_responses``, grouping each feed's failed polls into incidents."""
    warehouse = Warehouse(spark, root)
    maintain_incidents(FEED_RESPONSES.stream(spark, data_dir), warehouse)
    return warehouse.read(INCIDENTS)
