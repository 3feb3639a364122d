"""Streaming ingestion that keeps the warehouse up to date as files land."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import seconds_between, to_utc_timestamp_ntz
from hazeline.operators.joins import union_all
from hazeline.plans.loading import (
    RAW_HEADER_COLUMNS,
    REFRESHED_THROUGH,
    LandingArea,
    get_last_batch_id,
    load_micro_batch,
    load_pending,
)
from hazeline.plans.modelling import get_table_row_count
from hazeline.plans.refreshing import refresh
from hazeline.sources import tables
from hazeline.sources.inputs import LANDED_FILES
from hazeline.sources.landing import LandingFolder
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming.runner import run_stream

logger = logging.getLogger(__name__)

TARGET_LAG = timedelta(minutes=30)
# Metadata key for a table set's last published load batch and its lag. The value is None while the set is being written.
_PUBLICATION_METADATA_KEY = "publication"


def maintain_raw_table(
    landing: LandingArea, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Load each file from a landing folder or file stream exactly once."""
    return _start_ingest_stream(lambda _: None, landing, warehouse, "raw_ingest", every)


def maintain_warehouse(
    landing: LandingArea, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Load files as they land, and refresh the derived tables in place after each batch."""
    return _start_ingest_stream(refresh, landing, warehouse, "warehouse_refresh", every)


def maintain_published(
    landing: LandingArea, warehouse: Warehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Load files as they land, and `publish` after each batch."""
    return _start_ingest_stream(publish, landing, warehouse, "publishing", every)


def _start_ingest_stream(
    post_load_hook: Callable[[Warehouse], None],
    landing: LandingArea,
    warehouse: Warehouse,
    name: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a stream that loads landed files and calls ``post_load_hook`` after each batch.

    For a landing folder, the stream only triggers a load of all pending files. This also picks up
    empty and repaired files, which the stream itself misses.
    """
    is_folder = isinstance(landing, LandingFolder)

    def process_batch(batch_df: DataFrame) -> None:
        if is_folder:
            load_pending(landing, warehouse)
        else:
            load_micro_batch(batch_df, warehouse)
        post_load_hook(warehouse)

    return run_stream(
        landing.stream() if is_folder else landing,
        process_batch,
        warehouse.stream_progress(name),
        every,
    )


def publish(warehouse: Warehouse) -> None:
    """Publish a new, consistent set of derived tables if anything was loaded since the last publication.

    Parquet has no multi-table transactions, so this uses blue-green table sets. The standby set is
    refreshed while readers use the active one. `get_serving_warehouse` switches to it only once its
    publication metadata is written, after the whole refresh completes.
    """
    standby, active = _list_table_sets(warehouse)
    published_batch_id = _get_last_published_batch(active)
    latest_batch_id = get_last_batch_id(warehouse)
    if published_batch_id == latest_batch_id:
        return
    standby.set_note(_PUBLICATION_METADATA_KEY, None)
    refresh(standby, source=warehouse)

    unpublished_df = warehouse.read(
        tables.RAW_SNAPSHOTS, range(published_batch_id + 1, latest_batch_id + 1)
    )
    unpublished_df = unpublished_df.withColumn(
        "now", to_utc_timestamp_ntz("current_timestamp()")
    )
    lag_seconds = (
        unpublished_df.select(F.max(seconds_between("loaded_at", "now"))).first()[0]
        or 0
    )
    standby.set_note(
        _PUBLICATION_METADATA_KEY,
        {"through": latest_batch_id, "lag_seconds": lag_seconds},
    )
    if lag_seconds > TARGET_LAG.total_seconds():
        logger.warning(
            "Files took %d seconds from the raw table to readers; the target is %s.",
            lag_seconds,
            TARGET_LAG,
        )


def get_serving_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the table set to serve requests from. It is not modified until the publication after next begins.

    Returns ``warehouse`` itself if its tables are at least as recent, such as when it is refreshed in place.
    """
    active = _list_table_sets(warehouse)[-1]
    return (
        active
        if _get_last_published_batch(active) > (warehouse.note(REFRESHED_THROUGH) or 0)
        else warehouse
    )


def _get_last_published_batch(table_set: Warehouse) -> int:
    return _read_publication_metadata(table_set)["through"]


def _read_publication_metadata(table_set: Warehouse) -> dict[str, int]:
    return table_set.note(_PUBLICATION_METADATA_KEY) or {"through": 0, "lag_seconds": 0}


def _list_table_sets(warehouse: Warehouse) -> list[Warehouse]:
    table_sets = [
        Warehouse(warehouse.spark, f"{warehouse.root}/publish/{name}")
        for name in ("blue", "green")
    ]
    return sorted(table_sets, key=_get_last_published_batch)


def get_publication_status(warehouse: Warehouse) -> DataFrame:
    """Return each published table's row count, how many load batches it is behind, and whether it met the target lag."""
    serving_warehouse = get_serving_warehouse(warehouse)
    batches_behind = get_last_batch_id(warehouse) - (
        serving_warehouse.note(REFRESHED_THROUGH) or 0
    )
    within_target = (
        _read_publication_metadata(serving_warehouse)["lag_seconds"]
        <= TARGET_LAG.total_seconds()
    )
    row_counts_df = union_all(
        get_table_row_count(serving_warehouse, table) for table in tables.DERIVED_TABLES
    )
    return row_counts_df.withColumns(
        {
            "batches_behind": lit(batches_behind).cast("bigint"),
            "within_target": lit(within_target),
        }
    )


def stream_raw_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``landed_files`` into the raw table, and return its header columns."""
    warehouse = Warehouse(spark, root)
    maintain_raw_table(LANDED_FILES.stream(spark, data_dir), warehouse)
    return warehouse.read(tables.RAW_SNAPSHOTS).select(*RAW_HEADER_COLUMNS)


def stream_warehouse_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream ``landed_files`` through all eight derived tables, and return the city-day table."""
    warehouse = Warehouse(spark, root)
    maintain_warehouse(LANDED_FILES.stream(spark, data_dir), warehouse)
    return warehouse.read(tables.CITY_DAY)


def run_refresh_pipeline(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Load and publish landed files, and return the publication status. If ``every`` is set, run until stopped."""
    warehouse = Warehouse(spark, root)
    maintain_published(
        LANDED_FILES.stream(spark, data_dir), warehouse, every
    ).awaitTermination()
    return get_publication_status(warehouse)
