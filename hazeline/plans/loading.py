"""Load files from the landing area into the raw table.

Each load atomically adds one ``load_batch`` partition. The raw table itself therefore tracks
what has been loaded, and a load can safely be rerun at any time.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nvl2

from hazeline.columns import FILE_VERSION_COLUMNS
from hazeline.operators import snapshots
from hazeline.operators.joins import materialize_keys, semi_join, anti_join
from hazeline.runtime import checkpoint, run_concurrently, repartition_small_scan
from hazeline.sources.inputs import LANDED_FILES, LOAD_HISTORY
from hazeline.sources.landing import LandingFolder
from hazeline.sources.tables import RAW_SNAPSHOTS, REJECTED_FILES
from hazeline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The landing area is a folder, or a table with file_name, feed, file_load_ts and payload.
LandingArea = LandingFolder | DataFrame

RAW_HEADER_COLUMNS = [
    "id",
    "feed",
    "file_name",
    "index_record_ts",
    "record_count",
    "json_version",
    "file_load_ts",
    "file_md5",
]
# Warehouse metadata keys: the last load batch reflected in the derived tables, and the last one a refresh attempted.
REFRESHED_THROUGH = "refreshed_through"
ATTEMPTED_THROUGH = "attempted_through"
_MAX_LOGGED_FILE_NAMES = 10


def get_last_batch_id(warehouse: Warehouse) -> int:
    """Return the id of the latest load batch, or 0 if there is none."""
    return max(map(int, warehouse.partitions(RAW_SNAPSHOTS)), default=0)


def reload_all(landing: LandingArea, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw and quarantine tables with a full reload of the landing area."""
    files = (
        landing.scan()
        if isinstance(landing, LandingFolder)
        else repartition_small_scan(landing, "file_name")
    )
    parsed_files = _parse_and_assign_ids(files, last_id=0)
    valid_files = _with_next_batch_id(parsed_files.filter("fault IS NULL"), warehouse)
    warehouse.set_note(REFRESHED_THROUGH, None)
    raw_snapshots, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(RAW_SNAPSHOTS, valid_files, clustered=True),
        lambda: warehouse.replace(
            REJECTED_FILES, parsed_files.filter("fault IS NOT NULL")
        ),
    )
    return raw_snapshots


def load_pending(
    landing: LandingArea,
    warehouse: Warehouse,
    history: DataFrame | None = None,
    whole_feeds: bool = False,
) -> DataFrame:
    """Append the files that are not yet loaded, quarantine the invalid ones, and return each file's outcome.

    ``history`` (``raw_id``, ``file_name``) lists loads made before this warehouse existed. With
    ``whole_feeds``, an invalid file blocks all pending files of its feed until it is fixed or removed.
    Otherwise a quarantined file is retried only after it has changed. If ``landing`` is a folder,
    only the pending files are read.
    """
    is_folder = isinstance(landing, LandingFolder)
    file_listing = (
        landing.listing() if is_folder else landing.select(*FILE_VERSION_COLUMNS)
    )
    pending = file_listing.join(warehouse.read(RAW_SNAPSHOTS), "file_name", "left_anti")
    if history is not None:
        pending = pending.join(
            history.select("file_name").distinct(), "file_name", "left_anti"
        )
    if not whole_feeds:
        pending = _exclude_quarantined(pending, warehouse)
    files = (
        landing.read(pending)
        if is_folder
        else _filter_pending_files(landing, materialize_keys(pending))
    )
    parsed_files = _parse_and_assign_ids(files, _get_max_raw_id(warehouse, history))

    invalid_files = checkpoint(parsed_files.filter("fault IS NOT NULL"))
    if whole_feeds:
        parsed_files = parsed_files.join(
            materialize_keys(invalid_files.selectExpr("feed", "true AS held")),
            "feed",
            "left",
        )
    else:
        parsed_files = parsed_files.withColumn("held", lit(False))
    outcome = expr(
        "CASE WHEN fault IS NOT NULL THEN 'bad' WHEN held THEN 'held' ELSE 'loaded' END"
    )
    parsed_files = parsed_files.withColumn("outcome", outcome)
    _append_and_quarantine(
        parsed_files.filter("outcome = 'loaded'"), invalid_files, warehouse
    )

    header_fields = ("index_record_ts", "record_count", "json_version")
    return parsed_files.selectExpr(
        "file_name",
        "feed",
        "outcome",
        "if(outcome = 'loaded', id, NULL) AS id",
        *(f"if(fault IS NULL, {field}, NULL) AS {field}" for field in header_fields),
    )


def load_micro_batch(files: DataFrame, warehouse: Warehouse) -> None:
    """Like `load_pending`, but for a streaming micro-batch: the files are likely all new and are read only once."""
    parsed_files = _parse_and_assign_ids(
        repartition_small_scan(files, "file_name"), _get_max_raw_id(warehouse)
    )
    if get_last_batch_id(warehouse):
        already_loaded = semi_join(
            warehouse.read(RAW_SNAPSHOTS).select("file_name"),
            materialize_keys(parsed_files.select("file_name")),
        )
        parsed_files = anti_join(parsed_files, materialize_keys(already_loaded))
    _append_and_quarantine(
        parsed_files.filter("fault IS NULL"),
        checkpoint(parsed_files.filter("fault IS NOT NULL")),
        warehouse,
    )


def _filter_pending_files(files: DataFrame, pending: DataFrame) -> DataFrame:
    """Filter to the pending files. A literal lower bound on ``file_load_ts`` lets the scan skip older row groups."""
    min_load_ts = pending.agg(F.min("file_load_ts").cast("string")).first()[0]
    recent_files = repartition_small_scan(
        files.filter(col("file_load_ts") >= lit(min_load_ts).cast("timestamp_ntz")),
        "file_name",
    )
    return recent_files.join(pending, "file_name", "left_semi")


def _with_next_batch_id(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    return files.withColumn("load_batch", lit(get_last_batch_id(warehouse) + 1))


def _exclude_quarantined(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    return files.join(warehouse.read(REJECTED_FILES), FILE_VERSION_COLUMNS, "left_anti")


def _get_max_raw_id(warehouse: Warehouse, history: DataFrame | None = None) -> int:
    ids = warehouse.read(RAW_SNAPSHOTS, [get_last_batch_id(warehouse)]).select("id")
    if history is not None:
        ids = ids.union(history.select("raw_id"))
    return ids.selectExpr("greatest(max(id), 0)").first()[0]


def _parse_and_assign_ids(files: DataFrame, last_id: int) -> DataFrame:
    """Parse each file once, and assign it an id greater than ``last_id``."""
    parsed_files = checkpoint(
        snapshots.with_load_audit(snapshots.with_header(files).drop("document"))
    )
    if "modified_at" in files.columns:
        # Quarantine an invalid file with the modification time from the listing, so that a later fix is detected.
        parsed_files = parsed_files.withColumn(
            "file_load_ts", nvl2("fault", "modified_at", "file_load_ts")
        )
    # Spark's row ids store the partition id above the low 33 bits. Interleaving partitions keeps ids small without a shuffle.
    row_in_partition = f"monotonically_increasing_id() % {2**33}"
    offset = f"{row_in_partition} * {parsed_files.rdd.getNumPartitions()} + spark_partition_id()"
    return parsed_files.withColumn("id", expr(f"{last_id}L + 1 + {offset}"))


def _append_and_quarantine(
    valid_files: DataFrame, invalid_files: DataFrame, warehouse: Warehouse
) -> None:
    *_, invalid_sample = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(
            RAW_SNAPSHOTS, _with_next_batch_id(valid_files, warehouse), clustered=True
        ),
        lambda: warehouse.append(
            REJECTED_FILES, _exclude_quarantined(invalid_files, warehouse)
        ),
        lambda: invalid_files.select("file_name", "fault").take(_MAX_LOGGED_FILE_NAMES),
    )
    if invalid_sample:
        error_summary = ", ".join(
            f"{file_name} ({error})" for file_name, error in invalid_sample
        )
        logger.warning(
            "Bad files, all listed in %s, include: %s",
            warehouse.path(REJECTED_FILES),
            error_summary,
        )


def load_raw_snapshots(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run a full load from ``landed_files``, or from ``landing_dir`` if given, and return the raw table's header columns."""
    landing = (
        LandingFolder(spark, landing_dir)
        if landing_dir
        else LANDED_FILES.read(spark, data_dir)
    )
    return reload_all(landing, Warehouse(spark, root)).select(*RAW_HEADER_COLUMNS)


def load_new_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the hourly incremental load: append the files not in ``load_history``, all or nothing per feed."""
    history = LOAD_HISTORY.read(spark, data_dir)
    return load_pending(
        LANDED_FILES.read(spark, data_dir),
        Warehouse(spark, root),
        history,
        whole_feeds=True,
    )
