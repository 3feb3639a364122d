"""Compact the small files that hourly loads create in the long-format readings table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    expr,
    input_file_name,
    lit,
    pmod,
    regexp_extract,
    to_date,
    xxhash64,
)

from hazeline.functions.times import to_epoch_hour
from hazeline.operators import snapshots
from hazeline.operators.joins import materialize_keys
from hazeline.runtime import checkpoint
from hazeline.sources.inputs import STATION_READINGS
from hazeline.sources.tables import CLEAN_READINGS
from hazeline.sources.warehouse import BUCKET_COLUMN, DAY_COLUMN, Warehouse

ROWS_PER_FILE = 20_000_000
SMALL_FILE_BYTES = 16 * 2**20

_FEED_DAY_KEY = ["feed", DAY_COLUMN]


def compact(
    warehouse: Warehouse,
    rows_per_file: int = ROWS_PER_FILE,
    contents: DataFrame | None = None,
) -> list[str]:
    """Rewrite the partition directories that have more files than their row counts require, and return them.

    The latest day is skipped because it is still being loaded. Only partitions with multiple small files
    are read. Compaction does not modify rows, is idempotent, and can be rerun after an interruption.
    To skip the scan that selects the partitions, pass the table's current per-bucket
    `count_readings_per_file` result as ``contents``.
    """
    warehouse.require(CLEAN_READINGS)
    warehouse.recover(CLEAN_READINGS)
    candidate_partitions = _find_partitions_with_small_files(
        warehouse, sorted(warehouse.partitions(CLEAN_READINGS))[:-1]
    )
    if not candidate_partitions:
        return []
    if contents is None:
        contents = count_readings_per_file(
            warehouse.read_placed(CLEAN_READINGS, candidate_partitions), BUCKET_COLUMN
        )
    feed_stats = checkpoint(
        contents.filter(CLEAN_READINGS.folder.isin(candidate_partitions))
        .groupBy(CLEAN_READINGS.folder.alias("folder"), *_FEED_DAY_KEY)
        .agg(count_distinct("file").alias("files"), F.sum("count").alias("readings"))
        .withColumn("fills", col("readings") / rows_per_file)
    )
    partition_stats = feed_stats.groupBy("folder").agg(
        F.sum("readings"), expr("bool_or(files > ceil(fills)) AS crowded")
    )
    row_counts = dict(partition_stats.filter("crowded").drop("crowded").collect())
    partitions_to_compact = sorted(row_counts)

    def repartition_for_compaction(readings: DataFrame) -> DataFrame:
        # Split a partition that exceeds one file by feed. Split a feed by row hash only if it exceeds one file itself.
        split_counts = materialize_keys(
            feed_stats.withColumn(
                "shares", ceil(F.sum("fills").over(Window.partitionBy("folder")))
            )
            .groupBy(*_FEED_DAY_KEY)
            .agg(F.max("shares").alias("shares"), ceil(F.sum("fills")).alias("pieces"))
        )
        feed_split = pmod(xxhash64("feed"), "shares")
        row_split = pmod(xxhash64(*readings.columns), "pieces")
        readings_with_day = readings.withColumn(DAY_COLUMN, to_date("index_record_ts"))
        return readings_with_day.join(split_counts, _FEED_DAY_KEY).repartition(
            *CLEAN_READINGS.partitioning.values(), feed_split, row_split
        )

    if partitions_to_compact:
        warehouse.rearrange(
            CLEAN_READINGS,
            partitions_to_compact,
            repartition_for_compaction,
            row_count=sum(row_counts.values()),
        )
    return partitions_to_compact


def count_readings_per_file(
    stored_readings: DataFrame, *group_columns: str
) -> DataFrame:
    """Return the ``count`` of stored readings per data ``file``, snapshot, load time and any extra ``group_columns``."""
    return (
        _with_file_and_day(stored_readings)
        .groupBy(
            *_FEED_DAY_KEY, *group_columns, "index_record_ts", "file_load_ts", "file"
        )
        .count()
    )


def compute_file_stats(
    warehouse: Warehouse, contents: DataFrame | None = None
) -> DataFrame:
    """Count the rows, snapshots, hourly loads and data files of the stored readings per feed and day.

    The table is scanned unless its current `count_readings_per_file` result is passed as ``contents``.
    """
    if contents is None:
        contents = count_readings_per_file(warehouse.require(CLEAN_READINGS))
    return contents.groupBy(*_FEED_DAY_KEY).agg(
        F.sum("count").alias("readings"),
        count_distinct("index_record_ts").alias("snapshots"),
        count_distinct(to_epoch_hour("file_load_ts")).alias("loads"),
        count_distinct("file").alias("files"),
    )


def _with_file_and_day(stored_readings: DataFrame) -> DataFrame:
    return stored_readings.withColumns(
        {"file": input_file_name(), DAY_COLUMN: to_date("index_record_ts")}
    )


def _find_partitions_with_small_files(
    warehouse: Warehouse, days: list[str]
) -> list[str]:
    if not days:
        return []
    paths = [f"{warehouse.path(CLEAN_READINGS)}/{DAY_COLUMN}={day}" for day in days]
    file_listing = warehouse.spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True
    )
    partition_dir = regexp_extract(
        "path", f"({DAY_COLUMN}=[^/]+/{BUCKET_COLUMN}=[^/]+)/[^/]+$", 1
    ).alias("folder")
    small_file_counts = (
        file_listing.filter(col("length") < SMALL_FILE_BYTES)
        .groupBy(partition_dir)
        .count()
    )
    return [row.folder for row in small_file_counts.filter("count > 1").collect()]


def compact_readings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the readings of all days except the latest, and report file counts per feed and day before and after.

    A warehouse with no readings is first seeded from ``station_readings``, using the file layout of hourly loads.
    """
    warehouse = Warehouse(spark, root)
    warehouse.recover(CLEAN_READINGS)
    if not warehouse.partitions(CLEAN_READINGS):
        readings = snapshots.with_fileless_load_audit(
            STATION_READINGS.read(spark, data_dir)
        )
        warehouse.replace(CLEAN_READINGS, readings.limit(0))
        warehouse.append_in_lots(
            CLEAN_READINGS, readings, to_epoch_hour("file_load_ts")
        )
    contents = checkpoint(
        count_readings_per_file(
            warehouse.read_placed(CLEAN_READINGS, [""]), BUCKET_COLUMN
        )
    )
    file_counts_before = compute_file_stats(warehouse, contents).selectExpr(
        *_FEED_DAY_KEY, "files AS files_before"
    )
    compact(warehouse, contents=contents)
    is_before_latest_day = col(DAY_COLUMN) < lit(
        max(warehouse.partitions(CLEAN_READINGS), default=None)
    ).cast("date")
    return (
        compute_file_stats(warehouse)
        .join(file_counts_before, _FEED_DAY_KEY)
        .withColumn("compacted", is_before_latest_day)
        .selectExpr(
            *_FEED_DAY_KEY,
            "readings",
            "snapshots",
            "loads",
            "compacted",
            "files_before",
            "files AS files_after",
        )
    )
