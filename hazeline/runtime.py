"""Session settings, shared scratch space and small helpers for running Spark actions."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect only performance and cleanup; every job returns the same rows in any session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have most stages in common, so these two settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Readings compress to about five bytes per row, so use smaller input splits than Spark's defaults.
SCAN_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
}
# Upper bounds in bytes for small tasks. In memory, readings take about 60 times their Parquet size.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 64 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
SHUFFLE_PARTITIONS_PER_CORE = 16
# A task that writes to at most this many partition directories can skip the sort before writing.
OPEN_FILES_PER_TASK = 64

_small_task_sessions: dict[frozenset, SparkSession] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. ``settings`` and cluster-configured scan sizes override the defaults."""
    builder = SparkSession.builder.appName("hazeline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, default in SCAN_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_dir(spark)}/hazeline/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use instead of `checkpoint` in loops, where size estimates would compound."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_in_small_tasks(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the rows of ``read_fn(spark)``, with input splits sized by `SMALL_TASK_SETTINGS`."""
    return _transfer_to_session(spark, read_fn(_get_small_task_session(spark)))


def in_small_tasks(df: DataFrame) -> DataFrame:
    """Return ``df`` with its own and all downstream shuffle partitions sized by `SMALL_TASK_SETTINGS`.

    Spark sizes tasks by compressed bytes and per session, so by default a task's hash tables and sorts
    grow to gigabytes. The result belongs to a separate session, leaving the caller's settings unchanged.
    """
    return _transfer_to_session(_get_small_task_session(df.sparkSession), df)


def summarise_in_small_tasks(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``aggregate_fn(df)`` using `in_small_tasks` and return the checkpointed result in the session of ``df``."""
    return _transfer_to_session(
        df.sparkSession, checkpoint(aggregate_fn(in_small_tasks(df)))
    )


def rows_per_small_task(spark: SparkSession, row_bytes: int) -> int:
    """Return how many rows of size ``row_bytes`` fit in one shuffle partition under `in_small_tasks`."""
    partition_size = _get_small_task_session(spark).conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return max(1, _parse_byte_size(partition_size) // row_bytes)


def _get_small_task_session(spark: SparkSession) -> SparkSession:
    """Return a session capped by `SMALL_TASK_SETTINGS`, cached per configuration so executors reuse compiled code."""
    settings = spark.conf.getAll
    settings |= {
        key: str(min(max_bytes, _parse_byte_size(settings.get(key, str(max_bytes)))))
        for key, max_bytes in SMALL_TASK_SETTINGS.items()
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        settings.get(initial_partitions_key)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings[initial_partitions_key] = str(
        max(
            num_partitions,
            SHUFFLE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    )
    settings.setdefault(
        "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
    )
    if (cache_key := frozenset(settings.items())) not in _small_task_sessions:
        session = spark.newSession()
        for key, value in cache_key - session.conf.getAll.items():
            if session.conf.isModifiable(key) or not key.startswith("spark."):
                session.conf.set(key, value)
        _small_task_sessions.setdefault(cache_key, session)
    return _small_task_sessions[cache_key]


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _transfer_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    if df.sparkSession is session:
        return df
    view_name = f"hazeline_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` by ``partition_key`` if it has fewer partitions than cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions in parallel threads, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
