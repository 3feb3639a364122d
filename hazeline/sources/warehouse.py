"""A single-writer warehouse of plain Parquet tables, stored as ``ROOT/LAYER/TABLE``."""

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat_ws,
    count,
    crc32,
    input_file_name,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    xxhash64,
)

from hazeline.operators.joins import (
    join_null_safe,
    materialize_keys,
    semi_join,
    anti_join,
    union_all,
)
from hazeline.runtime import (
    checkpoint,
    in_small_tasks,
    scan_in_small_tasks,
    new_scratch_path,
)
from hazeline.sources import files

DAY_COLUMN = "snapshot_date"
BUCKET_COLUMN = "bucket"
# Every load writes a file per bucket, and the overhead of one file is comparable to processing thousands of rows.
BUCKETS = 4
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_FILE = 10_000

# Staged rows are partitioned into groups ("lots") whose files are moved into the table on commit.
# The _REPLACE_MARKER group overwrites the rewritten partitions before the other groups are moved in.
_LOT = "lot"
_REPLACE_MARKER = "replacing"
# Files in these groups need no name prefix: _ADDED is always staged alone, and _SPARED comes from the table itself.
_ADDED, _SPARED = "added", "spared"
_MOVE_THREADS = 16


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a warehouse table.

    A table is partitioned by the date of the ``dated_by`` column, partitioned by the ``split_by``
    column, or unpartitioned. Date partitions can be bucketed by a hash of ``bucketed_by``, so that
    updating the rows for one value does not rewrite the other buckets. Rows within a file are
    sorted by ``sorted_by`` to enable data skipping.
    """

    layer: str
    name: str
    schema: str
    dated_by: str | None = None
    bucketed_by: str | None = None
    split_by: str | None = None
    sorted_by: str | None = None
    row_group_mib: int = 128

    @property
    def column_types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(", "))

    @property
    def partition_column(self) -> str | None:
        return DAY_COLUMN if self.dated_by else self.split_by

    @property
    def partitioning(self) -> dict[str, Column]:
        """Partition column names mapped to the expressions that compute them, outermost first."""
        if not self.dated_by:
            return {self.split_by: col(self.split_by)} if self.split_by else {}
        buckets = (
            {BUCKET_COLUMN: crc32(self.bucketed_by) % BUCKETS}
            if self.bucketed_by
            else {}
        )
        return {DAY_COLUMN: to_date(self.dated_by)} | buckets

    @property
    def folder(self) -> Column:
        """The partition directory of a row from `Warehouse.read_placed`, relative to the table path."""
        return concat_ws(
            "/", *(concat_ws("=", lit(name), name) for name in self.partitioning)
        )

    def place_of(self, uri: str) -> tuple[str, str]:
        """Parse a data file URI into its partition directory (see `folder`) and file name."""
        return posixpath.split(
            unquote("/".join(uri.split("/")[-1 - len(self.partitioning) :]))
        )


def get_partition_dates(df: DataFrame, time_col: str) -> list[date]:
    """Return the sorted distinct dates of ``time_col``. With one row per day, the result is safe to collect."""
    return sorted(row[0] for row in df.select(to_date(time_col)).distinct().collect())


def is_clustered(df: DataFrame, table: Table) -> bool:
    """Return whether ``df`` can be written without a shuffle and still avoid small files. Scans its partition keys."""
    keys_df = in_small_tasks(
        df.select(*(expr.alias(name) for name, expr in table.partitioning.items()))
    )
    counts_df = keys_df.groupBy(spark_partition_id(), *keys_df.columns).count()
    return (counts_df.select(avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


def build_file_index(
    stored_df: DataFrame, columns: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return the distinct ``columns`` values per data file for rows matching ``keys_df``, for `Warehouse.upsert`."""
    return checkpoint(
        semi_join(_with_file_path(stored_df), keys_df)
        .select(*columns, "_file")
        .distinct()
    )


def _with_file_path(stored_df: DataFrame) -> DataFrame:
    return stored_df.withColumn("_file", input_file_name())


def parse_partition_date(folder: str) -> date:
    """Parse the date from a partition directory (see `Table.folder`)."""
    return date.fromisoformat(folder.removeprefix(f"{DAY_COLUMN}=").partition("/")[0])


def _checksum_aggs(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and the sum of row hashes."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    return [count("*").alias("rows"), F.sum(row_hash).alias("hashes")]


def _compute_daily_checksums(df: DataFrame, table: Table) -> set[tuple]:
    """Compute `_checksum_aggs` for each day."""
    return set(df.groupBy(to_date(table.dated_by)).agg(*_checksum_aggs(df)).collect())


def _pending_marker_name(table: Table) -> str:
    return f"pending_{table.name}"


def _cleared_marker_name(table: Table) -> str:
    return f"cleared_{table.name}"


class Warehouse:
    """Reads and writes tables under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def partitions(self, table: Table) -> list[str]:
        """Return the table's top-level partition values as strings."""
        prefix = f"{table.partition_column}="
        names = files.list_child_names(self.spark, self.path(table))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table with its declared schema. A missing table reads as empty.

        If ``partitions`` is given, files in other partitions are neither listed nor read.
        """
        if partitions is None:
            return self.read_folders(table, [""] if self.exists(table) else [])
        return self.read_folders(table, self._present(table, partitions))

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read existing partition directories (see `Table.folder`), or individual files within them."""
        return self._read(self.path(table), table, folders)

    def read_placed(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Like `read_folders`, but include a date-partitioned table's partition columns.

        Values are read as stored, so they are correct even if the bucket count has since changed.
        """
        extended_table = replace(
            table,
            schema=f"{table.schema}, {DAY_COLUMN} date"
            + (f", {BUCKET_COLUMN} int" if table.bucketed_by else ""),
        )
        return self.read_folders(extended_table, folders)

    def require(self, table: Table) -> DataFrame:
        """Like `read`, but raise FileNotFoundError if the table does not exist."""
        if not self.exists(table):
            raise FileNotFoundError(
                f"The warehouse {self.root} lacks the table {table.name}."
            )
        return self.read(table)

    def create_view(self, table: Table) -> None:
        """Register a table as a temp view. Date-partitioned tables expose ``snapshot_date`` for partition pruning."""
        self.spark.read.schema(table.schema).parquet(
            self.path(table)
        ).createOrReplaceTempView(table.name)

    def by_folder(self, table: Table, df: DataFrame, *outer_cols: str) -> DataFrame:
        """Rebalance rows by partition directory, using enough shuffle partitions to make hash collisions rare.

        AQE then coalesces small shuffle partitions and splits skewed ones.
        """
        num_partitions = 4 * self.spark.sparkContext.defaultParallelism
        return df.withColumns(table.partitioning).hint(
            "rebalance", num_partitions, *outer_cols, *table.partitioning
        )

    def replace(
        self, table: Table, df: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Create or overwrite a table, and return a DataFrame that reads it back.

        Set ``clustered`` to skip the shuffle if each task already holds rows for only a few partitions.
        Raises FileExistsError if the directory contains anything but an earlier version of the table.
        """
        allowed_prefixes = ("part-", "_", ".", f"{table.partition_column}=")
        if unexpected := [
            name
            for name in files.list_child_names(self.spark, self.path(table))
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path(table)} is not just a table: it holds {unexpected[0]}."
            )
        if self.note(_pending_marker_name(table)) is not None:
            self.set_note(_pending_marker_name(table), None)
        self._writer(table, df, clustered).save(
            self.path(table), mode="overwrite", partitionOverwriteMode="static"
        )
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, *, clustered: bool = False
    ) -> None:
        """Create or overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(table, df, clustered).save(
            self.path(table), mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Unlike `upsert`, a failure can leave a partial write, so the caller must be able to retry."""
        self._writer(table, df, clustered=False).save(self.path(table), mode="append")

    def append_in_lots(
        self,
        table: Table,
        df: DataFrame,
        group_key: Column,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> None:
        """Append rows with the same crash safety as `upsert`, writing each ``group_key`` value to separate files.

        Each group gets dedicated tasks in proportion to its size, so all groups can share the same staging directories.
        """
        self.recover(table)
        df = df.withColumn(_LOT, group_key)
        task_counts_df = df.groupBy(_LOT).agg(
            ceil(count("*") / rows_per_task).alias("_tasks")
        )
        task_ranges_df = materialize_keys(
            task_counts_df.withColumn(
                "_end", F.sum("_tasks").over(Window.orderBy(_LOT))
            )
        )
        task_id = col("_end") - 1 - pmod(xxhash64(*df.columns), "_tasks")
        num_tasks = task_ranges_df.select(F.max("_end")).first()[0] or 1
        repartitioned_df = (
            join_null_safe(df, task_ranges_df, [_LOT])
            .withColumn("_task", task_id.cast("int"))
            .repartitionById(num_tasks, "_task")
        )
        self._stage(
            table, repartitioned_df.withColumn(_LOT, lit(_ADDED)), clustered=True
        )
        self._commit(table, [])

    def rewrite(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite an unpartitioned table with ``transform`` of its rows, with the same crash safety as `upsert`."""
        self.recover(table)
        if self.exists(table):
            self._stage(
                table,
                transform(self.read(table)).withColumn(_LOT, lit(_REPLACE_MARKER)),
            )
            self._commit(table, [""])
        else:
            self.replace(table, transform(self.read(table)))

    def upsert(
        self,
        table: Table,
        new_df: DataFrame,
        delete_keys: Sequence[DataFrame],
        days: Collection[date],
        file_index: DataFrame | None = None,
    ) -> list[date]:
        """Insert ``new_df`` into a date-partitioned table and delete rows on ``days`` matching any ``delete_keys``.

        Only files with deleted rows are rewritten, and their partition dates are returned; other
        partitions are append-only. Retained rows are written once, without a shuffle, and moved into place.
        All new files are staged before the table is modified. If the job fails after staging, `recover`
        completes the commit, so call it before deriving ``new_df`` from the table itself.

        Pass an up-to-date ``file_index`` (see `build_file_index`) covering ``delete_keys`` to avoid scanning for them.
        """
        self.recover(table)
        if not days:
            return []
        stored_df = self.read_placed(table, self._present(table, days))
        lookup_df = _with_file_path(stored_df) if file_index is None else file_index
        matched_files = (
            union_all(semi_join(lookup_df, keys_df) for keys_df in delete_keys)
            .select("_file")
            .distinct()
            .collect()
        )
        affected_files = {table.place_of(row[0]) for row in matched_files}
        folders = {folder for folder, _ in affected_files}
        unchanged_files = defaultdict(list)
        for folder, name in (
            set(map(table.place_of, stored_df.inputFiles())) - affected_files
        ):
            if folder in folders:
                unchanged_files[folder].append(name)
        affected_df = self.read_placed(
            table,
            {
                f"{parent}/{name}" if parent in unchanged_files else parent
                for parent, name in affected_files
            },
        )
        retained_df = reduce(anti_join, delete_keys, affected_df).drop(
            *table.partitioning
        )
        groups = {
            "kept": retained_df,
            _REPLACE_MARKER: self.by_folder(table, new_df).select(*retained_df.columns),
        }
        self._stage(
            table,
            union_all(df.withColumn(_LOT, lit(group)) for group, df in groups.items()),
            clustered=True,
        )
        self._commit(table, folders, unchanged_files)
        return sorted(set(map(parse_partition_date, folders)))

    def rearrange(
        self,
        table: Table,
        folders: Collection[str],
        repartition_fn: Callable[[DataFrame], DataFrame],
        row_count: int | None = None,
    ) -> None:
        """Rewrite date partition directories using ``repartition_fn``, with the same crash safety as `upsert`.

        The table is modified only after checksums confirm that each day's staged rows equal the stored
        rows. Stored rows, including their time column, are hashed during the rewrite. Passing the
        directories' ``row_count`` confirms that no rows were skipped and avoids a second scan.
        """
        self.recover(table)
        stored_df = self.read_folders(table, folders)
        # An Observation only receives metrics from its own session, so attach it in the session that runs the write.
        observation = Observation()
        observed_df = scan_in_small_tasks(
            self.spark,
            lambda _: in_small_tasks(stored_df).observe(
                observation, *_checksum_aggs(stored_df)
            ),
        )
        self._stage(
            table,
            repartition_fn(observed_df).withColumn(_LOT, lit(_REPLACE_MARKER)),
            clustered=True,
        )
        staged_path = self._lot(table, _REPLACE_MARKER)
        staged_checksums = _compute_daily_checksums(
            self._read(staged_path, table, self._folders_in(staged_path, table)), table
        )
        totals = {
            name: sum(checksum[name] for checksum in staged_checksums)
            for name in ("rows", "hashes")
        }
        # Task retries can double-count observed metrics, so confirm a mismatch by rescanning the stored rows.
        if (
            totals["rows"] != row_count or totals != observation.get
        ) and staged_checksums != _compute_daily_checksums(stored_df, table):
            raise RuntimeError(
                f"The new files of {table.name} do not hold its rows. The table is unchanged."
            )
        self._commit(table, folders)

    def recover(self, table: Table) -> None:
        """Complete any pending commit by moving its staged rows into the table. This is idempotent."""
        pending = self.note(_pending_marker_name(table))
        if pending is None:
            return
        rewritten_folders = set(pending["rewritten"])
        path = self.path(table)
        needs_overwrite = (
            rewritten_folders
            and self.note(_cleared_marker_name(table)) != pending["id"]
        )
        if needs_overwrite:
            # Move unchanged files to staging while their partition is overwritten. They are restored below.
            for folder, names in pending.get("spared", {}).items():
                files.move_files(
                    self.spark,
                    f"{path}/{folder}",
                    f"{self._lot(table, _SPARED)}/{folder}",
                    "",
                    names,
                )
        groups = [
            name.partition("=")[2]
            for name in files.list_child_names(self.spark, self._staging(table))
            if "=" in name
        ]
        staged_folders = {
            (group, folder)
            for group in groups
            for folder in self._folders_in(self._lot(table, group), table)
        }
        overwrite_folders = {
            folder
            for folder in rewritten_folders
            if (_REPLACE_MARKER, folder) in staged_folders
        }
        if needs_overwrite:
            replacement_df = self._read(
                self._lot(table, _REPLACE_MARKER), table, overwrite_folders
            )
            self.replace_partitions(table, replacement_df, clustered=True)
            # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
            for folder in filter(None, rewritten_folders - overwrite_folders):
                replacement_df.limit(0).write.mode("overwrite").parquet(
                    f"{path}/{folder}"
                )
            self.set_note(_cleared_marker_name(table), pending["id"])

        def move_staged_files(group: str, folder: str) -> None:
            prefix = "" if group in (_ADDED, _SPARED) else f"part-{group}-"
            files.move_files(
                self.spark,
                f"{self._lot(table, group)}/{folder}",
                f"{path}/{folder}",
                prefix,
            )

        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            list(
                pool.map(
                    lambda args: move_staged_files(*args),
                    staged_folders
                    - {(_REPLACE_MARKER, folder) for folder in overwrite_folders},
                )
            )
        self.set_note(_pending_marker_name(table), None)

    def note(self, name: str):
        """Read a job's progress marker (a small JSON value), or return None if it is not set."""
        try:
            return json.loads(
                files.read_text(self.spark, f"{self.root}/progress/{name}.json")
            )
        except json.JSONDecodeError:
            return None

    def set_note(self, name: str, value) -> None:
        """Write a progress marker for `note` to read. A partially written marker reads as None."""
        files.write_text(
            self.spark, f"{self.root}/progress/{name}.json", json.dumps(value)
        )

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location for a streaming query that writes to this warehouse."""
        return f"{self.root}/progress/{name}"

    def _present(self, table: Table, partitions: Collection) -> list[str]:
        existing_values = {str(value) for value in partitions}.intersection(
            self.partitions(table)
        )
        return [f"{table.partition_column}={value}" for value in existing_values]

    def _staging(self, table: Table) -> str:
        return f"{self.root}/staging/{table.name}"

    def _lot(self, table: Table, group: str) -> str:
        return f"{self._staging(table)}/{_LOT}={group}"

    def _stage(self, table: Table, df: DataFrame, clustered: bool = False) -> None:
        writer = self._writer(table, df, clustered, _LOT)
        writer.save(
            self._staging(table), mode="overwrite", partitionOverwriteMode="static"
        )

    def _commit(
        self,
        table: Table,
        rewritten_folders: Collection[str],
        unchanged_files: Mapping[str, list[str]] | None = None,
    ) -> None:
        pending = {
            "id": uuid.uuid4().hex,
            "rewritten": list(rewritten_folders),
            "spared": unchanged_files or {},
        }
        self.set_note(_pending_marker_name(table), pending)
        self.recover(table)

    def _folders_in(self, path: str, table: Table) -> list[str]:
        folders = [""]
        for column in table.partitioning:
            folders = [
                posixpath.join(folder, name)
                for folder in folders
                for name in files.list_child_names(self.spark, f"{path}/{folder}")
                if name.startswith(f"{column}=")
            ]
        return folders

    def _read(self, path: str, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in table.column_types.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)

        def scan(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(table.schema).option("basePath", path)
            return reader.parquet(*(f"{path}/{folder}" for folder in sorted(folders)))

        return scan_in_small_tasks(self.spark, scan).selectExpr(*table.column_types)

    def _writer(
        self, table: Table, df: DataFrame, clustered: bool, *outer_cols: str
    ) -> DataFrameWriter:
        df = df.selectExpr(
            *outer_cols,
            *(
                f"CAST({name} AS {data_type})"
                for name, data_type in table.column_types.items()
            ),
        )
        df = (
            df.withColumns(table.partitioning)
            if clustered
            else self.by_folder(table, df, *outer_cols)
        )
        partition_cols = [*outer_cols, *table.partitioning]
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, table.sorted_by)
        writer = in_small_tasks(df).write.format("parquet")
        return writer.option(
            "parquet.block.size", table.row_group_mib << 20
        ).partitionBy(*partition_cols)
