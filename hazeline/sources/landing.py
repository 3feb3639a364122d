"""The landing zone: a directory tree with one JSON document per file, optionally compressed.

Files are listed, read and written on the executors, so a load opens only the files it needs and
a corrupt file does not affect the others.
"""

import gzip
import hashlib
import json
import posixpath
import re
import urllib.parse
import uuid
from collections.abc import Iterator
from datetime import datetime
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
)

from hazeline.functions.times import to_utc_timestamp_ntz
from hazeline.runtime import register_pickle_by_value
from hazeline.sources import files
from hazeline.sources.inputs import FILE_STREAM_OPTIONS

register_pickle_by_value(__name__)

_ARRIVAL_LOG_DIR = "_log/arrivals"
_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_BATCH_BYTES = 8 * 2**20
_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
_DOCUMENT_COLUMNS = "file_name string, feed string, file_load_ts timestamp_ntz, modified_at timestamp_ntz, payload binary"
_DOCUMENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "feed": pa.string(),
        "file_load_ts": pa.timestamp("us"),
        "modified_at": pa.timestamp("us"),
        "payload": pa.binary(),
    }
)
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_\Z")
_UNSAFE_PATH_PATTERN = re.compile(
    r"""
    [^A-Za-z0-9_./-]                                # anything that a file system may treat specially
    | (?<![^/])[._/] | /\Z                          # hidden, empty and parent segments
    | \.(?=(bz2|zst|_COPYING_)\Z)                   # endings that a reader would unpack or skip
    """,
    re.VERBOSE,
)


class LandingFolder:
    """A landing directory. Each file is identified by its path relative to ``root``; the first segment is its feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._uri = files.qualify_uri(spark, self.root).rstrip("/")
        files.make_folder(spark, self.root)

    def write(self, documents_df: DataFrame) -> int:
        """Write each ``payload`` to its ``file_name``, gzipped if that ends in '.gz', and return the new file count.

        Writes are atomic and never overwrite an existing file, so task retries and reruns are
        idempotent. Most stores cannot backdate a file's modification time, so ``feed`` and
        ``file_load_ts`` are recorded in the arrival log for `read`.
        """
        documents_df = documents_df.select(
            "file_name", "feed", "file_load_ts", col("payload").cast("binary")
        )
        counts_df = documents_df.mapInArrow(
            partial(_write_files, self._uri), "files bigint"
        )
        return counts_df.select(F.sum("files")).first()[0] or 0

    def listing(self, pattern: str = "*") -> DataFrame:
        """List the name, stored size and modification time of files whose base name matches, without opening them."""
        top_level = [
            name
            for name in files.list_child_names(self.spark, self.root)
            if not _HIDDEN_PATH_PATTERN.search(name)
        ]
        top_level = self.spark.createDataFrame(
            pa.table({"top": pa.array(top_level, pa.string())})
        )
        schema = "stored_as string, file_load_ts timestamp_ntz, stored_bytes bigint"
        return _with_file_name_and_feed(
            top_level.mapInArrow(partial(_list_files, self._uri, pattern), schema)
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read only the files in a `listing`, one per row. ``payload`` is null if it cannot be read or decompressed.

        ``feed`` and ``file_load_ts`` come from the arrival log if `write` recorded an entry with a
        matching checksum. The file's modification time is kept as ``modified_at``.
        """
        repartitioned_df = listing_df.repartition(
            self.spark.sparkContext.defaultParallelism, "stored_as"
        )
        documents_df = repartitioned_df.mapInArrow(
            partial(_read_files, self._uri), _DOCUMENT_COLUMNS
        )
        return documents_df.withColumn("payload", col("payload").cast("string"))

    def scan(self) -> DataFrame:
        """List and `read` all files."""
        return self.read(self.listing())

    def stream(self) -> DataFrame:
        """Like `scan`, but as a stream that reads each file once. Spark's file source skips zero-byte files."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_COLUMNS)
            .options(**FILE_STREAM_OPTIONS)
        )
        root_path = urllib.parse.unquote(urllib.parse.urlsplit(self._uri).path)
        path = _percent_decode(
            regexp_replace("_metadata.file_path", r"^[^:/]+:(//[^/]*)?", "")
        )
        listing_df = reader.load(self.root, recursiveFileLookup=True).select(
            substr(path, lit(len(root_path) + 2)).alias("stored_as"),
            to_utc_timestamp_ntz("modificationTime").alias("file_load_ts"),
        )
        return self.read(_with_file_name_and_feed(listing_df))

    def existing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_name`` exists. Executors check each path, avoiding a directory listing."""
        uri = self._uri

        def file_exists(file_names: pa.Array) -> pa.Array:
            fs, root = _open_filesystem(uri)
            file_infos = fs.get_file_info(
                [
                    f"{root}/{encode_storage_path(name)}"
                    for name in file_names.to_pylist()
                ]
            )
            return pa.array([info.is_file for info in file_infos], pa.bool_())

        return df.filter(
            arrow_udf(file_exists, "boolean").asNondeterministic()("file_name")
        )


def encode_storage_path(file_name: str) -> str:
    """Percent-encode characters that would hide the file from readers or allow path traversal."""
    return _UNSAFE_PATH_PATTERN.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()), file_name
    )


def _with_file_name_and_feed(listing_df: DataFrame) -> DataFrame:
    name = _percent_decode(col("stored_as"))
    return listing_df.select(
        name.alias("file_name"), substring_index(name, "/", 1).alias("feed"), "*"
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _open_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _list_files(
    root_uri: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_filesystem(root_uri)
    for batch in batches:
        for child in fs.get_file_info(
            [f"{root}/{name}" for name in batch["top"].to_pylist()]
        ):
            entries = (
                [child]
                if child.is_file
                else fs.get_file_info(FileSelector(child.path, True, recursive=True))
            )
            matching_files = {
                name: entry
                for entry in entries
                if entry.is_file and fnmatchcase(entry.base_name, pattern)
                if not _HIDDEN_PATH_PATTERN.search(
                    name := entry.path.removeprefix(f"{root}/")
                )
            }
            mtimes_us = [
                entry.mtime_ns // 1_000_000 * 1_000 for entry in matching_files.values()
            ]
            yield pa.record_batch(
                {
                    "stored_as": pa.array(list(matching_files), pa.string()),
                    "file_load_ts": pa.array(mtimes_us, pa.timestamp("us")),
                    "stored_bytes": pa.array(
                        [entry.size for entry in matching_files.values()], pa.int64()
                    ),
                }
            )


def _read_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_filesystem(root_uri)
    documents, buffered_bytes = [], 0
    for file in (row for batch in batches for row in batch.to_pylist()):
        payload = _read_decompressed(fs, f"{root}/{file['stored_as']}")
        metadata = (
            _read_arrival_metadata(
                fs, f"{root}/{_ARRIVAL_LOG_DIR}/{file['stored_as']}", payload
            )
            if payload
            else {}
        )
        documents.append(
            file | {"modified_at": file["file_load_ts"], "payload": payload} | metadata
        )
        buffered_bytes += len(payload or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(documents, _DOCUMENT_SCHEMA)
            documents, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(documents, _DOCUMENT_SCHEMA)


def _read_bytes(fs: FileSystem, path: str) -> bytes | None:
    """Return the file's contents, or None if it is missing or access is denied.

    Other errors may be transient, so they fail the task instead of marking the file as unreadable.
    """
    try:
        with fs.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None


def _read_decompressed(fs: FileSystem, path: str) -> bytes | None:
    content = _read_bytes(fs, path)
    codec = _CODECS.get(posixpath.splitext(path)[1])
    if not content or not codec:
        return content
    try:
        return pa.CompressedInputStream(pa.BufferReader(content), codec).read()
    except OSError:
        return None


def _read_arrival_metadata(fs: FileSystem, path: str, payload: bytes) -> dict:
    entry = json.loads(_read_bytes(fs, path) or "{}")
    if entry.get("md5") != hashlib.md5(payload).hexdigest():
        return {}
    return {
        "feed": entry["feed"],
        "file_load_ts": datetime.fromisoformat(entry["time"]),
    }


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_filesystem(root_uri)
    for batch in batches:
        files_written = 0
        for row_index in range(batch.num_rows):
            file_name, feed, arrived_at, payload = (
                column[row_index].as_py() for column in batch.columns
            )
            name = encode_storage_path(file_name)
            if fs.get_file_info(f"{root}/{name}").is_file:
                continue
            entry = {
                "feed": feed,
                "time": arrived_at.isoformat(),
                "md5": hashlib.md5(payload).hexdigest(),
            }
            _write_atomically(
                fs, f"{root}/{_ARRIVAL_LOG_DIR}/{name}", json.dumps(entry).encode()
            )
            _write_atomically(
                fs,
                f"{root}/{name}",
                gzip.compress(payload, 6, mtime=0) if name.endswith(".gz") else payload,
            )
            files_written += 1
        yield pa.record_batch({"files": [files_written]})


def _write_atomically(fs: FileSystem, path: str, content: bytes) -> None:
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
