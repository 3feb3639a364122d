"""Utilities for processing whole texts in Spark tasks: size-bounded slicing and dictionary-encoded chunking."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.types import StructType

from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE = " \t\n\x0b\x0c\r"
SLICE_BYTES = 2 * 2**20
SMALL_SCAN_BYTES_PER_CORE = 8 * 2**20


def sanitize_text(column: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest(column: Column | str) -> Column:
    """Return a 16-byte hash of the text, to be shuffled in place of the text itself."""
    return unhex(substring(sha2(sanitize_text(column), 256), 1, 32))


def repartition_small_scan(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small scan of a few files, as each may have only one row group. Large scans are not shuffled."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _estimate_scan_bytes(docs) <= num_cores * SMALL_SCAN_BYTES_PER_CORE
        and len(docs.inputFiles()) < num_cores
    )
    return docs.repartition(num_cores, key) if is_small else docs


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``. Spark treats a table of unknown size as very large."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to slices of a string or binary column.

    Nothing is shuffled, and only ``source``, which must not be null, leaves the JVM.
    """
    struct_type = StructType.fromDDL(schema)
    names = struct_type.names

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slice_texts(batch, slice_bytes):
                result = compute(values)
                yield pa.StructArray.from_arrays(
                    [result[name] for name in names], names
                )

    # Nondeterministic, or a later filter would be pushed below the projection and evaluate the UDF twice per text.
    compute_udf = arrow_udf(compute_batches, struct_type).asNondeterministic()
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, compute_udf(source))
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts of up to ``max_bytes`` each. A longer text gets its own slice."""
    for start, stop in group_into_ranges(get_binary_buffers(texts)[1], max_bytes):
        yield texts[start:stop]


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the byte size of their last column, as in `slice_texts`."""
    for batch in batches:
        for start, stop in group_into_ranges(
            get_binary_buffers(batch.columns[-1])[1], SLICE_BYTES
        ):
            yield batch[start:stop]


def group_into_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive items, given by their offsets, into ranges of up to ``max_size`` or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `get_binary_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive ``offsets``."""
    data, value_offsets = get_binary_buffers(values)
    return build_binary_array(data, value_offsets[offsets])


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


class ChunkedTexts(NamedTuple):
    """Texts as sequences of dictionary-encoded chunks: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_into_chunks(texts: pa.Array, is_boundary: np.ndarray) -> ChunkedTexts:
    """Split texts between all adjacent bytes ``a, b`` where ``is_boundary[a, b]`` is true. No bytes are dropped."""
    data, offsets = get_binary_buffers(texts)
    is_chunk_start = np.ones(len(data) + 1, bool)
    is_chunk_start[1:-1] = is_boundary.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_chunk_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    encoded = build_binary_array(data, chunk_offsets).dictionary_encode()
    return ChunkedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )


def split_into_words(texts: pa.Array) -> ChunkedTexts:
    """Split texts into words on ASCII whitespace."""
    data, offsets = get_binary_buffers(texts)
    return extract_marked_runs(
        data, offsets, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )[0]


def extract_marked_runs(
    data: np.ndarray, offsets: np.ndarray, is_marked: np.ndarray
) -> tuple[ChunkedTexts, np.ndarray, np.ndarray]:
    """Return the maximal runs of marked bytes in each text as strings, with their start and end offsets in ``data``."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = is_marked[:-1] & is_marked[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_marked & ~continues_run[:-1])
    ends = np.flatnonzero(is_marked & ~continues_run[1:]) + 1
    encoded = build_binary_array(
        data[is_marked], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    return (
        ChunkedTexts(
            distinct, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
        ),
        starts,
        ends,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(
    word_ids: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram of ``width`` word ids. N-grams never cross text boundaries."""
    text_idx = offsets_to_parent_indices(offsets)
    word_hashes = splitmix64(word_ids.astype(np.uint64) + np.uint64(1))
    num_ngrams = max(len(word_ids) - width + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[shift : shift + num_ngrams]
    is_within_text = text_idx[:num_ngrams] == text_idx[width - 1 :]
    return splitmix64(hashes[is_within_text]), text_idx[:num_ngrams][is_within_text]
