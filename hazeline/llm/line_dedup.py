"""Remove boilerplate lines that repeat across a corpus, such as menus, footers and licence notices.

Line hashes are range-partitioned and sorted by hash, document and position. The partition key includes
the document to avoid skew: a line that appears in a third of the corpus is spread over many partitions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    flatten,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hazeline.llm.texts import (
    WHITESPACE,
    slice_batches,
    unique_column_name,
    sanitize_text,
)
from hazeline.operators.joins import join_group_aggregates
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

_LINE_KEY_COLUMNS = ["key_high", "key_low"]
_DOCUMENT_KEY_COLUMNS = ["id_hash", "text_hash"]
_LINES_SCHEMA = (
    "key_high bigint, key_low bigint, id_hash bigint, text_hash bigint, position int"
)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the lines flagged by `build_keep_bitmaps` from ``text``, and add ``n_lines`` and ``n_dropped``.

    Every input row is returned exactly once, even if all its lines are dropped. Null text counts as
    one empty line and is returned as an empty string. Other columns pass through; existing ``n_lines``
    and ``n_dropped`` columns are replaced.
    """
    bitmaps = build_keep_bitmaps(
        docs, min_documents, min_length, keep_first, doc_id, text
    )
    return apply_bitmaps(docs, bitmaps, doc_id, text)


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `document_key` and a run-length encoded bitmap, ``keep_runs``, for each document with lines to drop.

    Runs alternate between kept and dropped lines, starting with kept; lines after the last run are kept.
    A line's key is its text with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` code points and appears in at least ``min_documents`` documents, all its occurrences
    are dropped. With ``keep_first``, the first occurrence in the document with the lowest integer id is kept.

    Rows with the same id and text (compared null-safely) count as one document. There is no limit on
    text length. Empty input returns no rows.
    """
    doc_key = document_key(doc_id, text)
    keyed_docs = docs.select(
        *(doc_key[name].alias(name) for name in _DOCUMENT_KEY_COLUMNS),
        sanitize_text(text).alias("text"),
    )
    # Checkpoint first, otherwise sampling the range partition bounds would read and hash all texts again.
    lines = checkpoint_to_parquet(
        keyed_docs.mapInArrow(partial(_hash_lines, min_length), _LINES_SCHEMA)
    )
    sort_columns = [*_LINE_KEY_COLUMNS, *_DOCUMENT_KEY_COLUMNS, "position"]
    sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    flagged = checkpoint_to_parquet(
        sorted_lines.mapInArrow(
            partial(_flag_repeated_lines, min_documents, keep_first),
            f"{_LINES_SCHEMA}, open boolean",
        )
    )

    unresolved = flagged.filter("open").withColumn(
        "place", struct(*_DOCUMENT_KEY_COLUMNS, "position")
    )
    key_stats = unresolved.groupBy(*_LINE_KEY_COLUMNS).agg(
        count_distinct(*_DOCUMENT_KEY_COLUMNS).alias("documents"),
        F.min("place").alias("first"),
    )
    is_kept_first = lit(keep_first) & (col("place") == col("first"))
    resolved_drops = join_group_aggregates(
        unresolved, key_stats, _LINE_KEY_COLUMNS
    ).filter((col("documents") >= min_documents) & ~is_kept_first)

    dropped_lines = flagged.filter("NOT open").unionByName(
        resolved_drops.select(*flagged.columns)
    )
    positions = dropped_lines.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_set("position").alias("dropped")
    )
    return positions.select(
        struct(*_DOCUMENT_KEY_COLUMNS).alias("document"),
        _run_length_encode(col("dropped")).alias("keep_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Filter each text's lines using the bitmaps from `build_keep_bitmaps`, and add total and dropped line counts."""
    bitmap_col, lines_col, keep_col = (
        unique_column_name(docs, name) for name in ("bitmap", "lines", "keep")
    )
    bitmaps = bitmaps.select(struct("document", "keep_runs").alias(bitmap_col))
    joined = docs.join(
        bitmaps, document_key(doc_id, text) == col(bitmap_col)["document"], "left"
    )

    keep_runs = coalesce(col(bitmap_col)["keep_runs"], array())
    keep_mask = flatten(
        transform(
            keep_runs,
            lambda length, run_index: array_repeat(run_index % 2 == 0, length),
        )
    )
    kept_lines = zip_with(
        lines_col,
        keep_col,
        lambda line, is_kept: when(coalesce(is_kept, lit(True)), line),
    )
    output_columns = {
        text: array_join(kept_lines, "\n"),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": size(array_remove(keep_col, True)).cast("bigint"),
    }
    unpacked = joined.withColumns(
        {lines_col: split(sanitize_text(text), "\n"), keep_col: keep_mask}
    )
    return unpacked.withColumns(output_columns).drop(bitmap_col, lines_col, keep_col)


def document_key(doc_id: str, text: str) -> Column:
    """Build a composite key that identifies documents even if ids are null or duplicated. Integer ids keep their order."""
    id_hash = coalesce(col(doc_id).cast("string").try_cast("bigint"), xxhash64(doc_id))
    return struct(id_hash.alias("id_hash"), xxhash64(text).alias("text_hash"))


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), WHITESPACE)
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        key_bytes = (
            keys.take(eligible_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        key_high, key_low = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), np.int64)
            .reshape(-1, 2)
            .T
        )
        doc_keys = {
            name: batch[name].take(row_indices) for name in _DOCUMENT_KEY_COLUMNS
        }
        positions = (eligible_indices - lines.offsets.to_numpy()[row_indices]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "key_high": key_high,
                "key_low": key_low,
                **doc_keys,
                "position": positions,
            }
        )


def _flag_repeated_lines(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines, count the distinct documents per key, and yield the lines to drop.

    A key at a batch boundary may continue in another batch or partition. Its lines in the first
    ``min_documents`` documents are emitted with ``open`` set, which is enough to resolve them exactly later.
    """
    for batch in filter(len, batches):
        is_key_start = _differs_from_previous(batch, _LINE_KEY_COLUMNS)
        group_ids = np.cumsum(is_key_start) - 1
        cumulative_docs = np.cumsum(
            is_key_start | _differs_from_previous(batch, _DOCUMENT_KEY_COLUMNS)
        )
        doc_ranks = cumulative_docs - cumulative_docs[is_key_start][group_ids] + 1
        doc_counts = np.maximum.reduceat(doc_ranks, np.flatnonzero(is_key_start))[
            group_ids
        ]
        is_unresolved = ((group_ids == 0) | (group_ids == group_ids[-1])) & (
            doc_ranks <= max(min_documents, 1)
        )
        is_dropped = (doc_counts >= min_documents) & ~(is_key_start & keep_first)
        yield batch.append_column("open", pa.array(is_unresolved)).filter(
            is_unresolved | is_dropped
        )


def _differs_from_previous(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    values = np.stack([batch[name].to_numpy() for name in columns])
    return np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))


def _run_length_encode(dropped_positions: Column) -> Column:
    next_positions = transform(dropped_positions, lambda position: position + 1)
    run_boundaries = sort_array(
        concat(
            array_except(dropped_positions, next_positions),
            array_except(next_positions, dropped_positions),
        )
    )
    return array_compact(
        zip_with(
            run_boundaries,
            array_prepend(run_boundaries, 0),
            lambda end, start: end - start,
        )
    )
