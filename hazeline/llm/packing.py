"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing."""

import json
import math
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hazeline.llm.texts import (
    build_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_binary_buffers,
    slice_batches,
    unique_column_name,
    sanitize_text,
)
from hazeline.llm.vocabulary import TOKEN_ID_DTYPE, WordwiseEncoder
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

ITEMS_PER_GROUP = 20_000
FAN_IN = 8
MIN_FILL_RATIO = 0.995

_WORD_BATCH_SIZE = 256
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-z]+")
_BYTE_LEVEL_SPACE = "Ġ"
_PIECES_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = (
    "item bigint, bin bigint, offset bigint, residual bigint, group bigint"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    separator: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``separator``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: the document id, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only the first piece can be shorter
    than ``capacity``. Special token strings are encoded as ordinary text. A null or empty text
    yields only the separator. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    docs = docs.select(
        doc_id, sanitize_text(text).alias(unique_column_name(docs, "text"))
    )
    schema = StructType([docs.schema[0], *StructType.fromDDL(_PIECES_SCHEMA)])
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        _BroadcastTokenizer(Path(tokenizer_path).read_text("utf-8"))
    )
    return docs.mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, separator), schema
    )


def pack_items(
    items: DataFrame,
    capacity: int,
    length: str = "length",
    items_per_group: int = ITEMS_PER_GROUP,
    fan_in: int = FAN_IN,
    nearly_full: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Pack items contiguously into sequences of length at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Items are hash-partitioned into groups of about ``items_per_group``, and each group is packed
    with best-fit decreasing. Bins with a fill ratio of at least ``nearly_full`` are finalized. The
    rest become the items of the next level, which merges ``fan_in`` groups at a time, until one
    group remains. To bound the size of merged groups, each group promotes only a limited number of
    bins, emptiest first, and finalizes the others.

    Items of equal length are packed in storage order, and duplicate rows are separate items. Items
    whose length is null, negative or above ``capacity`` get nulls. Empty input returns no rows.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more.")
    item_id_col = unique_column_name(items, "item")
    placement_col = unique_column_name(items, "place")
    items = checkpoint_to_parquet(
        items.withColumn(item_id_col, monotonically_increasing_id())
    )
    sizes = items.select(
        col(item_id_col).alias("item"), col(length).cast("bigint").alias("size")
    )
    short_items = sizes.filter(col("size").between(0, capacity - 1))
    num_groups = max(1, math.ceil(short_items.count() / items_per_group))
    short_items = short_items.withColumn(
        "group", pmod(xxhash64("item"), lit(num_groups))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(
            group, capacity, nearly_full * capacity, max(1, items_per_group // fan_in)
        )

    levels = [
        checkpoint_to_parquet(
            short_items.groupBy("group").applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
        )
    ]
    while num_groups > 1:
        num_groups = math.ceil(num_groups / fan_in)
        residuals = levels[-1].filter("residual IS NOT NULL")
        residuals = residuals.selectExpr(
            "item", "residual AS size", f"group DIV {fan_in} AS group"
        )
        levels.append(
            checkpoint_to_parquet(
                residuals.groupBy("group").applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
            )
        )

    placements = levels.pop()
    for child_level in reversed(levels):
        parent_bins = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        placements = child_level.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )

    placements = placements.select(
        F.struct("item", "bin", "offset").alias(placement_col)
    )
    is_full = col(length) == capacity
    output_columns = {
        "sequence_id": when(is_full, col(item_id_col)).otherwise(
            col(placement_col)["bin"]
        ),
        "offset": when(is_full, 0).otherwise(col(placement_col)["offset"]),
    }
    return (
        items.join(placements, col(item_id_col) == col(placement_col)["item"], "left")
        .withColumns(output_columns)
        .drop(item_id_col, placement_col)
    )


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed `tokenize_into_pieces` output into one row per sequence.

    Each row has the token ``ids`` and the piece ``lengths`` needed to build an attention mask.
    """
    sorted_pieces = sort_array(collect_list(F.struct("offset", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in.

    Returns each item's bin id (the index of that bin's first item) and its offset within the bin.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    bin_ids, offsets = [], []
    for item, size in enumerate(sizes):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def _pack_group(
    group: pa.Table, capacity: int, min_fill: float, max_residuals: int
) -> pa.Table:
    """Pack one group with best-fit decreasing.

    A bin is identified by its first item. If the bin is promoted to the next level, that item's
    ``residual`` holds the bin's total size; all other residuals are null.
    """
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    sizes = group["size"].to_numpy()
    bin_ids, offsets = pack_best_fit(sizes.tolist(), capacity)
    bin_sizes = np.bincount(bin_ids, sizes, len(items)).astype(np.int64)
    underfull_bins = np.flatnonzero(
        (np.array(bin_ids) == np.arange(len(items))) & (bin_sizes < min_fill)
    )
    null_mask = np.ones(len(items), bool)
    null_mask[
        underfull_bins[
            np.argsort(bin_sizes[underfull_bins], kind="stable")[:max_residuals]
        ]
    ] = False
    placements = {"item": items, "bin": items[bin_ids], "offset": offsets}
    return pa.table(
        placements
        | {"residual": pa.array(bin_sizes, mask=null_mask), "group": group["group"]}
    )


class _BroadcastTokenizer:
    """Lazily built encoder. Python workers reuse broadcast values, so its word cache persists across tasks."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        return _build_text_encoder(self._definition)


def _tokenize_and_split(
    tokenizer: Broadcast,
    capacity: int,
    separator: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    separator_bytes, empty_bytes = (
        pa.scalar(ids, pa.large_binary())
        for ids in (np.array(separator, TOKEN_ID_DTYPE).tobytes(), b"")
    )
    for batch in slice_batches(batches):
        doc_ids, texts = batch.columns
        data, offsets = get_binary_buffers(
            pc.binary_join_element_wise(
                tokenizer.value.encode(texts), separator_bytes, empty_bytes
            )
        )
        token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        piece_offsets = sizes_to_offsets(-(-token_counts // capacity))
        doc_idx = offsets_to_parent_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        end = (token_counts[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        start = np.maximum(end - capacity, 0)
        ids = build_binary_array(
            data, sizes_to_offsets(end - start) * TOKEN_ID_DTYPE.itemsize
        ).cast(pa.binary())
        column_names = [batch.schema.names[0], "piece", "start", "length", "ids"]
        yield pa.record_batch(
            [
                doc_ids.take(doc_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
                ids,
            ],
            column_names,
        )


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _encodes_words_independently(tokenizer):
        return WordwiseEncoder(partial(_encode_words, tokenizer))
    return partial(_encode_texts, tokenizer)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings],
        pa.large_binary(),
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    def encode_batch(batch: tuple[str, ...]) -> list[bytes]:
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        ends = (
            np.bincount(encoding.word_ids, minlength=len(batch)).cumsum()
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def encode_plain(word: str) -> bytes:
        tokens = tokenize_word(word.replace(" ", _BYTE_LEVEL_SPACE))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    # Fast path: words of ASCII letters can skip pre-tokenization, which dominates the tokenizer's cost.
    tokenize_word = tokenizer.model.tokenize
    is_plain = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
    other_words = (word for word, plain in zip(words, is_plain) if not plain)
    encoded = chain.from_iterable(
        map(encode_batch, batched(other_words, _WORD_BATCH_SIZE))
    )
    return [
        encode_plain(word) if plain else next(encoded)
        for word, plain in zip(words, is_plain)
    ]
