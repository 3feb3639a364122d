"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many distinct shingles as words, so shingles are never exploded into rows. Distinct
texts are hash-partitioned into blocks, and shingle hashes are range-partitioned into as many buckets. Each
block sends each bucket one packed row of shingles and counts, and receives the corpus-wide counts in the
same order. This limits skew: even a very common shingle or text reaches a task at most once per sender.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from hazeline.llm.texts import (
    SLICE_BYTES,
    build_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    group_into_ranges,
    hash_ngrams,
    split_into_words,
)
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 4 * 2**20
PARITY_WORDS = 8

# The bucket id implies the high bits of a hash, so only the low bytes are shuffled.
_SHUFFLED_HASH_BYTES = 6
_BYTES_PER_ROW = 32
# A shared shingle is rare ("unusual") if its document frequency is this many times lower than
# the geometric mean over the text's shared shingles.
_RARE_SHINGLE_THRESHOLD = 4
_VECTORS_SCHEMA = (
    "node bigint, digest binary, total double, shared double, usual double, rarity double,"
    " shingles binary, weights binary, unusual binary, unusual_holders float, lightest float, parity array<bigint>"
)


def inverse_document_frequency(
    document_frequency: np.ndarray, num_documents: int
) -> np.ndarray:
    """Return a logarithmic IDF bounded between 1, for a shingle in every document, and 2.

    With an unbounded IDF, the more often a text was duplicated, the less similar its near-duplicates would be to it.
    """
    return 2 - np.log(document_frequency) / np.log(max(num_documents, 2))


def build_shingle_vectors(
    texts: DataFrame,
    num_documents: int,
    text_bytes: int,
    width: int,
    min_share: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build TF-IDF vectors for distinct texts that share at least ``min_share`` of their weight with other texts.

    A shingle that occurs n times in a text has weight (1 + ln n) times its `inverse_document_frequency`.
    ``texts`` has a ``digest`` and a ``text`` for each of the ``num_documents`` documents. Each output row has
    a unique ``node`` id, its ``total`` and ``shared`` weight, its mean IDF as ``rarity``, and the
    shared ``shingles`` (sorted uint64 hashes) with their ``weights`` (float32).
    Shared shingles that are much rarer than the rest, such as the edits in a near-duplicate, are listed in
    ``unusual``, and ``unusual_holders`` is their maximum document frequency. ``usual`` is the weight of the
    rest. Each shared shingle flips one bit of ``parity``, and ``lightest`` is the minimum shared weight.
    """
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        num_cores,
        math.ceil((text_bytes + num_documents * _BYTES_PER_ROW) / block_bytes),
    )
    distinct_df = (
        texts.mapInArrow(
            partial(_hash_words, width), "digest binary, words binary, copies bigint"
        )
        .withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)))
        .repartition("block")
        .groupBy("block", "digest", "words")
        .agg(F.sum("copies").alias("copies"))
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, width, num_blocks)

    def compute_vectors(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_tfidf_vectors(block, responses, width, num_documents, min_share)

    requests_df = distinct_df.groupBy("block").applyInArrow(
        build_requests, "asker bigint, bucket bigint, shingles binary, counts binary"
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _count_document_frequencies, "asker bigint, bucket bigint, counts binary"
    )
    return (
        distinct_df.groupBy("block")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(compute_vectors, _VECTORS_SCHEMA)
    )


def unpack_shingles(packed_col: str) -> Column:
    """Unpack a binary column of shingle hashes into an array of bigints."""

    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = get_binary_buffers(values)
        return pa.ListArray.from_arrays(
            (offsets // 8).astype(np.int32), data.view(np.int64)
        )

    return arrow_udf(unpack, "array<bigint>")(packed_col)


class _Postings(NamedTuple):
    """A block's sorted distinct shingle hashes, and the occurrence count of each (text, shingle) pair in sorted order."""

    hashes: np.ndarray
    text: np.ndarray
    shingle: np.ndarray
    occurrences: np.ndarray


def _hash_words(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch and hash their lowercased words. Short texts are padded to one shingle."""
    for batch in filter(len, batches):
        digests = batch["digest"].dictionary_encode()
        _, first_rows, copies = np.unique(
            digests.indices.to_numpy(), return_index=True, return_counts=True
        )
        sizes = np.diff(get_binary_buffers(batch["text"])[1])
        for row_slice in starmap(
            slice, group_into_ranges(sizes_to_offsets(sizes[first_rows]), SLICE_BYTES)
        ):
            words = split_into_words(batch["text"].take(first_rows[row_slice]))
            lowercase_words = (
                pc.utf8_lower(words.distinct)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, lowercase_words), np.uint32
            )[words.codes]
            padding = np.maximum(width - np.diff(words.offsets), 0)
            hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
            packed = _pack_binary(hashes, words.offsets + sizes_to_offsets(padding))
            yield pa.record_batch(
                {
                    "digest": digests.dictionary[row_slice],
                    "words": packed,
                    "copies": copies[row_slice],
                }
            )


def _build_postings(block: pa.Table, width: int) -> _Postings:
    hashes, text_idx = hash_ngrams(*_unpack_binary(block["words"], np.uint32), width)
    hashes, shingle_idx = np.unique(hashes, return_inverse=True)
    pairs, occurrences = np.unique(text_idx << 32 | shingle_idx, return_counts=True)
    return _Postings(hashes, pairs >> 32, pairs & 0xFFFFFFFF, occurrences)


def _build_frequency_requests(
    block: pa.Table, width: int, num_buckets: int
) -> pa.Table:
    postings = _build_postings(block, width)
    counts = np.bincount(
        postings.shingle, block["copies"].to_numpy()[postings.text]
    ).astype(np.float32)
    bucket_ids, sizes = np.unique(
        (postings.hashes >> 32) * np.uint64(num_buckets) >> 32, return_counts=True
    )
    low_bytes = (
        postings.hashes.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SHUFFLED_HASH_BYTES]
        .ravel()
    )
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int64),
            "shingles": _pack_binary(
                low_bytes, sizes_to_offsets(sizes) * _SHUFFLED_HASH_BYTES
            ),
            "counts": _pack_binary(counts, sizes_to_offsets(sizes)),
        }
    )


def _count_document_frequencies(asked: pa.Table) -> pa.Table:
    counts, offsets = _unpack_binary(asked["counts"], np.float32)
    hash_bytes = np.zeros((len(counts), 8), np.uint8)
    hash_bytes[:, :_SHUFFLED_HASH_BYTES] = _unpack_binary(asked["shingles"], np.uint8)[
        0
    ].reshape(-1, _SHUFFLED_HASH_BYTES)
    _, shingle_idx = np.unique(hash_bytes.view(np.uint64).ravel(), return_inverse=True)
    totals = np.bincount(shingle_idx, counts).astype(np.float32)
    return asked.select(["asker", "bucket"]).append_column(
        "counts", _pack_binary(totals[shingle_idx], offsets)
    )


def _compute_tfidf_vectors(
    block: pa.Table,
    responses: pa.Table,
    width: int,
    num_documents: int,
    min_share: float,
) -> pa.Table:
    block = block.sort_by("digest")
    hashes, text_idx, shingle_idx, occurrences = _build_postings(block, width)
    doc_frequency = _unpack_binary(responses.sort_by("bucket")["counts"], np.float32)[
        0
    ][shingle_idx]
    term_frequency = 1 + np.log(occurrences)
    weights = (
        term_frequency * inverse_document_frequency(doc_frequency, num_documents)
    ).astype(np.float32)
    # Above 2 ** 24, float32 counts are rounded and cannot distinguish a text's own duplicates from other texts.
    is_shared = (
        doc_frequency > np.minimum(block["copies"].to_numpy(), 2**24 - 1)[text_idx]
    )
    total_weight = np.bincount(text_idx, weights)
    shared_weight = np.bincount(text_idx, weights * is_shared)
    shared_counts = np.bincount(text_idx[is_shared], minlength=len(block))
    geomean_frequency = np.exp(
        np.bincount(text_idx, np.log(doc_frequency) * is_shared)
        / np.maximum(shared_counts, 1)
    )
    is_rare = is_shared & (
        doc_frequency * _RARE_SHINGLE_THRESHOLD < geomean_frequency[text_idx]
    )
    rare_counts = np.bincount(text_idx[is_rare], minlength=len(block))
    max_rare_frequency = np.zeros(len(block), np.float32)
    np.maximum.at(max_rare_frequency, text_idx[is_rare], doc_frequency[is_rare])
    min_weight = np.full(len(block), np.inf, np.float32)
    parity = np.zeros(len(block) * PARITY_WORDS, np.int64)
    np.minimum.at(min_weight, text_idx[is_shared], weights[is_shared])
    parity_word, parity_bit = np.divmod(
        hashes[shingle_idx[is_shared]].view(np.int64) % (64 * PARITY_WORDS), 64
    )
    np.bitwise_xor.at(
        parity, text_idx[is_shared] * PARITY_WORDS + parity_word, 1 << parity_bit
    )
    vectors = {
        "node": block["block"].to_numpy() << 32 | np.arange(len(block)),
        "digest": block["digest"],
        "total": total_weight,
        "shared": shared_weight,
        "usual": np.bincount(text_idx, weights * (is_shared & ~is_rare)),
        "rarity": total_weight / np.bincount(text_idx, term_frequency),
        "shingles": _pack_binary(
            hashes[shingle_idx[is_shared]], sizes_to_offsets(shared_counts)
        ),
        "weights": _pack_binary(weights[is_shared], sizes_to_offsets(shared_counts)),
        "unusual": _pack_binary(
            hashes[shingle_idx[is_rare]], sizes_to_offsets(rare_counts)
        ),
        "unusual_holders": max_rare_frequency,
        "lightest": min_weight,
        "parity": pa.FixedSizeListArray.from_arrays(parity, PARITY_WORDS).cast(
            pa.list_(pa.int64())
        ),
    }
    return pa.table(vectors).filter(
        (shared_weight > 0) & (shared_weight >= min_share * total_weight)
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return build_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
