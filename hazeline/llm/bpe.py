"""Byte-level BPE as a tree reduction over a monoid of token sequences.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, 2023). Two encodings can therefore be joined by re-encoding
only around their boundary. This join is associative, with the empty sequence as its identity.
"""

import heapq
import struct
from functools import cached_property
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from hazeline.llm.texts import (
    concat_by_offsets,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_binary_buffers,
    sanitize_text,
    with_computed_columns,
)
from hazeline.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    WordwiseEncoder,
    read_ranks,
    find_newer_unicode_characters,
)
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Tokens = tuple[int, ...]

_MAX_CACHE_ENTRIES = 200_000
_MAX_CACHE_KEY_LENGTH = 32
_MAX_LINEAR_SCAN_LENGTH = 64
_DECODING_FAN_IN = 64
_NO_RANK = 2**29
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_PRETOKENIZER_REGEX = regex.compile(SPLIT_PATTERN)


def encode(
    docs: DataFrame, ranks_path: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Tokenize each text in full, adding ``ids`` (packed little-endian uint32 token ids) and ``n_tokens``.

    The ids match tiktoken's, without special tokens. Null or empty text yields no tokens. Rows are
    encoded independently, so duplicates are preserved and empty input gives an empty result.
    With ``round_trip``, the ids are also decoded as in `decode`, without a second Python worker per
    task. Other columns pass through; existing columns with the same names as the outputs are replaced.
    """
    ranks = read_ranks(ranks_path)
    encoder = WordwiseEncoder(TreeEncoder(ranks).encode_words)
    tokens = _build_token_array(ranks)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = encoder(texts)
        return (
            {"ids": ids, "decoded": _decode_hierarchically(ids, tokens)}
            if round_trip
            else {"ids": ids}
        )

    encoded_df = with_computed_columns(
        docs,
        sanitize_text(text_col),
        "ids binary, decoded binary" if round_trip else "ids binary",
        encode_batch,
    )
    return encoded_df.withColumn(
        "n_tokens", (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    )


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode packed token ids to bytes, adding or replacing the ``decoded`` column.

    Null input decodes to empty bytes. The result is null if the input length is not a multiple of
    the id size, or if any id is out of vocabulary.
    """
    tokens = _build_token_array(read_ranks(ranks_path))
    packed_ids = coalesce(ids_col, lit(b""))
    return with_computed_columns(
        df,
        packed_ids,
        "decoded binary",
        lambda batch: {"decoded": _decode_hierarchically(batch, tokens)},
    )


class TreeEncoder:
    """Divide-and-conquer BPE encoder. Short halves and boundary windows recur often, so their encodings are cached."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._recent = find_newer_unicode_characters()
        self._halves: dict[bytes, Tokens] = {}
        self._windows: dict[Tokens, Tokens] = {}
        self._last_of_length: dict[int, tuple[bytes, Tokens]] = {}

    @cached_property
    def _tokens(self) -> list[bytes]:
        return _tokens_by_id(self._ranks)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return packed ids for each string. Tokens never span pre-tokens, so those boundaries need no re-encoding."""
        packed_ids = []
        for word in words:
            ids = []
            for pretoken in map(str.encode, self._matches(word)):
                ids += (
                    (self._ranks[pretoken],)
                    if pretoken in self._ranks
                    else self._reduce_halves(pretoken)
                )
            packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        self._last_of_length.clear()
        return packed_ids

    def reduce(self, data: bytes) -> Tokens:
        """Encode an arbitrary byte string into token ids."""
        if len(data) > _MAX_CACHE_KEY_LENGTH:
            # In a long run of one character, halves of equal length are identical, so cache the latest per length.
            if self._last_of_length.get(len(data), (None,))[0] != data:
                self._last_of_length[len(data)] = data, self._reduce_halves(data)
            return self._last_of_length[len(data)][1]
        tokens = self._halves.get(data)
        if tokens is None:
            tokens = (
                self._reduce_halves(data)
                if len(data) > 2
                else self._merge_by_rank(data)
            )
            _cache_tokens(self._halves, data, tokens)
        return tokens

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        A window around the boundary is re-encoded. If its outermost tokens are unchanged, they remain
        compatible with their neighbours outside the window, so no other tokens can change. Otherwise
        the window doubles on each side that changed and is re-encoded again.
        """
        if not left or not right:
            return left or right
        left_size = right_size = 1
        while True:
            window = left[-left_size:] + right[:right_size]
            reencoded = self._windows.get(window)
            if reencoded is None:
                reencoded = self._merge_by_rank(
                    b"".join([self._tokens[token] for token in window])
                )
                _cache_tokens(self._windows, window, reencoded)
            is_left_stable = reencoded[0] == window[0] or left_size >= len(left)
            is_right_stable = reencoded[-1] == window[-1] or right_size >= len(right)
            if is_left_stable and is_right_stable:
                return left[:-left_size] + reencoded + right[right_size:]
            left_size *= 1 if is_left_stable else 2
            right_size *= 1 if is_right_stable else 2

    def _matches(self, word: str) -> list[str]:
        if self._recent.isdisjoint(word):
            return _PRETOKENIZER_REGEX.findall(word)
        masked_word = "".join(
            "#" if character in self._recent else character for character in word
        )
        return [
            word[match.start() : match.end()]
            for match in _PRETOKENIZER_REGEX.finditer(masked_word)
        ]

    def _reduce_halves(self, data: bytes) -> Tokens:
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def _merge_by_rank(self, data: bytes) -> Tokens:
        """Encode a window by merging the lowest-rank adjacent pair, leftmost first, until no pair can be merged."""
        merge = (
            _merge_by_scanning
            if len(data) <= _MAX_LINEAR_SCAN_LENGTH
            else _merge_by_heap
        )
        return tuple(map(self._ranks.__getitem__, merge(data, self._ranks)))


def _merge_by_scanning(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    parts = list(map(_SINGLE_BYTES.__getitem__, data))
    get_rank = ranks.get
    pair_ranks = [
        *map(get_rank, map(add, parts, parts[1:]), repeat(_NO_RANK)),
        _NO_RANK,
    ]
    while (min_rank := min(pair_ranks)) != _NO_RANK:
        i = pair_ranks.index(min_rank)
        merged = parts[i] = parts[i] + parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = get_rank(parts[i - 1] + merged, _NO_RANK)
        if i + 1 < len(parts):
            pair_ranks[i] = get_rank(merged + parts[i + 1], _NO_RANK)
    return parts


def _merge_by_heap(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply the same merges as `_merge_by_scanning` in O(n log n), for long windows caused by runs of one character."""
    size = len(data)
    next_boundary = list(range(1, size + 2))
    prev_boundary = list(range(-1, size))
    merge_heap = [
        (ranks[data[i : i + 2]], i, i + 1, i + 2)
        for i in range(size - 1)
        if data[i : i + 2] in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if next_boundary[start] != middle or next_boundary[middle] != end:
            continue
        next_boundary[start], next_boundary[middle], prev_boundary[end] = end, -1, start
        for pair_start, pair_middle, pair_end in (
            (prev_boundary[start], start, end),
            (start, end, next_boundary[end]),
        ):
            if (
                pair_start >= 0
                and pair_end <= size
                and data[pair_start:pair_end] in ranks
            ):
                heapq.heappush(
                    merge_heap,
                    (
                        ranks[data[pair_start:pair_end]],
                        pair_start,
                        pair_middle,
                        pair_end,
                    ),
                )
    return [
        data[start : next_boundary[start]]
        for start in range(size)
        if next_boundary[start] > 0
    ]


def _cache_tokens(cache: dict, key: bytes | Tokens, tokens: Tokens) -> None:
    if len(cache) < _MAX_CACHE_ENTRIES and len(key) <= _MAX_CACHE_KEY_LENGTH:
        cache[key] = key if key == tokens else tokens


def _tokens_by_id(ranks: dict[bytes, int]) -> list[bytes | None]:
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _build_token_array(ranks: dict[bytes, int]) -> pa.Array:
    """Build the id-to-token lookup array, with a trailing null for ids beyond the vocabulary."""
    return pa.array([*_tokens_by_id(ranks), None], pa.large_binary())


def _decode_hierarchically(packed_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = get_binary_buffers(packed_ids)
    is_valid = np.diff(offsets) % TOKEN_ID_DTYPE.itemsize == 0
    ids = data[np.repeat(is_valid, np.diff(offsets))].view(TOKEN_ID_DTYPE)
    offsets = sizes_to_offsets(np.diff(offsets) * is_valid // TOKEN_ID_DTYPE.itemsize)
    nodes = tokens.take(np.minimum(ids, len(tokens) - 1))
    unknown_positions = np.flatnonzero(nodes.is_null().to_numpy(zero_copy_only=False))
    is_valid[np.searchsorted(offsets, unknown_positions, "right") - 1] = False

    # Concatenate adjacent nodes level by level until each row has a single root node.
    while (np.diff(offsets) != 1).any():
        parent_offsets = sizes_to_offsets(
            np.maximum(1, -(-np.diff(offsets) // _DECODING_FAN_IN))
        )
        row_indices = offsets_to_parent_indices(parent_offsets)
        first_child_indices = (
            offsets[row_indices]
            + (np.arange(len(row_indices)) - parent_offsets[row_indices])
            * _DECODING_FAN_IN
        )
        nodes = concat_by_offsets(nodes, np.append(first_child_indices, len(nodes)))
        offsets = parent_offsets
    return nodes.take(pa.array(np.arange(len(nodes)), mask=~is_valid))
