"""Load public tokenizer files, and encode texts with a per-word cache."""

import base64
import os
import string
import sys
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from hazeline.llm.texts import build_byte_mask, split_into_chunks, concat_by_offsets
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 400_000

# The possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_FINAL_BYTES = bytes(
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
)
_MAX_CACHED_WORD_LENGTH = 64
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level vocabulary from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no rank."
        )
    return ranks


@cache
def find_newer_unicode_characters() -> frozenset[str]:
    """Return the letters and digits newer than tiktoken's Unicode tables, which its patterns treat as symbols."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    letters_and_digits = regex.sub(_NON_ALPHANUMERIC_PATTERN + "+", "", all_characters)
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # With no merges, the encoding returns exactly the bytes that its pattern matches.
    symbol_filter = tiktoken.Encoding(
        "",
        pat_str=_NON_ALPHANUMERIC_PATTERN,
        mergeable_ranks=single_byte_ranks,
        special_tokens={},
    )
    return frozenset(bytes(symbol_filter.encode_ordinary(letters_and_digits)).decode())


def unpack_token_ids(ids: Column) -> Column:
    """Unpack token ids, which all operators store as little-endian unsigned 32-bit integers, into an array."""
    hex_ids = regexp_extract_all(F.hex(ids), lit(".{8}"), 0)
    big_endian = transform(
        hex_ids, lambda digits: regexp_replace(digits, "(..)(..)(..)(..)", "$4$3$2$1")
    )
    return transform(big_endian, lambda digits: conv(digits, 16, 10).cast("bigint"))


class WordwiseEncoder:
    """Encodes each distinct word once and concatenates the packed ids, for tokenizers that use `SPLIT_PATTERN`.

    Texts are split only at guaranteed match boundaries: before a space that is not preceded by
    whitespace, and between an ASCII letter and a following non-letter ASCII character.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        max_cached_words: int = MAX_CACHED_WORDS,
    ):
        is_letter = build_byte_mask(string.ascii_letters.encode())
        self._is_cut = np.outer(
            is_letter, build_byte_mask(bytes(range(128))) & ~is_letter
        )
        self._is_cut[~build_byte_mask(_WHITESPACE_FINAL_BYTES), ord(" ")] = True
        self._encode_words = encode_words
        self._cached_words = max_cached_words
        self._cache: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        chunks = split_into_chunks(texts, self._is_cut)
        words = chunks.distinct.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._cache.get, words))
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        for i, encoded in zip(
            cache_misses, self._encode_words([words[i].decode() for i in cache_misses])
        ):
            ids[i] = encoded
            if (
                len(self._cache) < self._cached_words
                and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._cache[words[i]] = encoded
        return concat_by_offsets(
            pa.array(ids, pa.large_binary()).take(chunks.codes), chunks.offsets
        )
