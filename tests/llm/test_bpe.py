import hashlib
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazeline.llm import bpe, jobs
from hazeline.llm.vocabulary import (
    SPLIT_PATTERN,
    WordwiseEncoder,
    unpack_token_ids,
    read_ranks,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    with_conflicting_columns,
)

RANKS_PATH = resolve_tokenizer_path(jobs.RANKS_FILE)
RANKS = read_ranks(RANKS_PATH)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*" \n\t\x1c\x85  '.-=01aestéß日😀", "  ", "'ll", "'re", "the", "ing"]
    )
).map("".join)
UNICODE_TEXT_STRATEGY = st.text(
    st.characters(max_codepoint=0x3100) | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder() -> WordwiseEncoder:
    return WordwiseEncoder(bpe.TreeEncoder(RANKS).encode_words)


def naive_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    tokens = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        i = min(merges)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tuple(ranks[token] for token in tokens)


def test_job_matches_tiktoken_and_round_trips(spark, corpus, corpus_dir, library):
    expected = []
    for row in corpus.to_pylist():
        text = row["text"] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert to_sorted_tuples(
        jobs.token_round_trip(spark, corpus_dir).collect()
    ) == to_sorted_tuples(expected)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY | UNICODE_TEXT_STRATEGY, min_size=1, max_size=3)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(library, encoder, texts):
    packed_ids = encoder(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids] == [
        library.encode_ordinary(text) for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab"), min_size=3, max_size=3),
)
def test_join_is_monoid_and_matches_naive_bpe_for_arbitrary_ranks(merges, chunks):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    tree_encoder = bpe.TreeEncoder(ranks)
    first, second, third = (tree_encoder.reduce(chunk.encode()) for chunk in chunks)
    expected = naive_bpe_encode("".join(chunks).encode(), ranks)
    assert (
        tree_encoder.join(tree_encoder.join(first, second), third)
        == tree_encoder.join(first, tree_encoder.join(second, third))
        == expected
    )
    assert tree_encoder.join((), first) == tree_encoder.join(first, ()) == first


def test_splitting_matches_tiktoken_for_new_unicode_letters_and_digits(
    library, encoder
):
    unassigned_chars = "".join(
        chr(codepoint)
        for codepoint in range(0x40000)
        if unicodedata.category(chr(codepoint)) == "Cn"
    )
    text = "".join(
        f" a{char}'s 1{char}.{char}'ll"
        for char in regex.findall(r"[\p{L}\p{N}]", unassigned_chars)[::7]
    )
    assert np.frombuffer(
        encoder(pa.array([text]))[0].as_py(), "<u4"
    ).tolist() == library.encode_ordinary(text)


def test_join_can_change_tokens_arbitrarily_far_from_chunk_boundary():
    tree_encoder = bpe.TreeEncoder({b"a": 0, b"aa": 1})
    assert (
        tree_encoder.join(tree_encoder.reduce(b"a"), tree_encoder.reduce(b"a" * 1001))
        == (1,) * 501
    )


def test_preserves_other_columns_and_unpacks_token_ids(spark, library):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "Hello, wörld"), (2, None)])
    )
    result_df = bpe.decode(bpe.encode(docs_df, RANKS_PATH), RANKS_PATH).withColumn(
        "ids", unpack_token_ids(col("ids"))
    )
    assert to_sorted_tuples(
        result_df.select("fields", "n_tokens", "ids", "decoded").collect()
    ) == to_sorted_tuples(
        [
            (
                "mine",
                5,
                library.encode_ordinary("Hello, wörld"),
                "Hello, wörld".encode(),
            ),
            ("mine", 0, [], b""),
        ]
    )
    assert bpe.decode(bpe.encode(docs_df.limit(0), RANKS_PATH), RANKS_PATH).count() == 0


def test_decode_returns_null_for_unknown_or_malformed_ids(spark):
    known_id, unknown_id = (
        np.array([token_id], "<u4").tobytes()
        for token_id in (RANKS[b"x"], 4_000_000_000)
    )
    packed_ids = [known_id, known_id + unknown_id, b"\x01", None, known_id * 5000]
    df = spark.createDataFrame(enumerate(packed_ids), "n int, ids binary")
    decoded_rows = bpe.decode(df.coalesce(1), RANKS_PATH).orderBy("n").collect()
    assert [row.decoded for row in decoded_rows] == [b"x", None, None, b"", b"x" * 5000]
