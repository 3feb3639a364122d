import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hazeline.llm import jobs, packing
from hazeline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def validate_sequence_lengths(rows, capacity: int) -> list[int]:
    """Assert that every sequence is contiguous from offset 0 and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_job_splits_token_ids_and_packs_with_minimal_padding(spark, corpus, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected = []
    for row in corpus.to_pylist():
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        end_offsets = range(len(token_ids), 0, -1024)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )

    rows = jobs.packed_pieces(spark, corpus_dir).collect()
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    sequence_lengths = validate_sequence_lengths(rows, 1024)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 1024


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.pack_best_fit([5, 7, 3, 4, 2], 10) == (
        [0, 1, 1, 0, 4],
        [0, 0, 7, 5, 0],
    )


@pytest.mark.parametrize("longest", [12, 100])
def test_merging_underfilled_bins_halves_excess_bins_from_small_groups(spark, longest):
    rng = random.Random(longest)
    lengths = [rng.randint(1, longest) for _ in range(1500)]
    items_df = spark.createDataFrame(pa.table({"length": lengths})).coalesce(1)
    excess_bins = {}
    for min_fill_ratio in (0, packing.MIN_FILL_RATIO):
        rows = packing.pack_items(
            items_df, 200, items_per_group=50, fan_in=6, nearly_full=min_fill_ratio
        ).collect()
        assert sorted(row.length for row in rows) == sorted(lengths)
        excess_bins[min_fill_ratio] = len(
            validate_sequence_lengths(rows, 200)
        ) - math.ceil(sum(lengths) / 200)
    assert excess_bins[packing.MIN_FILL_RATIO] <= excess_bins[0] / 2


def test_items_over_half_capacity_each_get_their_own_bin(spark):
    rows = packing.pack_items(
        spark.range(300).selectExpr("6 AS length"), 10, items_per_group=20, fan_in=4
    ).collect()
    assert validate_sequence_lengths(rows, 10) == [6] * 300


def test_items_with_invalid_length_get_null_offset(spark):
    items_df = with_conflicting_columns(
        spark.createDataFrame([(None,), (-1,), (11,), (10,), (0,)], "length int")
    )
    packed_df = packing.pack_items(items_df, 10).select("length", "offset", "item")
    assert to_sorted_tuples(packed_df.collect()) == to_sorted_tuples(
        (n, 0 if n in (0, 10) else None, "mine") for n in (None, -1, 11, 10, 0)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sequences_preserve_all_document_tokens_in_order(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [generate_text(seed, 3 * seed) for seed in range(12)]
    docs_df = with_conflicting_columns(make_documents_df(spark, list(enumerate(texts))))
    pieces_df = packing.pack_items(
        packing.tokenize_into_pieces(docs_df, resolve_tokenizer_path(name), 32, 2), 32
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.build_training_sequences(pieces_df).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for row in pieces_df.orderBy("piece").collect():
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in enumerate(texts)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_items(
            jobs.build_document_pieces(make_documents_df(spark, [])), 1024
        ).count()
        == 0
    )
