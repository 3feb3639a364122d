import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import jobs, language
from hazeline.llm.lattice import Lattice, PieceTrie
from hazeline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

RANKS_PATH = resolve_tokenizer_path(jobs.MULTILINGUAL_RANKS_FILE)
PIECES = [b"a", b"b", b" ", b"ab", b"ba", b" a", b"abab", b" bab", b"  "]
TEXTS = ["a", "abab", " bab abab  ab", "bbb aab", ""]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(data[len(PIECES[piece_id]) :])
    ]


@pytest.fixture
def probabilities() -> np.ndarray:
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


def test_likelihood_sums_over_all_segmentations(probabilities):
    model = language.LanguageModel(PieceTrie(PIECES), ["x", "y"], np.log(probabilities))
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(text.encode())
        )
        for text in TEXTS
    ]
    np.testing.assert_allclose(model.log_likelihoods(pa.array(TEXTS)), np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior(probabilities):
    expected = np.zeros(len(PIECES))
    weights = np.array([1, 2, 3, 4])
    for text, weight in zip(TEXTS, weights):
        segmentations = enumerate_segmentations(text.encode())
        likelihoods = np.array(
            [math.prod(probabilities[piece_ids, 0]) for piece_ids in segmentations]
        )
        for piece_ids, posterior in zip(segmentations, likelihoods / likelihoods.sum()):
            np.add.at(expected, piece_ids, weight * posterior)
    lattice = Lattice(PieceTrie(PIECES), pa.array(TEXTS[:4]))
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probabilities[:, 0]), weights), expected
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus, corpus_dir):
    rows = jobs.document_languages(spark, corpus_dir).collect()
    docs_by_id = {row["doc_id"]: row for row in corpus.to_pylist()}
    assert Counter(row.doc_id for row in rows) == Counter(corpus["doc_id"].to_pylist())
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == docs_by_id[row.doc_id]["lang"]
        for row in rows
        if row.held_out and docs_by_id[row.doc_id]["lang"]
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) >= 0.98
    for row in rows:
        if row.doc_id is not None:
            assert (row.lang_pred == "und") != any(
                map(str.isalpha, docs_by_id[row.doc_id]["text"] or "")
            )


def test_ties_break_alphabetically_and_extra_columns_pass_through(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 50), "zz"),
            (2, generate_text(1, 50), "aa"),
            (3, "123", "digits"),
            (4, "word", None),
        ],
    )
    model = language.fit_language_model(
        with_conflicting_columns(docs_df), RANKS_PATH, iterations=1
    )
    assert model.languages == ["aa", "zz"]
    tied_model = language.LanguageModel(
        model.trie, model.languages, model.log_probabilities[:, [0, 0]]
    )
    scored_df = language.identify_languages(
        with_conflicting_columns(docs_df), tied_model
    ).select("lang_pred", "score", "fields")
    assert to_sorted_tuples(scored_df.collect()) == to_sorted_tuples(
        [("aa", 0.5, "mine")] * 3 + [("und", 0.0, "mine")]
    )


def test_language_is_undetermined_without_training_data(spark):
    model = language.fit_language_model(make_documents_df(spark, []), RANKS_PATH)
    assert language.identify_languages(
        make_documents_df(spark, [(1, "words")]), model
    ).first()[-2:] == ("und", 0)
    assert language.identify_languages(make_documents_df(spark, []), model).count() == 0
