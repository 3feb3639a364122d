"""The offensive words in this file are synthetic test data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import crf, jobs, toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grawlix", "Snarfblat", "snarfwit", "snarfnog"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.mark.parametrize("stay", [0.2, 1.0, 7.0])
def test_marginals_match_sum_over_all_tag_sequences(stay):
    offsets = np.cumsum([0, 0, 1, 9, 2, 0, 11, 10, 8, 11, 5, 12, 0])
    odds = np.exp(np.random.default_rng(1).normal(0, 2, offsets[-1]))
    token_marginals, transition_marginals = [], []
    for text_odds in np.split(odds, offsets[1:-1]):
        tags = np.array(list(product([0, 1], repeat=len(text_odds))), int)
        continues_span = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        weights = (text_odds**tags * stay**continues_span).prod(axis=1)
        token_marginals.extend(weights @ tags / weights.sum())
        transition_marginals.extend(weights @ continues_span / weights.sum())
    np.testing.assert_allclose(
        crf.compute_marginals(odds, offsets, stay),
        [token_marginals, transition_marginals],
        atol=1e-12,
    )


def test_crf_learns_tag_that_depends_on_previous_word():
    tokens = toxicity.tokenise(
        pa.array(["you grawlix face there", "a kind face there"] * 30)
    )[0]
    tagger = crf.fit_tagger(tokens, np.tile([0, 1, 1, 0, 0, 0, 0, 0], 30).astype(bool))
    assert tagger.marginals(tokens)[:8].round().tolist() == [0, 1, 1, 0, 0, 0, 0, 0]


def test_job_is_accurate_on_held_out_documents(spark, corpus, corpus_dir, labels):
    rows = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(corpus["doc_id"].to_pylist())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in held_out_rows
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= 0.8
    )


def test_spans_cover_only_toxic_words_despite_near_duplicate_training_data(spark):
    toxic_texts = [generate_toxic_text(seed) for seed in range(40)] + [
        f"{generate_toxic_text(0)} copy{n}" for n in range(40)
    ]
    rows = (
        list(
            enumerate(
                toxic_texts + [generate_text(seed, 80) for seed in range(100, 300)]
            )
        )
        + make_edge_case_rows()
    )
    label_rows = [(doc_id, int(text in toxic_texts)) for doc_id, text in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    train_df = with_conflicting_columns(make_documents_df(spark, rows))
    model = toxicity.fit_toxicity_model(
        train_df, spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    )

    text = "Ça 😀 va, “GRAWLIX snarfling”! kalo é snarfwit."
    non_toxic_text = " ".join(
        word for word in generate_toxic_text(0).split() if word not in INSULTS
    )
    test_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "é"), (2, text), (3, non_toxic_text), *make_edge_case_rows()]
        )
    )
    scored_rows = toxicity.score_toxicity(test_df, model).collect()
    flagged_rows = [row for row in scored_rows if row.predicted or row.spans]
    assert len(scored_rows) == test_df.count()
    assert [(row.doc_id, row.predicted, row.fields) for row in flagged_rows] == [
        (2, 1, "mine")
    ]
    assert [text[span.start : span.end] for span in flagged_rows[0].spans] == [
        "GRAWLIX snarfling",
        "snarfwit",
    ]


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, marks):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = toxicity.fit_toxicity_model(
        docs_df, spark.createDataFrame(marks, "doc_id bigint, toxic int")
    )
    assert [
        row.predicted for row in toxicity.score_toxicity(docs_df, model).collect()
    ] == [0, 0]
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).count() == 0
