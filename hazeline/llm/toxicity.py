"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

The CRF is trained on token labels. Usually only document labels are available, so token labels are
derived by weak supervision: a token in a toxic document is labelled toxic if its word or stem is
much more frequent in toxic documents than in others.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, octet_length

from hazeline.llm.crf import SpanTagger, fit_tagger, extract_token_features
from hazeline.llm.sampling import balanced_sample, uniform_hash
from hazeline.llm.texts import (
    ChunkedTexts,
    extract_marked_runs,
    splitmix64,
    offsets_to_parent_indices,
    get_binary_buffers,
    sanitize_text,
    hash_ngrams,
    with_computed_columns,
)
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

THRESHOLD = 0.3
SAMPLE_BYTES_PER_LABEL = 4 * 2**20

# Minimum frequency ratio (toxic to non-toxic) and log-likelihood ratio for a feature to mark tokens as toxic.
_MIN_ENRICHMENT = 10
_MIN_EVIDENCE = 10
_BYTES_PER_ROW = 100
_SKETCH_SIZE = 8
_RESULTS_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger, and a logistic regression that predicts the document label from its marginals."""

    tagger: SpanTagger
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    sample_bytes_per_label: int = SAMPLE_BYTES_PER_LABEL,
) -> ToxicityModel:
    """Fit the model on a random sample of whole labelled texts, up to ``sample_bytes_per_label`` per class.

    Null ids and labels are ignored. An id with several labels is toxic if any of them is toxic. Duplicates
    and near-duplicates count once. If either class is missing, every score is the toxic class prior.
    """
    labels = labels.where(col(label).isNotNull()).groupBy(col(doc_id).alias("id"))
    labels = labels.agg(bool_or(col(label).cast("int") != 0).alias("is_toxic"))
    texts = docs.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    sizes_df = texts.groupBy("id").agg(
        F.sum(octet_length("text") + _BYTES_PER_ROW).alias("size")
    )
    labelled_df = checkpoint_to_parquet(
        sizes_df.join(labels, "id").where(col("size") <= sample_bytes_per_label)
    )
    toxic_count, total_count = labelled_df.agg(count_if("is_toxic"), count("*")).first()

    sample_key = uniform_hash("id")
    candidates = (
        balanced_sample(
            labelled_df, "is_toxic", col("size"), sample_bytes_per_label, sample_key
        )
        .orderBy(sample_key)
        .toArrow()
    )
    cumulative_bytes = (
        candidates.select(["is_toxic", "size"])
        .to_pandas()
        .groupby("is_toxic")["size"]
        .cumsum()
        .to_numpy()
    )
    selected_df = docs.sparkSession.createDataFrame(
        candidates.filter(cumulative_bytes <= sample_bytes_per_label),
        labelled_df.schema,
    )
    sample = (
        texts.join(broadcast(selected_df), "id")
        .toArrow()
        .sort_by([("id", "ascending"), ("text", "ascending")])
    )
    return fit_on_texts(
        sample["text"].combine_chunks(),
        sample["is_toxic"].to_numpy(),
        (toxic_count + 0.1) / (total_count + 1),
    )


def fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, toxic_prior: float
) -> ToxicityModel:
    """Fit the model on an in-memory sample. ``toxic_prior`` is the fraction of toxic documents before sampling."""
    keep_mask = _deduplication_mask(tokenise(texts)[0])
    tokens = tokenise(texts.filter(keep_mask))[0]
    is_toxic = is_toxic[keep_mask]
    tagger = fit_tagger(tokens, _label_tokens(tokens, is_toxic))
    return ToxicityModel(
        tagger,
        _fit_logistic(
            _build_document_features(tokens, tagger.marginals(tokens)),
            is_toxic,
            toxic_prior,
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic), ``predicted`` (1 if score >= ``threshold``) and ``spans``.

    A span is a run of tokens with marginals of at least 0.5. It has a ``start`` and an exclusive ``end``
    in code points, and its maximum marginal as ``probability``. Null or empty text has no spans and is
    scored as a text without tokens. Rows are scored independently, so duplicate rows are preserved.
    Other columns pass through; existing columns with these three names are replaced.
    """
    scored_df = with_computed_columns(
        docs, sanitize_text(text), _RESULTS_SCHEMA, partial(score_texts, model)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def score_texts(
    model: ToxicityModel, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Return the toxicity score and toxic spans of each text."""
    tokens, starts, ends = tokenise(texts)
    marginals = model.tagger.marginals(tokens)

    flagged = np.flatnonzero(marginals >= 0.5)
    text_idx = np.searchsorted(tokens.offsets, flagged, "right") - 1
    span_first = np.flatnonzero(np.diff(flagged + text_idx, prepend=-2) > 1)
    span_last = np.append(span_first, len(flagged))[1:] - 1
    data, offsets = get_binary_buffers(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        text_starts = offsets[text_idx[span_first]]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )

    fields = [
        to_code_point_offsets(starts[flagged[span_first]]),
        to_code_point_offsets(ends[flagged[span_last]]),
    ]
    fields.append(np.maximum.reduceat(marginals[flagged], span_first))
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    span_offsets = np.searchsorted(
        text_idx[span_first], np.arange(len(texts) + 1)
    ).astype(np.int32)
    score = _sigmoid(_build_document_features(tokens, marginals) @ model.coefficients)
    return {"score": score, "spans": pa.ListArray.from_arrays(span_offsets, spans)}


def tokenise(texts: pa.Array) -> tuple[ChunkedTexts, np.ndarray, np.ndarray]:
    """Split texts on whitespace and punctuation, and return the tokens with their start and end byte offsets."""
    data, offsets = get_binary_buffers(texts)
    in_token = (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    # Exclude Latin-1 symbols and the blocks from General Punctuation to Dingbats, by UTF-8 lead byte and length.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_token[
            (np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)).ravel()
        ] = False
    return extract_marked_runs(data, offsets, in_token)


def _deduplication_mask(tokens: ChunkedTexts) -> np.ndarray:
    """Return a mask that is false for texts that share at least half of their MinHash sketch with earlier texts."""
    num_texts = len(tokens.offsets) - 1
    hashes, text_idx = hash_ngrams(tokens.codes, tokens.offsets, 3)
    match_counts = np.zeros(num_texts)
    for _ in range(_SKETCH_SIZE):
        hashes = splitmix64(hashes)
        min_hashes = ~np.arange(num_texts, dtype=np.uint64)
        np.minimum.at(min_hashes, text_idx, hashes)
        match_counts += pd.Index(min_hashes).duplicated()
    return match_counts < _SKETCH_SIZE / 2


def _label_tokens(tokens: ChunkedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Derive token labels from document labels.

    A word counts once per document, so repetition within one text cannot make it toxic. A stem's toxic
    count excludes its most frequent word, so one word cannot flag every word with the same prefix.
    """
    text_idx = offsets_to_parent_indices(tokens.offsets)
    words = pc.utf8_lower(tokens.distinct).dictionary_encode()
    codes = words.indices.to_numpy()[tokens.codes]
    vocab_size = len(words.dictionary)
    doc_idx, word_ids = np.divmod(
        pd.unique(text_idx * vocab_size + codes), max(vocab_size, 1)
    )
    doc_counts = np.stack(
        [
            np.bincount(word_ids[is_toxic[doc_idx] == label], minlength=vocab_size)
            for label in (True, False)
        ]
    )
    if not doc_counts.sum(axis=1).all():
        return np.zeros(len(text_idx), bool)

    def is_enriched(counts: np.ndarray) -> np.ndarray:
        lift = (
            counts
            / np.maximum(counts.sum(axis=0), 1)
            / (doc_counts.sum(axis=1, keepdims=True) / doc_counts.sum())
        )
        log_likelihood_ratio = (counts * np.log(np.where(counts > 0, lift, 1))).sum(
            axis=0
        )
        return (lift[0] >= _MIN_ENRICHMENT * lift[1]) & (
            log_likelihood_ratio >= _MIN_EVIDENCE
        )

    is_toxic_word = is_enriched(doc_counts)
    for prefixes in extract_token_features(words.dictionary)[1:]:
        stem_ids = prefixes.dictionary_encode().indices.fill_null(vocab_size).to_numpy()
        counts, max_word_counts = np.stack(
            [
                np.bincount(stem_ids, word_counts, vocab_size + 1)
                for word_counts in doc_counts
            ]
        ), np.zeros(vocab_size + 1)
        np.maximum.at(max_word_counts, stem_ids, doc_counts[0].astype(float))
        counts[0] -= max_word_counts
        is_toxic_word |= is_enriched(counts)[stem_ids] & (stem_ids < vocab_size)
    return is_toxic_word[codes] & is_toxic[text_idx]


def _build_document_features(tokens: ChunkedTexts, marginals: np.ndarray) -> np.ndarray:
    """Build the intercept, log expected toxic token count and log length features for each document.

    Length is included because longer texts have more toxic tokens by chance.
    """
    lengths = np.diff(tokens.offsets)
    expected_counts = np.bincount(
        offsets_to_parent_indices(tokens.offsets), marginals, len(lengths)
    )
    return np.column_stack(
        [np.ones(len(lengths)), np.log1p(expected_counts), np.log1p(lengths / 100)]
    )


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Fit a logistic regression by Newton's method with a weak L2 penalty, then correct the intercept to the true prior."""
    coefficients = np.zeros(features.shape[1])
    if is_toxic.any() and not is_toxic.all():
        ridge = 0.05 * np.eye(features.shape[1])
        for _ in range(30):
            predicted = _sigmoid(features @ coefficients)
            hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
            coefficients += np.linalg.solve(
                hessian, features.T @ (is_toxic - predicted) - ridge @ coefficients
            )
        coefficients[0] -= _logit(is_toxic.mean())
    coefficients[0] += _logit(toxic_prior)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))
