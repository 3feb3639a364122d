"""Language identification with unigram models marginalised over all segmentations.

Each language has its own probability distribution over the pieces of a fixed public vocabulary,
fitted by expectation maximisation (Kudo, 2018). A text's likelihood is the sum over all of its
segmentations into pieces. Some byte pairs never occur within a piece, so the sum factorises exactly
over roughly word-sized chunks, and each distinct chunk is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazeline.llm.lattice import PieceTrie
from hazeline.llm.sampling import balanced_sample, uniform_hash
from hazeline.llm.texts import (
    split_into_chunks,
    offsets_to_parent_indices,
    slice_texts,
    sanitize_text,
    with_computed_columns,
)
from hazeline.llm.vocabulary import read_ranks
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 3_000
ITERATIONS = 3

_LETTER_PATTERN = r"\p{L}"
# Fraction of each language's probability mass spread uniformly, so that an unseen piece cannot zero its likelihood.
_SMOOTHING = 0.02
# Larger slices contain a higher share of duplicate chunks, which are scored only once.
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Piece log-probabilities, with one column for each of the sorted ``languages``."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each full text under each language."""
        chunks = split_into_chunks(texts, self.trie.is_cut)
        chunk_scores = np.empty((len(self.languages), len(chunks.distinct)))
        for chunk_slice, lattice in self.trie.lattices(
            chunks.distinct, len(self.languages)
        ):
            chunk_scores[:, chunk_slice] = lattice.log_likelihoods(
                self.log_probabilities
            ).T
        text_indices = offsets_to_parent_indices(chunks.offsets)
        return np.column_stack(
            [
                np.bincount(text_indices, scores[chunks.codes], len(texts))
                for scores in chunk_scores
            ]
        )


def fit_language_model(
    docs: DataFrame,
    ranks_path: str,
    label: str = "lang",
    text: str = "text",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit a model per label on a sample of about ``texts_per_language`` full texts, or on all if there are fewer.

    Rows with a null label or no letters are ignored, and duplicate texts count once.
    If no rows remain, the model has no languages.
    """
    labelled = docs.select(
        col(label).cast("string").alias("language"), sanitize_text(text).alias("text")
    )
    sample = balanced_sample(
        labelled, "language", lit(1), texts_per_language, uniform_hash("text")
    )
    trie = PieceTrie(read_ranks(ranks_path))
    chunks = sample.filter(col("text").rlike(_LETTER_PATTERN)).distinct()
    chunks = chunks.mapInArrow(
        partial(_count_chunks, trie.is_cut),
        "language string, chunk binary, weight bigint",
    )
    chunks = checkpoint_to_parquet(
        chunks.groupBy("language", "chunk").agg(F.sum("weight").alias("weight"))
    )

    languages = sorted(
        row.language for row in chunks.select("language").distinct().collect()
    )
    model = LanguageModel(
        trie, languages, np.full((trie.size, len(languages)), -np.log(trie.size))
    )
    for _ in range(iterations if languages else 0):
        expected_counts = chunks.mapInArrow(
            partial(_compute_expected_counts, model),
            "language int, piece bigint, count double",
        )
        totals = (
            expected_counts.groupBy("piece", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros_like(model.log_probabilities)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()
        probabilities = (1 - _SMOOTHING) * counts / counts.sum(
            axis=0
        ) + _SMOOTHING / trie.size
        model = LanguageModel(trie, languages, np.log(probabilities))
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its posterior under a uniform prior.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties are broken by language name. Rows are scored independently, so duplicates
    are preserved. Other columns pass through; existing ``lang_pred`` and ``score`` columns are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "lang_pred string, score double",
        partial(_predict, model),
        _SLICE_BYTES,
    )


def _predict(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    log_likelihoods = model.log_likelihoods(texts)
    posterior = 1 / np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    language_indices = np.where(
        has_letter, log_likelihoods.argmax(axis=1), len(model.languages)
    )
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(language_indices),
        "score": posterior * has_letter,
    }


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_chunks(
    is_cut: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        for texts in slice_texts(batch["text"]):
            distinct_chunks, codes, _ = split_into_chunks(texts, is_cut)
            columns = [
                pa.repeat(language, len(distinct_chunks)),
                distinct_chunks.cast(pa.binary()),
                np.bincount(codes),
            ]
            yield pa.record_batch(columns, ["language", "chunk", "weight"])


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.log_probabilities.shape[::-1])
    for language, batch in _group_by_language(batches):
        language_index = model.languages.index(language)
        weights = batch["weight"].to_numpy()
        for chunk_slice, lattice in model.trie.lattices(batch["chunk"]):
            counts[language_index] += lattice.expected_counts(
                model.log_probabilities[:, language_index], weights[chunk_slice]
            )
    language_indices, piece_ids = np.nonzero(counts)
    yield pa.record_batch(
        {
            "language": language_indices.astype(np.int32),
            "piece": piece_ids,
            "count": counts[language_indices, piece_ids],
        }
    )
