"""Quality filtering using two fixed rules and a decision list learned from labelled text statistics."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from hazeline.llm.decision_lists import DecisionList, learn_decision_list
from hazeline.llm.sampling import uniform_hash
from hazeline.llm.texts import (
    WHITESPACE,
    offsets_to_parent_indices,
    sanitize_text,
    with_computed_columns,
    split_into_words,
)
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 50_000

_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_digits": r"\p{Nd}",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"\P{L}",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)
# Ratio features available to the learned rules, as (numerator, denominator) columns.
RATIO_DEFINITIONS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the `COUNT_COLUMNS` and `RATIO_DEFINITIONS` columns for each full text, splitting words on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by a trigram that occurs more than once.
    All statistics are 0 for a null or empty text. They are computed per row, so duplicate rows are
    preserved. Existing columns with these names are replaced; other columns pass through.
    """
    with_counts = with_computed_columns(
        docs,
        sanitize_text(text),
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        _compute_text_counts,
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIO_DEFINITIONS.items()
    }
    return with_counts.withColumns(ratios)


def fails_base_rules() -> Column:
    """Return a predicate that is true for texts that are too short or too repetitive."""
    return expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )


def learn_quality_rules(
    statistics: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rules that reject rows labelled 0, training on at most ``max_rows`` rows that pass the base rules.

    Rows with a null label are ignored. The rest are deduplicated on features and label so that
    duplicates do not dominate training. No rules are learned unless both classes are present.
    """
    feature_columns = [*RATIO_DEFINITIONS, "n_words"]
    labelled = statistics.where(col(label).isNotNull() & ~fails_base_rules())
    labelled = labelled.select(
        *feature_columns, (col(label).cast("int") == 0).alias("is_poor")
    ).distinct()
    sample_hash = uniform_hash(*feature_columns)
    sample = (
        labelled.where(sample_hash < max_rows / max(labelled.count(), 1))
        .orderBy(sample_hash, "is_poor")
        .limit(max_rows)
    )
    sample = sample.toArrow().to_pandas()
    return learn_decision_list(
        sample[feature_columns], sample["is_poor"].to_numpy(bool)
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or replace ``base_failed``, ``rejected_by`` (the first learned rule that fires, or null) and ``kept``."""
    flagged = statistics.withColumns(
        {"base_failed": fails_base_rules(), "rejected_by": rules.fired_rule()}
    )
    return flagged.withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_into_words(texts)
    word_doc_idx = offsets_to_parent_indices(words.offsets)

    def count_per_doc(
        doc_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    char_counts = {
        name: pc.count_substring_regex(words.distinct, pattern)
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    char_counts["word_chars"] = pc.utf8_length(words.distinct)
    # Give each (document, word) pair its own id, so trigrams can be compared as integers without hash collisions.
    word_ids, distinct_doc_words = pd.factorize(
        word_doc_idx * len(words.distinct) + words.codes
    )

    raw_lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim(raw_lines.flatten(), WHITESPACE), "")
    lines = raw_lines.flatten().filter(has_word).dictionary_encode()
    line_doc_idx = pc.list_parent_indices(raw_lines).filter(has_word).to_numpy()
    is_duplicate = pd.Index(
        line_doc_idx * len(lines.dictionary) + lines.indices.to_numpy()
    ).duplicated()

    return {
        name: count_per_doc(word_doc_idx, counts.to_numpy()[words.codes])
        for name, counts in char_counts.items()
    } | {
        "n_words": np.diff(words.offsets),
        "n_lines": count_per_doc(line_doc_idx),
        "n_dup_lines": count_per_doc(line_doc_idx[is_duplicate]),
        "n_distinct_words": count_per_doc(
            distinct_doc_words // max(len(words.distinct), 1)
        ),
        "n_repeat_words": count_per_doc(
            word_doc_idx[_repeated_ngram_mask(word_ids, word_doc_idx)]
        ),
    }


def _repeated_ngram_mask(word_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    bigram_ids, _ = pd.factorize(
        word_ids[starts] * len(word_ids) + word_ids[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(bigram_ids * len(word_ids) + word_ids[starts + 2]).duplicated(
            keep=False
        )
    ]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[(repeated_starts[:, None] + np.arange(3)).ravel()] = True
    return is_covered
