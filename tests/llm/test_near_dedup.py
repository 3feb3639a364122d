import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hazeline.llm import jobs, near_dedup
from hazeline.llm.weighted_minhash import compute_minhash_signature
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def cluster_by_brute_force(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, class_id, class_size) for each row, clustering by all-pairs weighted Jaccard similarity."""
    shingle_counts = []
    for _, text in rows:
        words = (text or "").lower().encode().split()
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
    doc_frequency = Counter(
        shingle for shingles in shingle_counts for shingle in shingles
    )
    idf = {
        key: 2 - math.log(doc_count, len(rows))
        for key, doc_count in doc_frequency.items()
    }
    vectors = [
        {key: (1 + math.log(n)) * idf[key] for key, n in shingles.items()}
        for shingles in shingle_counts
    ]
    total_weights = [sum(vector.values()) for vector in vectors]
    shared_shingles = [
        {key for key in vector if doc_frequency[key] > 1} for vector in vectors
    ]

    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] == labels[b]:
            continue
        intersection = sum(
            min(vectors[a][key], vectors[b][key])
            for key in shared_shingles[a] & shared_shingles[b]
        )
        if intersection >= 0.8 * (total_weights[a] + total_weights[b] - intersection):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    }
    return [
        (
            row[0],
            min(set(ids_by_label[row_label]) - {None}, default=None),
            len(ids_by_label[row_label]),
        )
        for row, row_label in zip(rows, labels)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng.getrandbits(30), 1)
    return " ".join(words)


def test_job_matches_brute_force(spark, corpus, corpus_dir):
    expected = cluster_by_brute_force(
        [(row["doc_id"], row["text"]) for row in corpus.to_pylist()]
    )
    assert to_sorted_tuples(
        jobs.near_duplicates(spark, corpus_dir).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("bands, rows_per_band", [(25, 5), (8, 1)])
def test_finds_transitive_duplicates_in_skewed_buckets(spark, bands, rows_per_band):
    rng = random.Random(7)
    texts = [generate_text(1, 150), generate_text(2, 150)]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(1, 4), rng))
    rows = list(enumerate(texts + [texts[50]] * 100))
    config = near_dedup.SimilarityConfig(
        bands=bands, rows_per_band=rows_per_band, block_bytes=20_000
    )
    expected = cluster_by_brute_force(rows)
    assert 20 < len({class_id for _, class_id, _ in expected}) < 150
    assert to_sorted_tuples(
        near_dedup.find_duplicate_clusters(
            make_documents_df(spark, rows), config
        ).collect()
    ) == to_sorted_tuples(expected)


def test_copies_just_below_threshold_are_compared_only_when_they_share_edits(
    spark, monkeypatch
):
    rng = random.Random(8)
    original = generate_text(4, 150)
    outliers = [apply_random_edits(original, 4, rng) for _ in range(60)]
    spliced_texts = [
        " ".join(rng.choice(outliers).split()[:75] + rng.choice(outliers).split()[75:])
        for _ in range(60)
    ]
    rows = list(
        enumerate(
            [
                original,
                *outliers,
                *spliced_texts,
                *(apply_random_edits(original, 1, rng) for _ in range(200)),
            ]
        )
    )
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    assert to_sorted_tuples(
        near_dedup.find_duplicate_clusters(make_documents_df(spark, rows)).collect()
    ) == to_sorted_tuples(cluster_by_brute_force(rows))
    assert 0 < sum(pair_counts[1:]) < pair_counts[0]


@pytest.mark.parametrize("spread", [0.2, 1.0, 3.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**64, 300, np.uint64)
    weights_a = rng.uniform(1, 5, 300).astype(np.float32)
    weights_b = weights_a * np.exp(rng.uniform(-spread, spread, 300)).astype(np.float32)
    collisions = compute_minhash_signature(
        elements, weights_a, 8000
    ) == compute_minhash_signature(elements[20:], weights_b[20:], 8000)
    weights_b[:20] = 0
    assert collisions.mean() == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )


def test_keeps_one_row_per_cluster_with_skewed_cluster_sizes(spark):
    rng = random.Random(9)
    original = generate_text(3, 400)
    rows = [(n, apply_random_edits(original, 1, rng)) for n in range(50)]
    rows += [(n, generate_text(n, 60)) for n in range(50, 130)] + make_edge_case_rows()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    blank_rows = {(doc_id, text) for doc_id, text in rows if not (text or "").strip()}
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples({rows[0], *rows[50:]} - blank_rows | {(9_000, None)})


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.drop_near_duplicates(make_documents_df(spark, [])).count() == 0
