import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazeline.llm import jobs, neighbours
from tests.llm.corpora import to_sorted_tuples, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def recall_against_brute_force(rows, vectors: np.ndarray, k: int = 20) -> float:
    """Validate the scores and ranks of every 20th vector's matches and return the mean recall@k."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        matches = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert [row.score for row in matches] == pytest.approx(
            [scores[row.vec_id] for row in matches], rel=1e-12
        )
        recalls.append(
            np.isin([row.vec_id for row in matches], np.argsort(-scores)[:k]).mean()
        )
    return np.mean(recalls)


def test_job_meets_recall_target(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id")
    rows = jobs.nearest_vectors(spark, corpus_dir).collect()
    assert (
        recall_against_brute_force(rows, np.array(table["embedding"].to_pylist()))
        >= 0.9
    )


def test_unnormalized_vectors_in_skewed_clusters_need_few_probes(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 70))[rng.integers(-20, 40, 4000).clip(0)]
    vectors = (centres + rng.normal(size=centres.shape) / 2) * rng.uniform(
        0.7, 1.3, (4000, 1)
    )
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    index = neighbours.build_index(vectors_df, shard_vectors=100)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.quantiser.probes <= len(index.quantiser.centroids) / 2
    recall = recall_against_brute_force(
        neighbours.search(index, queries_df).collect(), vectors
    )
    assert recall >= 0.9
    assert neighbours.measure_recall(index, queries_df) == pytest.approx(recall)


def test_significance_test_prunes_distant_candidates_after_first_block():
    query = np.full((1, 64), 1 / 8, np.float32)
    candidates = np.repeat(query.T, 2, axis=1)
    candidates[:16, 0] += 0.1
    candidates[:, 1] += 0.05
    bounds = np.full((1, 2), 0.17, np.float32)
    assert neighbours.prune_candidate_pairs(
        query, candidates, bounds, neighbours.SIGNIFICANCE
    )[0].tolist() == [1]
    assert neighbours.prune_candidate_pairs(query, candidates, bounds, math.inf)[
        0
    ].tolist() == [0, 1]


def test_ties_break_by_smallest_id_and_invalid_rows_are_ignored(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [9.0, math.nan],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [(n, [1.0, 2.0]) for n in range(100, 160)] + [(7, [-1.0, 0.0])] * 2
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_embeddings)]
    rows = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    matches_df = neighbours.search(
        neighbours.build_index(rows, 3, shard_vectors=25),
        rows.filter("vec_id < 101"),
        3,
    )
    expected = [(100, rank, 100 + rank, 5.0) for rank in (1, 2, 3)] + [
        (7, rank, 99 + rank, -1.0) for rank in (1, 2, 3)
    ]
    assert to_sorted_tuples(matches_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    vectors_df = spark.createDataFrame(
        [(n, [n - 1.5, 1.0]) for n in range(count)], SCHEMA
    )
    assert neighbours.search(
        neighbours.build_index(vectors_df), vectors_df
    ).count() == count * (count - 1)
