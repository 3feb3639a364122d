"""Maximum inner product search using an inverted file (IVF) index with adaptive dimension sampling.

Vectors are normalized, randomly rotated and stored in column blocks. The squared distance over the
first d of D rotated dimensions, scaled by D / d, estimates the full squared distance, so after each
block a hypothesis test prunes candidates that are very unlikely to match (Gao and Long, 2023). The
remaining candidates are scored exactly on the original vectors.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from hazeline.llm.sampling import uniform_hash
from hazeline.llm.texts import sizes_to_offsets
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLE_SIZE = 20_000
TARGET_RECALL = 0.97
# Prune a candidate when its estimated distance exceeds the bound by this multiple of the estimate's error scale.
SIGNIFICANCE = 2.1

BLOCK_DIMENSIONS = 16
SEGMENT_VECTORS = 512
SHARD_VECTORS = 8_192
QUERIES_PER_TILE = 1_024

_SAMPLE_ROWS_PER_LIST = 20
_CALIBRATION_QUERIES = 500
_PAIR_BATCH_SIZE = 4_096
# Upper bound on the float32 rounding error in a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
_SEGMENTS_SCHEMA = "shard bigint, list int, ids binary, vectors binary, columns binary"
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Quantiser:
    """IVF coarse quantiser: the rotation matrix, list centroids in rotated space, and lists probed per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def nearest_lists(self, num_lists: int) -> Column:
        """Return the ids of the ``num_lists`` inverted lists nearest to each ``vector``."""

        def find_nearest(vectors: pa.Array) -> pa.Array:
            list_ids = _find_nearest_lists(
                _normalize_and_rotate(_to_matrix(vectors), self.rotation),
                self.centroids,
                num_lists,
            )
            return pa.FixedSizeListArray.from_arrays(
                list_ids.ravel(), list_ids.shape[1]
            ).cast(pa.list_(pa.int32()))

        return arrow_udf(find_nearest, "array<int>")("vector")


@dataclass(frozen=True)
class VectorIndex:
    """IVF index stored as single-list segments. List ``i`` spans the inclusive shard range ``shard_ranges[i]``."""

    quantiser: Quantiser
    segments: DataFrame
    shard_ranges: list[list[int]]


def build_index(
    df: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    sample_size: int = SAMPLE_SIZE,
    target_recall: float = TARGET_RECALL,
    shard_vectors: int = SHARD_VECTORS,
) -> VectorIndex:
    """Index all valid vectors, fitting the centroids and probe count on at most ``sample_size`` of them.

    A row is skipped if its id is null, or if its vector is null, is all zeros, does not have the
    most common dimension, or contains a null or non-finite component. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored. Large lists are split
    across as many shards as needed.
    """
    vectors = _select_valid_vectors(df, vec_id, embedding)
    most_common_size = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimension, num_vectors = most_common_size or (1, 0)
    vectors = vectors.filter(F.size("vector") == dimension)
    sample_hash = uniform_hash("id")
    sample = (
        vectors.filter(sample_hash * num_vectors < sample_size)
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()["vector"]
    )
    quantiser = _fit_quantiser(
        _to_matrix(sample) if len(sample) else np.ones((1, dimension)),
        num_vectors,
        k,
        target_recall,
    )

    assigned = checkpoint_to_parquet(
        vectors.withColumn("list", quantiser.nearest_lists(1)[0])
    )
    list_sizes = np.zeros(len(quantiser.centroids), np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        list_sizes[list_id] = size
    list_offsets = sizes_to_offsets(list_sizes)
    position = lit(list_offsets.tolist())[col("list")] + pmod(
        xxhash64("id"), lit(list_sizes.tolist())[col("list")]
    )
    sharded = assigned.withColumns(
        {
            "shard": floor(position / shard_vectors),
            "segment": floor(position / SEGMENT_VECTORS),
        }
    )

    def to_segment(members: pa.Table) -> pa.Table:
        return _build_segment(members, quantiser.rotation)

    segments = checkpoint_to_parquet(
        sharded.groupBy("shard", "list", "segment").applyInArrow(
            to_segment, _SEGMENTS_SCHEMA
        )
    )
    shard_ranges = (
        np.column_stack(
            [list_offsets[:-1], np.maximum(list_offsets[:-1], list_offsets[1:] - 1)]
        )
        // shard_vectors
    )
    return VectorIndex(quantiser, segments, shard_ranges.tolist())


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ties are broken by the
    smaller id, and the vector with the query's own id is excluded. Queries are validated as in
    `build_index`; invalid queries and an empty index produce no rows.
    """
    quantiser = index.quantiser
    queries = _select_valid_vectors(queries, vec_id, embedding).filter(
        F.size("vector") == len(quantiser.rotation)
    )
    queries = checkpoint_to_parquet(
        queries.withColumn("lists", quantiser.nearest_lists(quantiser.probes))
    )
    first_shard, last_shard = (lit(list(bounds)) for bounds in zip(*index.shard_ranges))
    shards = flatten(
        transform(
            "lists", lambda list_id: sequence(first_shard[list_id], last_shard[list_id])
        )
    )
    routed_queries = queries.withColumn(
        "shard", explode(array_distinct(shards).cast("array<bigint>"))
    )

    # Split each shard's queries into tiles, so that a task scans one shard for one tile even under heavy skew.
    tile_counts = checkpoint_to_parquet(
        routed_queries.groupBy("shard").agg(
            ceil(count("*") / QUERIES_PER_TILE).alias("tiles")
        )
    )
    routed_queries = routed_queries.join(tile_counts, "shard").withColumn(
        "tile", pmod(xxhash64("id"), "tiles")
    )
    segments = index.segments.join(
        tile_counts.selectExpr("shard", "explode(sequence(0L, tiles - 1)) AS tile"),
        "shard",
    )

    def scan(query_tile: pa.Table, shard: pa.Table) -> pa.Table:
        return _scan_shard(query_tile, shard, quantiser, k, significance)

    matches = (
        routed_queries.groupBy("shard", "tile")
        .cogroup(segments.groupBy("shard", "tile"))
        .applyInArrow(scan, _MATCHES_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 20, **column_names: str
) -> float:
    """Return the recall@k of `search`, measured against an exhaustive scan of all lists with pruning disabled."""
    exhaustive_index = replace(
        index, quantiser=replace(index.quantiser, probes=len(index.quantiser.centroids))
    )
    ground_truth = search(
        exhaustive_index, queries, k, significance=math.inf, **column_names
    ).select("query_id", "vec_id")
    joined = ground_truth.join(
        search(index, queries, k, **column_names), ground_truth.columns, "left"
    )
    return joined.select(
        coalesce(avg(col("rank").isNotNull().cast("int")), lit(1.0))
    ).first()[0]


def prune_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, bounds: np.ndarray, significance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may be within their bound, as flat indices into ``bounds``, and their squared distances.

    ``queries`` has one unit vector per row, and ``candidates`` has one per column.
    """
    dimension, num_candidates = candidates.shape
    pairs = np.arange(bounds.size)
    distances = np.zeros(bounds.size, np.float32)
    bounds = bounds.ravel()
    for start in range(0, dimension, BLOCK_DIMENSIONS):
        end = min(start + BLOCK_DIMENSIONS, dimension)
        left = queries[:, start:end]
        right = candidates[start:end]
        # While many pairs remain, a dense matrix product is cheaper than gathering each pair.
        if len(pairs) * BLOCK_DIMENSIONS > len(queries) * num_candidates:
            distances += (
                (left**2).sum(axis=1)[:, None]
                + (right**2).sum(axis=0)
                - 2 * left @ right
            ).ravel()[pairs]
        else:
            distances += (
                (left[pairs // num_candidates] - right.T[pairs % num_candidates]) ** 2
            ).sum(axis=1)
        scale_factor = max(
            1.0, dimension / end / (1 + significance / math.sqrt(end)) ** 2
        )
        within_bound = distances * scale_factor <= bounds
        pairs = pairs[within_bound]
        distances = distances[within_bound]
        bounds = bounds[within_bound]
    return pairs, distances


def _select_valid_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    vectors = df.select(
        col(vec_id).cast("bigint"), col(embedding).cast("array<double>")
    ).toDF("id", "vector")
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    return checkpoint_to_parquet(
        vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _normalize_and_rotate(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (vectors / _compute_norms(vectors)[:, None] @ rotation).astype(np.float32)


def _find_nearest_lists(
    unit_vectors: np.ndarray, centroids: np.ndarray, num_lists: int
) -> np.ndarray:
    similarities = unit_vectors @ centroids.T
    return (
        similarities.argmax(axis=1)[:, None]
        if num_lists == 1
        else np.argsort(-similarities, axis=1, kind="stable")[:, :num_lists]
    )


def _fit_quantiser(
    sample: np.ndarray, num_vectors: int, k: int, target_recall: float
) -> Quantiser:
    """Run spherical k-means on half of the sample, and tune the probe count to ``target_recall`` on the other half."""
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(sample.shape[1],) * 2)
    )[0]
    train = _normalize_and_rotate(sample[::2], rotation)
    holdout = sample[1::2]
    centroids = train[
        : max(1, min(math.isqrt(num_vectors), len(train) // _SAMPLE_ROWS_PER_LIST))
    ]
    for _ in range(10):
        sums = centroids * np.float32(1e-3)
        np.add.at(sums, _find_nearest_lists(train, centroids, 1)[:, 0], train)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    if len(holdout) <= k:
        return Quantiser(rotation, centroids, len(centroids))

    unit_vectors = _normalize_and_rotate(holdout, rotation)
    scores = holdout[:_CALIBRATION_QUERIES] @ holdout.T
    np.fill_diagonal(scores, -np.inf)
    neighbour_lists = _find_nearest_lists(unit_vectors, centroids, 1)[
        np.argpartition(-scores, k - 1)[:, :k], 0
    ]
    probe_ranks = np.argsort(
        _find_nearest_lists(
            unit_vectors[:_CALIBRATION_QUERIES], centroids, len(centroids)
        )
    )
    required_probes = np.take_along_axis(probe_ranks, neighbour_lists, axis=1) + 1
    return Quantiser(
        rotation, centroids, math.ceil(np.quantile(required_probes, target_recall))
    )


def _build_segment(members: pa.Table, rotation: np.ndarray) -> pa.Table:
    vectors = _to_matrix(members["vector"])
    arrays = {
        "ids": members["id"].to_numpy(),
        "vectors": vectors,
        "columns": _normalize_and_rotate(vectors, rotation).T,
    }
    key_columns = {name: members[name][:1] for name in ("shard", "list")}
    return pa.table(
        key_columns | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _scan_shard(
    query_tile: pa.Table,
    shard: pa.Table,
    quantiser: Quantiser,
    k: int,
    significance: float,
) -> pa.Table:
    query_ids = query_tile["id"].to_numpy()
    queries = _to_matrix(query_tile["vector"])
    query_norms = _compute_norms(queries)
    unit_queries = _normalize_and_rotate(queries, quantiser.rotation)
    is_probed = np.zeros((len(queries), len(quantiser.centroids)), bool)
    np.put_along_axis(is_probed, _to_matrix(query_tile["lists"]), True, axis=1)

    top_k = _TopKMatches(len(queries), k)
    for segment in shard.sort_by(
        [("list", "ascending"), ("ids", "ascending")]
    ).to_pylist():
        active = np.flatnonzero(is_probed[:, segment["list"]])
        ids = np.frombuffer(segment["ids"], np.int64)
        vectors = np.frombuffer(segment["vectors"]).reshape(len(ids), -1)
        candidates = np.frombuffer(segment["columns"], np.float32).reshape(-1, len(ids))

        # Convert each query's score threshold to the equivalent bound on squared distance between unit vectors.
        norm_products = np.outer(query_norms[active], _compute_norms(vectors))
        bounds = (2 - 2 * top_k.to_beat[active, None] / norm_products).clip(
            -1, 1e9
        ).astype(np.float32) + _ROUNDING_TOLERANCE
        bounds[query_ids[active, None] == ids] = -1
        pairs, distances = prune_candidate_pairs(
            unit_queries[active], candidates, bounds, significance
        )
        query_idx, vector_idx = np.divmod(
            _select_top_k_candidates(pairs, distances, norm_products, k), len(ids)
        )
        top_k.offer(
            active[query_idx],
            ids[vector_idx],
            _compute_inner_products(queries, active[query_idx], vectors, vector_idx),
        )
    return pa.table(
        {
            "query_id": query_ids[top_k.queries],
            "vec_id": top_k.ids,
            "score": top_k.scores,
        }
    )


def _select_top_k_candidates(
    pairs: np.ndarray, distances: np.ndarray, norm_products: np.ndarray, k: int
) -> np.ndarray:
    """Return the pairs that could be in their query's top ``k`` for the segment, allowing for rounding error."""
    if norm_products.shape[1] <= k:
        return pairs
    lower_bounds = np.full(norm_products.shape, -np.inf)
    lower_bounds.ravel()[pairs] = (
        1 - distances / 2 - _ROUNDING_TOLERANCE
    ) * norm_products.ravel()[pairs]
    upper_bounds = (1 - distances / 2 + _ROUNDING_TOLERANCE) * norm_products.ravel()[
        pairs
    ]
    return pairs[
        upper_bounds
        >= np.partition(lower_bounds, -k, axis=1)[pairs // norm_products.shape[1], -k]
    ]


def _compute_inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing left to right so that equal vectors score equally wherever they are stored."""
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = (queries[query_idx[batch]] * vectors[vector_idx[batch]]).cumsum(
            axis=1
        )[:, -1]
    return scores


class _TopKMatches:
    """Tracks each query's running top ``k`` matches and the minimum score a new candidate must reach."""

    def __init__(self, num_queries: int, k: int):
        self.k = k
        self.to_beat = np.full(num_queries, -np.inf)
        self.queries = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query_idx, ids, scores = map(
            np.concatenate,
            ((self.queries, query_idx), (self.ids, ids), (self.scores, scores)),
        )
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[rank < self.k]
        kth_idx = order[rank == self.k - 1]
        self.queries, self.ids, self.scores = (
            query_idx[top_k_idx],
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.to_beat[query_idx[kth_idx]] = scores[kth_idx]
