"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Shingles that occur in only one text are excluded from the MinHash signatures. This can only
increase the probability that similar texts share an LSH bucket, and a text with too little shared
weight cannot reach the threshold. Candidate pairs are verified against the full weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    octet_length,
    struct,
)

from hazeline.llm.sampling import uniform_hash
from hazeline.llm.shingles import (
    BLOCK_BYTES,
    PARITY_WORDS,
    build_shingle_vectors,
    unpack_shingles,
)
from hazeline.llm.texts import text_digest, unique_column_name, sanitize_text
from hazeline.llm.weighted_minhash import (
    compute_band_keys,
    compute_minhash_signature,
    weighted_overlap,
)
from hazeline.operators.components import with_connected_component
from hazeline.operators.joins import (
    skew_aware_join,
    materialize_keys,
    semi_join,
    anti_join,
    join_group_aggregates,
)
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

# Weights are float32, so allow for rounding error when a similarity equals the threshold.
_TOLERANCE = 1e-6
_PIVOT_GROWTH = 32
_MEMBER_COLUMNS = [
    "node",
    "total",
    "shared",
    "usual",
    "unusual_holders",
    "lightest",
    "parity",
]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. By default, a pair at the threshold shares a band with probability 0.99995."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    block_bytes: int = BLOCK_BYTES


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id with its cluster's minimum id (``class_id``) and row count (``class_size``).

    A cluster is a connected component of texts whose shingles, taken over the full text, have a
    weighted Jaccard similarity at or above the threshold. Words are split on ASCII whitespace and
    compared case-insensitively. A text with too few words for a shingle is treated as one shingle,
    so null, empty and blank texts form one cluster. Repeated rows count as exact duplicates.
    ``class_id`` is null only if every id in the cluster is null. Other columns are ignored, and
    empty input returns no rows.
    """
    members = _assign_clusters(docs, config, doc_id, text)
    return members.select(
        col("id").alias(doc_id), col("first.id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id per cluster (see `find_duplicate_clusters`), preserving all columns."""
    key_columns = [unique_column_name(docs, "id"), unique_column_name(docs, "digest")]
    duplicates = checkpoint_to_parquet(
        _assign_clusters(docs, config, doc_id, text)
        .filter("class_size > 1")
        .groupBy(col("id").alias(key_columns[0]), col("digest").alias(key_columns[1]))
        .agg(
            expr("bool_or(id <=> first.id AND digest = first.digest) AS is_first"),
            count("*").alias("rows"),
        )
        .filter("NOT is_first OR rows > 1")
    )
    docs = docs.withColumns(dict(zip(key_columns, (col(doc_id), text_digest(text)))))
    deduplicated = anti_join(docs, materialize_keys(duplicates.select(key_columns)))
    repeated_canonical_keys = duplicates.filter("is_first").select(key_columns)
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            semi_join(docs, materialize_keys(repeated_canonical_keys)).dropDuplicates(
                key_columns
            )
        )
    return deduplicated.drop(*key_columns)


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    texts = docs.select(
        col(doc_id).alias("id"),
        text_digest(text).alias("digest"),
        sanitize_text(text).alias("text"),
    )
    doc_metadata = checkpoint_to_parquet(
        texts.select("id", "digest", octet_length("text").alias("bytes"))
    )
    num_docs, text_bytes = doc_metadata.agg(count("*"), F.sum("bytes")).first()
    vectors = build_shingle_vectors(
        texts.drop("id"),
        num_docs,
        text_bytes or 0,
        config.shingle_words,
        config.threshold - _TOLERANCE,
        config.block_bytes,
    )
    vectors = checkpoint_to_parquet(vectors)
    edges = _find_verified_edges(vectors, config)

    components = with_connected_component(
        vectors.select("node", "digest"), "node", edges
    )
    cluster_key = coalesce(col("component").cast("string").cast("binary"), "digest")
    members = doc_metadata.join(components, "digest", "left").select(
        "id", "digest", cluster_key.alias("class")
    )
    canonical_doc = F.min(struct(isnull("id").alias("has_no_id"), "id", "digest"))
    clusters = members.groupBy("class").agg(
        canonical_doc.alias("first"), count("*").alias("class_size")
    )
    return members.join(checkpoint_to_parquet(clusters), "class")


def _find_verified_edges(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return enough verified edges to give the same components as verifying all pairs in each LSH bucket.

    Members are first compared with their bucket's pivot, the member with the lowest ``rarity``.
    While a bucket still spans several components, a growing number of members outside its largest
    component become pivots and are compared with the members of other components. A group of
    duplicates therefore costs one comparison per member, with no loss of recall.
    """
    threshold = config.threshold - _TOLERANCE
    sketches = checkpoint_to_parquet(
        vectors.select(
            *_MEMBER_COLUMNS, "rarity", _compute_lsh_buckets(config).alias("buckets")
        )
    )
    members = sketches.withColumn("bucket", explode("buckets")).drop("buckets")

    initial_pivot = F.min(struct("rarity", *_MEMBER_COLUMNS))
    pivots = (
        members.groupBy("bucket")
        .agg(initial_pivot.alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = checkpoint_to_parquet(
        join_group_aggregates(members, pivots, ["bucket"]).filter("node != pivot.node")
    )
    edges = _verified(members, vectors, threshold)

    members = _filter_unresolved_buckets(members.filter("size > 2"), edges)
    if members.isEmpty():
        return edges
    members = checkpoint_to_parquet(_separate_outliers(members, vectors, threshold))
    pivot_quota = _PIVOT_GROWTH
    while not members.isEmpty():
        members = _filter_unresolved_buckets(members, edges)
        if members.isEmpty():
            break
        is_pivot = (col("component") != col("largest")) & (
            uniform_hash("node") * col("outsiders") < pivot_quota
        )
        pivots = members.filter(is_pivot).select(
            "bucket", struct(*_MEMBER_COLUMNS, "component").alias("pivot")
        )
        pairs = skew_aware_join(members, pivots, ["bucket"], ["node"]).filter(
            "component != pivot.component"
        )
        edges = edges.unionByName(_verified(pairs, vectors, threshold))
        members = members.filter(~is_pivot & (col("outsiders") > pivot_quota))
        pivot_quota = pivot_quota * _PIVOT_GROWTH
    return edges


def _filter_unresolved_buckets(members: DataFrame, edges: DataFrame) -> DataFrame:
    members = checkpoint_to_parquet(
        with_connected_component(
            members.select("bucket", *_MEMBER_COLUMNS), "node", edges
        )
    )
    weight_exprs = {
        "least_total": col("total"),
        "least_unshared": col("total") - col("shared"),
    }
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            count("*").alias("size"),
            *(F.min(weight).alias(name) for name, weight in weight_exprs.items()),
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "component"))["component"].alias("largest"),
            F.sum("size").alias("members"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
            *(F.min(name).alias(name) for name in weight_exprs),
        )
        .filter("outsiders > 0")
    )
    return checkpoint_to_parquet(
        join_group_aggregates(members, unresolved_buckets, ["bucket"])
    )


def _separate_outliers(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Move outliers from their LSH bucket into buckets keyed by their rare (``unusual``) shingles.

    An outlier lies outside its bucket's largest component and cannot reach the threshold with any
    member on common (``usual``) shingles alone. Edited copies just below the threshold would
    otherwise each be compared with their whole group. Any match must share one of their rare
    shingles, so those become the bucket keys whenever that gives smaller buckets.
    """
    min_union_weight = col("total") + greatest(
        col("least_total") - col("usual"), "least_unshared"
    )
    needs_rare_shingle = col("usual") < threshold * min_union_weight
    is_outlier = needs_rare_shingle & expr(
        "component != largest AND unusual_holders < members"
    )
    outliers = vectors.join(members.filter(is_outlier), "node", "left_semi")
    bucket_keys = materialize_keys(
        outliers.select(explode(unpack_shingles("unusual")).alias("bucket"))
    )
    postings = vectors.select(
        explode(unpack_shingles("shingles")).alias("bucket"), *_MEMBER_COLUMNS
    )
    return (
        members.filter(~is_outlier)
        .select(postings.columns)
        .union(postings.join(bucket_keys, "bucket", "left_semi"))
    )


def _verified(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the (member, ``pivot``) pairs whose similarity reaches the threshold.

    Two exact upper bounds on the overlap prune pairs before the vectors are joined: the overlap
    cannot exceed the smaller shared weight, and each differing parity bit implies a shingle that
    occurs in only one of the two texts.
    """

    def reaches_threshold(overlap: Column) -> Column:
        return overlap >= threshold * (col("both") - overlap)

    pairs = pairs.withColumn("both", col("total") + col("pivot.total"))
    hamming_distance_sql = " + ".join(
        f"bit_count(parity[{word}] ^ pivot.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    parity_bound = expr(
        f"(shared + pivot.shared - double({hamming_distance_sql}) * least(lightest, pivot.lightest)) / 2"
    )
    pairs = pairs.filter(
        reaches_threshold(least("shared", "pivot.shared", parity_bound))
    )
    pairs = pairs.selectExpr("pivot.node AS src", "node AS dst", "both").distinct()
    for side in ("src", "dst"):
        side_vectors = vectors.selectExpr(
            f"node AS {side}", f"shingles AS {side}_set", f"weights AS {side}_weights"
        )
        pairs = pairs.join(side_vectors, side)
    overlap = arrow_udf(_compute_overlaps, "double")(
        "src_set", "src_weights", "dst_set", "dst_weights"
    )
    return checkpoint_to_parquet(
        pairs.select("src", "dst", reaches_threshold(overlap).alias("is_link"))
    ).filter("is_link")


def _unpack_weighted_sets(
    shingles: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for packed_set, packed_weights in zip(shingles, weights):
        yield np.frombuffer(packed_set.as_py(), np.uint64), np.frombuffer(
            packed_weights.as_py(), np.float32
        )


def _compute_lsh_buckets(config: SimilarityConfig) -> Column:
    bands = config.bands
    num_hashes = config.bands * config.rows_per_band

    def compute_buckets(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        signatures = (
            compute_minhash_signature(*weighted_set, num_hashes)
            for weighted_set in _unpack_weighted_sets(shingles, weights)
        )
        return pa.array(
            [compute_band_keys(signature, bands) for signature in signatures],
            pa.list_(pa.int64()),
        )

    return arrow_udf(compute_buckets, "array<bigint>")("shingles", "weights")


def _compute_overlaps(
    first: pa.Array, first_weights: pa.Array, second: pa.Array, second_weights: pa.Array
) -> pa.Array:
    pairs = zip(
        _unpack_weighted_sets(first, first_weights),
        _unpack_weighted_sets(second, second_weights),
    )
    return pa.array(
        [weighted_overlap(*left, *right) for left, right in pairs], pa.float64()
    )
