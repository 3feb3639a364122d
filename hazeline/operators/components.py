"""Connected components, for grouping transitively linked records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 2_000_000


def with_connected_component(
    df: DataFrame, node_column: str, edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Add a ``component`` id, shared by exactly those rows whose ``node_column`` ids are connected by ``edges`` (src, dst).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the smallest hash. Each pass removes a constant fraction of the nodes on average, so long paths
    take a logarithmic number of passes, and high-degree nodes only go through a pre-aggregated minimum
    and equi-joins. Once at most ``edges_per_task`` edges remain, a single task labels the rest of the graph.
    """
    edges = checkpoint_to_parquet(_to_undirected_edges(edges))
    contractions = []
    while edges.count() > (edges_per_task or EDGES_PER_TASK):
        contractions.append(
            checkpoint_to_parquet(
                _choose_contraction_labels(edges, seed=len(contractions))
            )
        )
        edges = checkpoint_to_parquet(
            _to_undirected_edges(
                _relabel(
                    _relabel(edges, "src", contractions[-1]), "dst", contractions[-1]
                )
            )
        )

    labels = checkpoint_to_parquet(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "_node bigint, _label bigint"
        )
    )
    for contraction in reversed(contractions):
        labels = checkpoint_to_parquet(_relabel(contraction, "_label", labels))
    return _relabel(df.withColumn("component", col(node_column)), "component", labels)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _choose_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS _node",
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS offer",
    )
    return candidates.groupBy("_node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS _label")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.selectExpr(f"_node AS {column}", "_label AS _new")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_new", column))
        .select(*df.columns)
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_idx = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    src, dst = endpoint_idx.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.RecordBatch.from_pydict({"_node": nodes, "_label": nodes[root]})
