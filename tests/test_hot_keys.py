"""Force the code paths for large or skewed data on small inputs and compare them with brute-force results."""

import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, expr, median, row_number, spark_partition_id

from hazeline import runtime
from hazeline.operators import dashboards, joins, proximity, ranking
from hazeline.operators.components import with_connected_component
from hazeline.plans.geography import (
    monitoring_areas,
    nearest_points,
    smog_events,
    station_identities,
)
from hazeline.plans.modelling import city_hour
from hazeline.plans.serving import aqi_as_of_request, state_map, station_trend
from hazeline.sources.inputs import DASHBOARD_REQUESTS, STATION_READINGS
from hazeline.sources.tables import POINT_COLUMNS
from tests.building import (
    append_input_rows,
    at_hour,
    to_decimal_degrees,
    make_dataframe,
    make_reading,
)
from tests.comparing import assert_same_rows, run_reference_sql

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def groups(member_label_pairs) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in member_label_pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0 and some have a null key."""
    key_expr = "if(id % 3 = 0, 0, nullif(id % 17, 5)) AS key"
    value_expr = "id * 7919 % 101 AS value"
    return spark.range(3000).selectExpr("id", key_expr, value_expr)


def test_row_numbers_are_consecutive_across_range_partitions(skewed, configure):
    configure(NO_COALESCE_OR_BROADCAST_CONF)
    order_by = [desc("value"), "id"]
    expected_df = skewed.withColumn(
        "position", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(ranking.with_row_number(skewed, ["key"], order_by), expected_df)
    assert (
        ranking.with_row_number(skewed, [], ["id"])
        .filter("position != id + 1")
        .isEmpty()
    )


def test_quantiles_are_exact_across_range_partitions(skewed, configure):
    configure(NO_COALESCE_OR_BROADCAST_CONF)
    grouped_counts = ranking.compute_cumulative_counts(skewed, ["key"]).groupBy("key")
    expected_aggs = median("value").alias("median"), expr(
        "percentile_disc(0.75) WITHIN GROUP (ORDER BY value) AS p75"
    )
    assert_same_rows(
        grouped_counts.agg(
            ranking.median_of_distribution().alias("median"),
            ranking.percentile_of_distribution(75).alias("p75"),
        ),
        skewed.groupBy("key").agg(*expected_aggs),
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(skewed, configure):
    configure(NO_COALESCE_OR_BROADCAST_CONF)
    right_df = skewed.filter("id < 900").selectExpr("key", "id AS other")
    salted_df = joins.skew_aware_join(skewed, right_df, ["key"], spread_by=["id"])
    assert_same_rows(salted_df, skewed.join(right_df, "key"))
    hot_key_partitions_df = (
        salted_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
    )
    assert hot_key_partitions_df.count() >= 4


def test_group_aggregate_join_splits_skewed_partition(skewed, configure):
    configure(
        NO_COALESCE_OR_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert "skew=true" in get_executed_plan(
        joins.join_group_aggregates(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_keys_are_broadcast_only_within_size_limit(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    keys_df = skewed.filter("id < 30").select("key")
    broadcast_df, shuffled_df = (
        joins.semi_join(skewed, joins.materialize_keys(keys_df, max_bytes))
        for max_bytes in (10_000, 100)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)

    configure(NO_COALESCE_OR_BROADCAST_CONF)
    assert "Broadcast" not in get_executed_plan(
        joins.semi_join(skewed, joins.materialize_keys(keys_df))
    )


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_of_paths_stars_and_isolated_nodes(spark, links_per_task):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 600)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], neighbor) for neighbor in nodes[200:400]),
    ]
    edges += [*zip(nodes[400:550:2], nodes[401:550:2])] * 2
    nodes_df = make_dataframe(spark, "node bigint", [(node,) for node in nodes])
    components_df = with_connected_component(
        nodes_df,
        "node",
        make_dataframe(spark, "src bigint, dst bigint", edges),
        links_per_task,
    )
    assert groups(components_df.collect()) == find_connected_components(nodes, edges)


def test_city_with_many_tied_anchor_locations_spans_multiple_partitions(
    spark, configure
):
    configure(NO_COALESCE_OR_BROADCAST_CONF)
    city_exprs = ["'Testland' AS country", "'Test State' AS state", "'Alpha' AS city"]
    locations_df = spark.range(500).selectExpr(
        *city_exprs,
        "id AS station",
        "1 AS location_pk",
        "0 AS latitude",
        "0 AS longitude",
    )
    daily_df = spark.range(40).selectExpr(
        *city_exprs, "date_from_unix_date(int(id)) AS measurement_date", "50 AS aqi"
    )
    partition_counts = (
        dashboards.build_state_maps(daily_df, locations_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 20_000
        and max(count for _, count in partition_counts) <= 10_000
    )


def test_nearest_points_prunes_candidate_pairs_in_sub_metre_cluster(spark, tmp_path):
    grid_indices = random.Random(5).sample(range(70 * 70), 2500)
    points = [
        (12.5 + index // 70 * 1e-7, index % 70 * 1e-7 - 3e-6) for index in grid_indices
    ]
    append_input_rows(
        tmp_path,
        STATION_READINGS,
        [make_reading(at_hour(0), "CO", "1", point) for point in points],
    )
    assert_same_rows(
        nearest_points(spark, str(tmp_path)),
        run_reference_sql("nearest_points", str(tmp_path)),
    )

    coordinates_df = make_dataframe(
        spark,
        POINT_COLUMNS,
        [tuple(map(to_decimal_degrees, point)) for point in points],
    )
    candidate_pairs_df = joins.union_all(
        pairs_df
        for pairs_df, _ in proximity.generate_search_pairs(coordinates_df, 5, 50_000)
    )
    assert candidate_pairs_df.count() < len(points) ** 2 / 8


def test_nearest_points_matches_reference_across_densities(spark, tmp_path):
    rng = random.Random(2)
    points = [
        (rng.gauss(5, stddev), rng.gauss(5, stddev))
        for stddev in (1e-5, 1e-3, 0.1, 2)
        for _ in range(120)
    ]
    append_input_rows(
        tmp_path,
        STATION_READINGS,
        [make_reading(at_hour(0), "CO", "1", point) for point in points],
    )
    assert_same_rows(
        nearest_points(spark, str(tmp_path)),
        run_reference_sql("nearest_points", str(tmp_path)),
    )


def test_dense_cells_are_subdivided_until_connectivity_is_resolved(spark, tmp_path):
    # Pairs of small clusters about 10 km apart: some connect through their two closest points, others are just out of range.
    rng = np.random.default_rng(3)
    offsets = [0.0640 + pair_index * 0.0001 for pair_index in range(12)]
    centres = [
        (pair_index + side * offset, side * offset)
        for pair_index, offset in enumerate(offsets)
        for side in (0, 1)
    ]
    points = [
        tuple(centre + rng.uniform(-0.0006, 0.0006, 2))
        for centre in centres
        for _ in range(12)
    ]
    append_input_rows(
        tmp_path,
        STATION_READINGS,
        [make_reading(at_hour(0), "CO", "1", point) for point in points],
    )
    expected = [
        tuple(row.values())
        for row in run_reference_sql("monitoring_areas", str(tmp_path)).to_pylist()
    ]

    coordinates_df = make_dataframe(
        spark,
        POINT_COLUMNS,
        [tuple(map(to_decimal_degrees, point)) for point in points],
    )
    areas_df = proximity.with_area_component(coordinates_df, few_points=6)
    assert groups((row[:2], row[2]) for row in areas_df.collect()) == groups(
        (row[:2], row[2:4]) for row in expected
    )
    assert {row[4] for row in expected} == {12, 24}


def test_non_local_master_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
