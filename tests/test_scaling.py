"""Test that driver traffic, per-task data, sorts and shuffles stay small as a job's input grows."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64
from pyspark.sql.classic.dataframe import DataFrame

from hazeline.models import bias
from hazeline.operators import corrections
from hazeline.plans import compacting, derived, modelling, publishing, refreshing
from hazeline.sources.inputs import (
    FEED_RESPONSES,
    LANDED_FILES,
    RESENT_READINGS,
    STATION_READINGS,
)
from hazeline.sources.tables import ALL_TABLES, CLEAN_READINGS, STATION_HOUR
from hazeline.sources.warehouse import Table, Warehouse, is_clustered
from tests.building import (
    append_input_rows,
    at_hour,
    list_data_files,
    make_document,
    make_dataframe,
    make_landed_file,
    make_readings_for_aqi,
    records,
    make_response,
)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is written."""
    written_dfs = []
    original_write = DataFrame.write.fget

    def spy_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    return written_dfs


@pytest.fixture
def checkpointed(monkeypatch) -> list[DataFrame]:
    """Capture every checkpointed DataFrame."""
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(result := original_checkpoint(df))
        return result

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    return checkpointed_dfs


@pytest.fixture
def passes(monkeypatch) -> Counter[Table]:
    """Count the writes, checkpoints and collects that scan each warehouse table."""
    scan_counts = Counter()

    def count_scans(action):
        def wrapper(df):
            paths = (
                " ".join(df.inputFiles())
                if "FileScan parquet" in get_executed_plan(df)
                else ""
            )
            scan_counts.update(
                table
                for table in ALL_TABLES
                if f"/{table.layer}/{table.name}/" in paths
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(DataFrame, "write", property(count_scans(DataFrame.write.fget)))
    monkeypatch.setattr(DataFrame, "checkpoint", count_scans(DataFrame.checkpoint))
    monkeypatch.setattr(DataFrame, "collect", count_scans(DataFrame.collect))
    return scan_counts


@pytest.fixture
def outgrown_session(configure) -> None:
    """Configure the session so that the sample tables are far too large for its shuffle partitions."""
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def one_busy_day(tmp_path) -> str:
    """Create input tables with 12,000 readings for one day and a correction for its first hour."""
    rows = [
        row
        for hour in range(20)
        for station in range(200)
        for row in make_readings_for_aqi(at_hour(hour), 50, station=str(station))
    ]
    append_input_rows(tmp_path, STATION_READINGS, rows)
    append_input_rows(
        tmp_path,
        RESENT_READINGS,
        make_readings_for_aqi(at_hour(0), 250, station="0", file_load_ts=at_hour(30)),
    )
    return str(tmp_path)


def get_first_readings_write_plan(written_dfs: list[DataFrame]) -> str:
    return get_executed_plan(next(df for df in written_dfs if "file_md5" in df.columns))


def get_largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bias_estimation_avoids_broadcast_joins_for_large_cities(
    spark, data_dir, written
):
    factors_df = bias.estimate_bias_factors(
        derived.load_hourly_measurements(spark, data_dir, ["PM25"]), rows_per_task=100
    )
    inner_joins = [
        line
        for df in (*written, factors_df)
        for line in get_executed_plan(df).splitlines()
        if ", Inner" in line
    ]
    assert inner_joins and not [join for join in inner_joins if "Broadcast" in join]


def test_refresh_writes_date_clustered_readings_without_shuffle(
    spark, one_busy_day, written
):
    (day_row,) = refreshing.refresh_after_resend(spark, one_busy_day).collect()
    assert (day_row.old_aqi, day_row.aqi, day_row.change) == (50, 60, "updated")
    assert "Exchange" not in get_first_readings_write_plan(written)


def test_refresh_scans_clean_readings_only_to_index_rewrite_and_pivot(
    spark, one_busy_day, passes
):
    refreshing.refresh_after_resend(spark, one_busy_day)
    assert passes[CLEAN_READINGS] == 3


def test_merge_indexes_only_snapshots_in_batch(spark, one_busy_day, checkpointed):
    refreshing.merge_resent_snapshots(spark, one_busy_day)
    (index_df,) = (df for df in checkpointed if "_file" in df.columns)
    assert [row.index_record_ts for row in index_df.collect()] == [at_hour(0)]


def test_location_tables_share_one_station_hour_scan(
    spark, one_busy_day, warehouse, passes
):
    modelling.store_model(STATION_READINGS.read(spark, one_busy_day), warehouse)
    assert passes[STATION_HOUR] == len(["locations", "dates", "fact", "wide"])


def test_compaction_scans_small_files_only_to_count_and_rewrite(
    spark, tmp_path, passes
):
    append_input_rows(
        tmp_path,
        STATION_READINGS,
        [
            row
            for hour in (0, 0, 1, 24)
            for row in make_readings_for_aqi(at_hour(hour), 5, city=None)
        ],
    )
    result = compacting.compact_readings(spark, str(tmp_path)).collect()
    assert sorted(
        (row.readings, row.files_before, row.files_after) for row in result
    ) == [(3, 1, 1), (9, 2, 1)]
    assert passes[CLEAN_READINGS] == len(["count before", "rewrite", "count after"])


def test_is_clustered_is_false_when_dates_are_spread_across_partitions(spark):
    rows = [
        row for hour in range(4000) for row in make_readings_for_aqi(at_hour(hour), 50)
    ]
    assert not is_clustered(
        make_dataframe(spark, STATION_READINGS.schema, rows).repartition(4),
        CLEAN_READINGS,
    )


def test_merge_aggregates_readings_by_file_before_sorting(spark, one_busy_day):
    existing_df, incoming_df = (
        table.read(spark, one_busy_day) for table in (STATION_READINGS, RESENT_READINGS)
    )
    actions_df = corrections.determine_merge_actions(existing_df, incoming_df)
    *fragments_above_scans, _ = get_executed_plan(actions_df).split("FileScan")
    assert [
        fragment.rfind("HashAggregate") > fragment.rfind("Sort ")
        for fragment in fragments_above_scans
    ] == [True, True]
    assert [(row.index_record_ts, row.action) for row in actions_df.collect()] == [
        (at_hour(0), "replaced")
    ]


def test_modelled_tables_use_more_shuffle_partitions_than_session_setting(
    spark, one_busy_day, configure, written
):
    configure({"spark.sql.shuffle.partitions": "2"})
    row_counts = {
        row.table_name: row.row_count
        for row in modelling.check_stored_tables(spark, one_busy_day).collect()
    }
    assert (
        row_counts["station_hour"]
        == row_counts["aqi_wide"]
        == row_counts["air_quality_fact"]
        == 4000
    )
    partition_counts = [
        int(count)
        for df in written
        for count in re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", get_executed_plan(df))
    ]
    assert min(partition_counts) >= 64


def test_read_partition_size_is_bounded_for_large_tables(spark, warehouse):
    table = Table("clean", "sizes", "size bigint")
    low_parallelism_session = spark.newSession()
    low_parallelism_session.conf.set("spark.sql.files.minPartitionNum", "1")
    warehouse.replace(
        table,
        spark.range(0, 3_000_000, 1, 12).select(xxhash64("id").alias("size")),
        clustered=True,
    )

    table_bytes = sum(path.stat().st_size for path in list_data_files(warehouse.root))
    assert (
        get_largest_partition_fraction(
            Warehouse(low_parallelism_session, warehouse.root).read(table)
        )
        * table_bytes
        <= 8 * 2**20
    )


def test_publishing_writes_date_clustered_readings_without_shuffle(
    spark, one_busy_day, written
):
    (day_row,) = publishing.publish_reports(spark, one_busy_day).collect()
    assert (day_row.aqi, day_row.position, day_row.pm25_p98) == (50, 1, 50)
    assert "Exchange" not in get_first_readings_write_plan(written)


def test_feed_to_state_maps_does_not_write_one_file_per_feed(
    spark, warehouse, tmp_path
):
    payload = make_document(records(at_hour(0), 40))
    append_input_rows(
        tmp_path,
        LANDED_FILES,
        [
            make_landed_file(f"file_{feed}", payload, feed=f"feed_{feed}")
            for feed in range(40)
        ],
    )
    append_input_rows(tmp_path, FEED_RESPONSES, [make_response(1, payload)])

    assert [
        row.aqi
        for row in refreshing.feed_to_state_maps(
            spark, str(tmp_path), warehouse.root
        ).collect()
    ] == [40]
    assert warehouse.read(CLEAN_READINGS).count() == 41 * 3
    assert len(list_data_files(warehouse.path(CLEAN_READINGS))) <= 4


def test_feed_to_state_maps_does_not_shuffle_after_flattening(spark, tmp_path, written):
    append_input_rows(
        tmp_path,
        LANDED_FILES,
        [make_landed_file("earlier", make_document(records(at_hour(0), 40)))],
    )
    append_input_rows(
        tmp_path,
        FEED_RESPONSES,
        [make_response(1, make_document(records(at_hour(1), 60)))],
    )

    assert [
        row.aqi for row in refreshing.feed_to_state_maps(spark, str(tmp_path)).collect()
    ] == [50]
    (readings_df,) = (
        df for df in written if {"file_md5", "pollutant_id"} <= set(df.columns)
    )
    plan_after_flattening, _ = get_executed_plan(readings_df).split("Generate inline")
    assert "Exchange" not in plan_after_flattening
