"""Test upserts, compaction and crash recovery for date-partitioned warehouse tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name

from hazeline.operators.snapshots import with_fileless_load_audit
from hazeline.plans import compacting
from hazeline.plans.refreshing import merge_readings
from hazeline.sources import files
from hazeline.sources.inputs import STATION_READINGS
from hazeline.sources.tables import CLEAN_READINGS
from hazeline.sources.warehouse import Table, Warehouse
from tests.building import (
    append_input_rows,
    at_hour,
    list_data_files,
    make_dataframe,
    make_readings_for_aqi,
)
from tests.comparing import assert_same_rows

EVENTS = Table("clean", "events", "time timestamp_ntz, size bigint", dated_by="time")
FIRST_DAY = date(2024, 3, 5)
SECOND_DAY = date(2024, 3, 6)


@pytest.fixture
def stored(spark, warehouse):
    warehouse.replace(
        EVENTS,
        make_dataframe(spark, EVENTS.schema, [(at_hour(0), 1), (at_hour(24), 2)]),
    )
    return warehouse


def read_event_sizes(warehouse) -> list[int]:
    return sorted(row.size for row in warehouse.read(EVENTS).collect())


def test_missing_table_reads_as_empty_with_schema(warehouse):
    assert warehouse.read(EVENTS).dtypes == [
        ("time", "timestamp_ntz"),
        ("size", "bigint"),
    ]
    assert read_event_sizes(warehouse) == []


def upsert(warehouse, new_rows: list[tuple], stale_sizes: list[int]) -> list[date]:
    stale_keys_df = make_dataframe(
        warehouse.spark, "size bigint", [(size,) for size in stale_sizes]
    )
    return warehouse.upsert(
        EVENTS,
        make_dataframe(warehouse.spark, EVENTS.schema, new_rows),
        [stale_keys_df],
        [FIRST_DAY, SECOND_DAY],
    )


def test_upsert_rewrites_only_partitions_with_deleted_rows(stored):
    files_before = list_data_files(stored.path(EVENTS))
    assert upsert(stored, [(at_hour(1), 3), (at_hour(25), 4)], stale_sizes=[2]) == [
        SECOND_DAY
    ]
    assert read_event_sizes(stored) == [1, 3, 4]
    assert [
        path.parent.name for path in files_before & list_data_files(stored.path(EVENTS))
    ] == [f"snapshot_date={FIRST_DAY}"]


def test_upsert_can_empty_and_repopulate_partition(stored):
    upsert(stored, [], stale_sizes=[1])
    assert read_event_sizes(stored) == [2]
    upsert(stored, [(at_hour(1), 3)], stale_sizes=[1])
    assert read_event_sizes(stored) == [2, 3]


def test_recover_completes_upsert_interrupted_between_partitions(stored, monkeypatch):
    move_files = files.move_files

    def move_files_then_crash(*args):
        move_files(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_files", move_files_then_crash)
        upsert(
            stored,
            [(at_hour(1), 3), (at_hour(25), 4), (at_hour(49), 5)],
            stale_sizes=[1],
        )
    stored.recover(EVENTS)
    assert read_event_sizes(stored) == [2, 3, 4, 5]


def test_replace_rejects_directory_with_unrelated_files(spark, stored):
    unrelated_file = Path(stored.path(EVENTS), "notes.txt")
    unrelated_file.write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        stored.replace(EVENTS, make_dataframe(spark, EVENTS.schema, []))
    assert unrelated_file.exists()


def test_correction_skips_other_feeds_and_writes_retained_rows_once(
    spark, warehouse, monkeypatch
):
    def make_readings_df(rows):
        return with_fileless_load_audit(
            make_dataframe(spark, STATION_READINGS.schema, rows)
        )

    other_feed_rows = make_readings_for_aqi(
        at_hour(0), 1, feed="north"
    ) + make_readings_for_aqi(at_hour(0), 2, feed="")
    retained_rows = make_readings_for_aqi(at_hour(1), 3)
    warehouse.replace(CLEAN_READINGS, make_readings_df(other_feed_rows))
    other_feed_files = list_data_files(warehouse.root)
    warehouse.append(
        CLEAN_READINGS,
        make_readings_df(retained_rows + make_readings_for_aqi(at_hour(0), 4)),
    )

    rewritten_timestamps = []
    replace_partitions = Warehouse.replace_partitions

    def spy_replace_partitions(self, table, df, **options):
        rewritten_timestamps.extend(row.index_record_ts for row in df.collect())
        replace_partitions(self, table, df, **options)

    monkeypatch.setattr(Warehouse, "replace_partitions", spy_replace_partitions)
    correction_rows = make_readings_for_aqi(at_hour(0), 5, file_load_ts=at_hour(9))
    merge_readings(make_readings_df(correction_rows), warehouse)
    assert other_feed_files <= list_data_files(warehouse.root) and set(
        rewritten_timestamps
    ) == {at_hour(0)}
    assert_same_rows(
        warehouse.read(CLEAN_READINGS),
        make_dataframe(
            spark,
            STATION_READINGS.schema,
            other_feed_rows + retained_rows + correction_rows,
        ),
    )


def test_compaction_preserves_rows_after_crash_and_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = [
        row
        for hour in (0, 0, 1, 2, 24, 25)
        for feed in "ab"
        for row in make_readings_for_aqi(at_hour(hour), 5, feed=feed, city=None)
    ]
    append_input_rows(tmp_path, STATION_READINGS, rows)
    replace_partitions = Warehouse.replace_partitions

    def replace_partitions_then_crash(*args, **options):
        replace_partitions(*args, **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", replace_partitions_then_crash)
        compacting.compact_readings(spark, str(tmp_path), warehouse.root)
    latest_partition_files = list_data_files(
        f"{warehouse.path(CLEAN_READINGS)}/snapshot_date={SECOND_DAY}"
    )

    result = compacting.compact_readings(spark, str(tmp_path), warehouse.root).collect()
    compaction_stats = {
        (row.snapshot_date, row.loads, row.files_after) for row in result
    }
    assert compaction_stats == {(FIRST_DAY, 3, 1), (SECOND_DAY, 2, 2)}
    assert_same_rows(
        warehouse.read(CLEAN_READINGS),
        make_dataframe(spark, STATION_READINGS.schema, rows),
    )
    files_after_compaction = list_data_files(warehouse.root)
    assert compacting.compact(
        warehouse
    ) == [] and latest_partition_files < files_after_compaction == list_data_files(
        warehouse.root
    )


def test_rearrange_keeps_original_files_when_output_is_missing_rows(stored):
    with pytest.raises(RuntimeError, match="unchanged"):
        stored.rearrange(
            EVENTS,
            [f"snapshot_date={day}" for day in (FIRST_DAY, SECOND_DAY)],
            lambda df: df.limit(1),
        )
    stored.recover(EVENTS)
    assert read_event_sizes(stored) == [1, 2]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.coalesce(1).limit(1),
        lambda df: df.withColumn("size", expr("nullif(size, 2)")),
        lambda df: df.withColumn("size", expr("3 - size")),
    ],
    ids=["row never read", "value lost", "days swapped"],
)
def test_rearrange_rejects_corrupted_output_when_row_count_is_given(stored, spoil):
    with pytest.raises(RuntimeError, match="unchanged"):
        stored.rearrange(
            EVENTS,
            [f"snapshot_date={day}" for day in (FIRST_DAY, SECOND_DAY)],
            spoil,
            row_count=2,
        )
    assert sorted(stored.read(EVENTS).collect()) == [(at_hour(0), 1), (at_hour(24), 2)]


def test_compacting_empty_table_returns_no_rows(spark, tmp_path):
    append_input_rows(tmp_path, STATION_READINGS, [])
    assert compacting.compact_readings(spark, str(tmp_path)).isEmpty()


def test_hourly_load_file_count_does_not_scale_with_feed_count(
    spark, warehouse, tmp_path
):
    rows = [
        row
        for hour in (0, 1, 24, 25)
        for feed in range(40)
        for row in make_readings_for_aqi(at_hour(hour), 5, feed=f"feed_{feed}")
    ]
    append_input_rows(tmp_path, STATION_READINGS, rows)

    result = compacting.compact_readings(spark, str(tmp_path), warehouse.root).collect()
    compaction_stats = [
        (row.snapshot_date, row.readings, row.files_before, row.files_after)
        for row in result
    ]
    assert sorted(compaction_stats) == 40 * [(FIRST_DAY, 6, 2, 1)] + 40 * [
        (SECOND_DAY, 6, 2, 2)
    ]
    assert len(list_data_files(warehouse.path(CLEAN_READINGS))) <= 12


def test_large_batch_is_split_across_tasks_and_each_file_holds_one_batch(
    spark, warehouse
):
    events_df = make_dataframe(
        spark,
        EVENTS.schema,
        [(at_hour(max(0, size - 97)), size) for size in range(100)],
    )
    warehouse.append_in_lots(EVENTS, events_df, F.hour("time"), rows_per_task=25)

    file_time_pairs = (
        warehouse.read(EVENTS).select(input_file_name(), "time").distinct().collect()
    )
    assert len(file_time_pairs) == len(list_data_files(warehouse.path(EVENTS))) == 6
    assert read_event_sizes(warehouse) == list(range(100))


def test_merge_and_compaction_handle_readings_written_with_higher_bucket_count(
    spark, warehouse, monkeypatch
):
    retained_batches = [
        make_readings_for_aqi(at_hour(1), 1),
        make_readings_for_aqi(at_hour(0), 2, feed="north"),
        make_readings_for_aqi(at_hour(1), 3, feed="north"),
        make_readings_for_aqi(at_hour(24), 4),
    ]
    with monkeypatch.context() as patch:
        patch.setattr("hazeline.sources.warehouse.BUCKETS", 1024)
        for rows in (*retained_batches, make_readings_for_aqi(at_hour(0), 5)):
            warehouse.append(
                CLEAN_READINGS,
                with_fileless_load_audit(
                    make_dataframe(spark, STATION_READINGS.schema, rows)
                ),
            )

    correction_rows = make_readings_for_aqi(at_hour(0), 6, file_load_ts=at_hour(9))
    merge_readings(
        with_fileless_load_audit(
            make_dataframe(spark, STATION_READINGS.schema, correction_rows)
        ),
        warehouse,
    )
    assert compacting.compact(warehouse) and not compacting.compact(warehouse)
    assert_same_rows(
        warehouse.read(CLEAN_READINGS),
        make_dataframe(
            spark, STATION_READINGS.schema, sum(retained_batches, correction_rows)
        ),
    )


def test_interrupted_upsert_preserves_unaffected_files_in_same_partition(
    spark, stored, monkeypatch
):
    unaffected_files = list_data_files(stored.path(EVENTS))
    replace_partitions = Warehouse.replace_partitions
    stored.append(
        EVENTS, make_dataframe(spark, EVENTS.schema, [(at_hour(1), 3), (at_hour(2), 4)])
    )

    def replace_partitions_then_crash(*args, **options):
        replace_partitions(*args, **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", replace_partitions_then_crash)
        upsert(stored, [(at_hour(1), 5)], stale_sizes=[3])
    stored.recover(EVENTS)
    assert read_event_sizes(stored) == [
        1,
        2,
        4,
        5,
    ] and unaffected_files < list_data_files(stored.path(EVENTS))
