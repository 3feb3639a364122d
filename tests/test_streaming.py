"""Test that streaming jobs produce the expected results across out-of-order batches, restarts and replays."""

import random
import time
from datetime import timedelta
from pathlib import Path

import pytest
from hazeline.plans import refreshing
from hazeline.plans.loading import REFRESHED_THROUGH, load_pending
from hazeline.sources import tables
from hazeline.sources.inputs import FEED_RESPONSES, LANDED_FILES, STATION_READINGS
from hazeline.sources.landing import LandingFolder
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming import alerts, incidents, ingest
from tests.building import (
    append_input_rows,
    at_hour,
    list_data_files,
    make_document,
    make_dataframe,
    make_landed_file,
    make_readings_for_aqi,
    make_reading,
    records,
    make_response,
    get_table_partitions,
)

SOURCES = {
    "stream_raw_ingest": LANDED_FILES,
    "stream_warehouse_refresh": LANDED_FILES,
    "stream_station_aqi": STATION_READINGS,
    "stream_current_aqi": STATION_READINGS,
    "stream_location_upsert": STATION_READINGS,
    "stream_aqi_alerts": STATION_READINGS,
    "stream_sliding_city_pm25": STATION_READINGS,
    "stream_feed_incidents": FEED_RESPONSES,
}


def delete_last_checkpoint_commit(root: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch was committed."""
    (commits_dir,) = Path(root).glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_late_readings_update_alerts_on_later_days(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(batch):
        append_input_rows(tmp_path, STATION_READINGS, batch)
        alerts_df = alerts.stream_aqi_alerts(spark, str(tmp_path), warehouse.root)
        return sorted(
            (row.measurement_time, row.alert, row.previous_aqi)
            for row in alerts_df.collect()
        )

    assert ingest_and_get_alerts(
        make_readings_for_aqi(at_hour(0), 250)
        + make_readings_for_aqi(at_hour(240), 100)
    ) == [(at_hour(0), "raised", None), (at_hour(240), "cleared", 250)]
    assert ingest_and_get_alerts([make_reading(at_hour(0), "PM2.5", "NA")]) == []
    assert ingest_and_get_alerts(make_readings_for_aqi(at_hour(100), 300)) == [
        (at_hour(100), "raised", None),
        (at_hour(240), "cleared", 300),
    ]


def test_late_failure_merges_two_incidents(spark, warehouse, tmp_path):
    def ingest_and_get_failure_counts(*hours):
        append_input_rows(
            tmp_path,
            FEED_RESPONSES,
            [
                make_response(int(hour * 10), None, at_hour(hour), status=503)
                for hour in hours
            ],
        )
        return [
            row.failures
            for row in incidents.stream_feed_incidents(
                spark, str(tmp_path), warehouse.root
            ).collect()
        ]

    assert ingest_and_get_failure_counts(0, 3) == [1, 1]
    assert ingest_and_get_failure_counts(1.5) == [3]


@pytest.fixture
def days_touched_by(warehouse, monkeypatch):
    """Return a function that runs an action and returns the days of the month it read or rewrote.

    An empty string denotes a full scan of a date-partitioned table.
    """
    days_read = set()
    read_folders = Warehouse.read_folders

    def spy_read_folders(self, table, folders):
        days_read.update(folder[-2:] for folder in folders if table.dated_by)
        return read_folders(self, table, folders)

    def run(action) -> set[str]:
        days_read.clear()
        files_before = list_data_files(warehouse.root)
        action()
        return days_read | {
            day
            for _, day in get_table_partitions(
                warehouse.root, files_before - list_data_files(warehouse.root)
            )
            if day
        }

    monkeypatch.setattr(Warehouse, "read_folders", spy_read_folders)
    return run


def test_extending_long_incident_skips_old_partitions(
    spark, warehouse, tmp_path, days_touched_by
):
    def ingest_and_get_touched_days(hours) -> set[str]:
        append_input_rows(
            tmp_path,
            FEED_RESPONSES,
            [make_response(hour, None, at_hour(hour), status=503) for hour in hours],
        )
        return days_touched_by(
            lambda: incidents.maintain_incidents(
                FEED_RESPONSES.stream(spark, str(tmp_path)), warehouse
            )
        )

    ingest_and_get_touched_days([0, *range(2, 80)])
    assert ingest_and_get_touched_days([80]) == {"08"}
    assert sorted(row[1:] for row in warehouse.read(incidents.INCIDENTS).collect()) == [
        (at_hour(0), at_hour(0), 1, 1),
        (at_hour(2), at_hour(80), 79, 79),
    ]
    ingest_and_get_touched_days([1])
    assert [row[1:] for row in warehouse.read(incidents.INCIDENTS).collect()] == [
        (at_hour(0), at_hour(80), 81, 81)
    ]


def test_publish_never_writes_to_serving_warehouse(spark, warehouse, monkeypatch):
    def load_file(name: str) -> None:
        load_pending(
            make_dataframe(
                spark,
                LANDED_FILES.schema,
                [make_landed_file(name, make_document(records(at_hour(0), 50)))],
            ),
            warehouse,
        )

    def fake_rebuild(target, source):
        target.set_note(REFRESHED_THROUGH, ingest.get_last_batch_id(source))

    def fake_apply_readings(_, target):
        target_was_serving.append(
            ingest.get_serving_warehouse(warehouse).root == target.root
        )
        if len(target_was_serving) == 1:
            raise InterruptedError

    target_was_serving = []
    monkeypatch.setattr(refreshing, "rebuild", fake_rebuild)
    monkeypatch.setattr(refreshing, "apply_readings", fake_apply_readings)
    for name in ("first", "second"):
        load_file(name)
        ingest.publish(warehouse)
    load_file("interrupted")
    with pytest.raises(InterruptedError):
        ingest.publish(warehouse)
    load_file("last")
    ingest.publish(warehouse)
    assert (
        target_was_serving == [False] * 3
        and ingest.get_serving_warehouse(warehouse).note(REFRESHED_THROUGH) == 4
    )


def test_running_stream_publishes_without_modifying_served_files(
    spark, warehouse, tmp_path
):
    landing_folder = LandingFolder(spark, str(tmp_path / "landing"))
    query = ingest.maintain_published(
        landing_folder, warehouse, every=timedelta(seconds=0.5)
    )

    def land_file_and_await_publication(batch_id: int, aqi: int):
        correction_file = make_landed_file(
            f"feed/{batch_id}.json.gz", make_document(records(at_hour(0), aqi))
        )
        landing_folder.write(
            make_dataframe(spark, LANDED_FILES.schema, [correction_file])
        )
        deadline = time.monotonic() + 300
        while (
            ingest.get_serving_warehouse(warehouse).note(REFRESHED_THROUGH) != batch_id
        ):
            assert not query.awaitTermination(1) and time.monotonic() < deadline
        return ingest.get_serving_warehouse(warehouse)

    try:
        first_publication = land_file_and_await_publication(1, aqi=50)
        served_files = list_data_files(first_publication.root)
        second_publication = land_file_and_await_publication(2, aqi=60)
        assert list_data_files(first_publication.root) == served_files
        assert [
            publication.read(tables.CITY_DAY).first().aqi
            for publication in (first_publication, second_publication)
        ] == [50, 60]
        assert (
            land_file_and_await_publication(3, aqi=70).read(tables.CITY_DAY).first().aqi
            == 70
        )
        query.processAllAvailable()
    finally:
        query.stop()

    raw_rows = warehouse.read(tables.RAW_SNAPSHOTS).orderBy("id").collect()
    assert [row.load_batch for row in raw_rows] == [1, 2, 3]
    status_rows = ingest.get_publication_status(warehouse).collect()
    assert {(row.batches_behind, row.within_target) for row in status_rows} == {
        (0, True)
    }
    expected_row_counts = {table.name: 1 for table in tables.MODELLED_TABLES} | {
        "clean_readings": 3
    }
    assert {row.table_name: row.row_count for row in status_rows} == expected_row_counts


def test_publication_exceeding_target_lag_is_reported(
    spark, warehouse, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(ingest, "TARGET_LAG", timedelta(seconds=-1))
    append_input_rows(
        tmp_path,
        LANDED_FILES,
        [make_landed_file("only", make_document(records(at_hour(0), 50)))],
    )

    status_rows = ingest.run_refresh_pipeline(
        spark, str(tmp_path), warehouse.root
    ).collect()
    assert [(row.batches_behind, row.within_target) for row in status_rows] == [
        (0, False)
    ] * len(tables.DERIVED_TABLES)
    assert "from the raw table to readers" in caplog.text
