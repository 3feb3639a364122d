"""Tests for exactly-once loading into the raw table."""

import gzip
import os

import pytest

from hazeline.operators.snapshots import deduplicate_snapshots
from hazeline.plans.loading import load_pending, reload_all
from hazeline.sources.inputs import LANDED_FILES, LOAD_HISTORY
from hazeline.sources.landing import LandingFolder
from hazeline.sources.tables import RAW_SNAPSHOTS, REJECTED_FILES
from hazeline.sources.warehouse import Warehouse
from hazeline.streaming.ingest import maintain_raw_table
from tests.building import (
    at_hour,
    list_data_files,
    make_document,
    make_dataframe,
    make_landed_file,
    records,
)

VALID_DOCUMENT = make_document(records(at_hour(0), 50))
# Intentionally invalid.
DOCUMENT_WITHOUT_VERSION = make_document(records(at_hour(1), 50), version=None)


def collect_by_file_name(df, column: str) -> dict:
    rows = df.select("file_name", column).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_invalid_file_blocks_only_its_feed_until_fixed(spark, warehouse, caplog):
    history_df = make_dataframe(
        spark, LOAD_HISTORY.schema, [(700, "old", None), (900, None, None)]
    )
    files = [
        make_landed_file("old", DOCUMENT_WITHOUT_VERSION, feed="b"),
        make_landed_file("a1", VALID_DOCUMENT, feed="a"),
        make_landed_file("b1", VALID_DOCUMENT, feed="b"),
    ]

    def run_load(*extra_files):
        landed_df = make_dataframe(spark, LANDED_FILES.schema, [*files, *extra_files])
        return collect_by_file_name(
            load_pending(landed_df, warehouse, history_df, whole_feeds=True), "outcome"
        )

    assert run_load(make_landed_file("a2", DOCUMENT_WITHOUT_VERSION, feed="a")) == {
        "a1": "held",
        "a2": "bad",
        "b1": "loaded",
    }
    assert "a2 (bad_version)" in caplog.text
    data_files_before = list_data_files(warehouse.root)
    assert run_load(make_landed_file("a2", DOCUMENT_WITHOUT_VERSION, feed="a")) == {
        "a1": "held",
        "a2": "bad",
    }
    assert list_data_files(warehouse.root) == data_files_before

    assert run_load(make_landed_file("a2", VALID_DOCUMENT, at_hour(5), feed="a")) == {
        "a1": "loaded",
        "a2": "loaded",
    }
    ids = collect_by_file_name(warehouse.read(RAW_SNAPSHOTS), "id")
    assert 900 < ids["b1"] < min(ids["a1"], ids["a2"]) and ids["a1"] != ids["a2"]
    assert collect_by_file_name(warehouse.read(REJECTED_FILES), "fault") == {
        "a2": "bad_version"
    }


def test_loads_files_from_landing_folder_exactly_once(spark, warehouse, tmp_path):
    day_dir = tmp_path / "landing" / "north" / "2024_03_05"
    day_dir.mkdir(parents=True)
    (day_dir / "plain.json").write_text(VALID_DOCUMENT)
    (day_dir / "bad.json").write_text(DOCUMENT_WITHOUT_VERSION)
    folder = LandingFolder(spark, str(tmp_path / "landing"))

    raw_row = reload_all(folder, warehouse).first()
    assert (raw_row.feed, raw_row.file_name, raw_row.payload, raw_row.record_count) == (
        "north",
        "north/2024_03_05/plain.json",
        VALID_DOCUMENT,
        3,
    )

    (day_dir / "packed.json.gz").write_bytes(gzip.compress(VALID_DOCUMENT.encode()))
    assert collect_by_file_name(load_pending(folder, warehouse), "outcome") == {
        "north/2024_03_05/packed.json.gz": "loaded"
    }
    assert load_pending(folder, warehouse).isEmpty()
    assert set(
        collect_by_file_name(warehouse.read(RAW_SNAPSHOTS), "file_md5").values()
    ) == {raw_row.file_md5}


@pytest.mark.parametrize("load", [reload_all, load_pending, maintain_raw_table])
def test_truncated_and_empty_files_are_quarantined_while_others_load(
    spark, warehouse, tmp_path, load
):
    compressed = gzip.compress(VALID_DOCUMENT.encode())
    # All files except the first are intentionally corrupt.
    contents = {
        "a/good.json.gz": compressed,
        "b/cut.json.gz": compressed[:-20],
        "b/plain.json.gz": b"{}",
        "c/empty.gz": b"",
    }
    for name, content in contents.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(content)
    folder = LandingFolder(spark, str(tmp_path / "landing"))

    load(folder, warehouse)
    assert collect_by_file_name(warehouse.read(RAW_SNAPSHOTS), "feed") == {
        "a/good.json.gz": "a"
    }
    expected_faults = {
        "b/cut.json.gz": "unreadable",
        "b/plain.json.gz": "unreadable",
        "c/empty.gz": "empty",
    }
    assert (
        collect_by_file_name(warehouse.read(REJECTED_FILES), "fault") == expected_faults
    )


def test_skips_loaded_files_and_retries_repaired_files(spark, warehouse, tmp_path):
    loaded_path = tmp_path / "landing" / "loaded.json.gz"
    repaired_path = tmp_path / "landing" / "repaired.json"
    folder = LandingFolder(spark, str(tmp_path / "landing"))
    loaded_path.write_bytes(gzip.compress(VALID_DOCUMENT.encode()))
    repaired_path.touch()
    os.utime(repaired_path, (1, 1))
    load_pending(folder, warehouse)

    loaded_path.write_bytes(b"damaged on purpose")
    repaired_path.write_text(VALID_DOCUMENT)
    assert collect_by_file_name(load_pending(folder, warehouse), "outcome") == {
        "repaired.json": "loaded"
    }


def test_batch_and_streaming_deduplicate_to_same_snapshot(spark, tmp_path):
    folder = LandingFolder(spark, str(tmp_path / "landing"))
    for landed_file in (
        make_landed_file("feed/arrived_last.json", VALID_DOCUMENT, at_hour(2)),
        make_landed_file("feed/written_last.json", VALID_DOCUMENT, at_hour(1)),
    ):
        folder.write(make_dataframe(spark, LANDED_FILES.schema, [landed_file]))
    batch_warehouse, stream_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("batch", "stream")
    )
    load_pending(folder, batch_warehouse)
    maintain_raw_table(folder.stream(), stream_warehouse)
    for warehouse in (batch_warehouse, stream_warehouse):
        deduplicated_df = deduplicate_snapshots(warehouse.read(RAW_SNAPSHOTS))
        assert collect_by_file_name(deduplicated_df, "file_load_ts") == {
            "feed/arrived_last.json": at_hour(2)
        }


def test_ids_are_positive_and_unique_across_partitions(spark, warehouse):
    files_df = make_dataframe(
        spark,
        LANDED_FILES.schema,
        [make_landed_file(str(index), VALID_DOCUMENT) for index in range(200)],
    )
    ids = collect_by_file_name(reload_all(files_df, warehouse), "id").values()
    assert len(set(ids)) == 200 and min(ids) > 0
