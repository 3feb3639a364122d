"""Test that an incremental refresh matches a full rebuild, rewrites few partitions and recovers from crashes."""

import shutil
from datetime import date

import pytest

from hazeline.operators.snapshots import with_fileless_load_audit
from hazeline.plans.loading import load_pending
from hazeline.plans.modelling import build_warehouse, rebuild, store_model
from hazeline.plans.refreshing import (
    apply_readings,
    feed_to_state_maps,
    refresh,
    refresh_after_resend,
)
from hazeline.runtime import checkpoint
from hazeline.sources import tables
from hazeline.sources.inputs import (
    FEED_RESPONSES,
    LANDED_FILES,
    READING_COLUMNS,
    RESENT_READINGS,
    STATION_READINGS,
)
from hazeline.sources.warehouse import Table, Warehouse
from tests.building import (
    append_input_rows,
    at_hour,
    list_data_files,
    make_document,
    make_dataframe,
    make_landed_file,
    make_reading,
    records,
    make_response,
    get_table_partitions,
)
from tests.comparing import assert_same_rows

SHARED, ELSEWHERE, QUIET = (1, 1), (2, 2), (3, 3)
CHECKED_TABLES = (
    *tables.DERIVED_TABLES,
    tables.LOCATION_DAYS,
    tables.REJECTED_READINGS,
)

UNPARSEABLE_RECORDS = records(at_hour(24), "n/a", "G", "Gone", ELSEWHERE)
INITIAL_FILES = [
    make_landed_file(
        "day1",
        make_document(
            records(at_hour(0), 50, point=SHARED)
            + records(at_hour(0), 20, "E", "East", ELSEWHERE)
        ),
        at_hour(1),
    ),
    make_landed_file(
        "day2",
        make_document(records(at_hour(24), 60, point=SHARED) + UNPARSEABLE_RECORDS),
        at_hour(25),
    ),
    make_landed_file(
        "day2_noon", make_document(records(at_hour(36), 65, point=SHARED)), at_hour(37)
    ),
    make_landed_file(
        "day3",
        make_document(records(at_hour(48), 70, "Q", "Quiet", QUIET)),
        at_hour(49),
    ),
]
# A correction removes a city from an existing location, a new day adds a city at another location,
# and a stale snapshot version is ignored.
INCREMENTAL_FILES = [
    make_landed_file(
        "day2_fix", make_document(records(at_hour(24), 90, point=SHARED)), at_hour(100)
    ),
    make_landed_file(
        "day4",
        make_document(records(at_hour(72), 80, "N", "Newcomer", SHARED)),
        at_hour(73),
    ),
    make_landed_file(
        "day3_stale",
        make_document(records(at_hour(48), 999, "Q", "Quiet", QUIET)),
        at_hour(48),
    ),
]


class SimulatedCrash(Exception):
    pass


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for table in CHECKED_TABLES:
        assert_same_rows(actual.read(table), expected.read(table))


@pytest.fixture(scope="module")
def before_and_after(spark, tmp_path_factory) -> tuple[Warehouse, Warehouse]:
    """Return a warehouse with the incremental files loaded but not refreshed, and a full rebuild from its raw table."""
    stale_warehouse, rebuilt_warehouse = (
        Warehouse(spark, str(tmp_path_factory.mktemp(name)))
        for name in ("behind", "rebuilt")
    )
    load_pending(
        make_dataframe(spark, LANDED_FILES.schema, INITIAL_FILES), stale_warehouse
    )
    refresh(stale_warehouse)
    load_pending(
        make_dataframe(spark, LANDED_FILES.schema, INCREMENTAL_FILES), stale_warehouse
    )
    rebuild(rebuilt_warehouse, source=stale_warehouse)
    return stale_warehouse, rebuilt_warehouse


@pytest.fixture
def behind(before_and_after, warehouse) -> Warehouse:
    shutil.copytree(before_and_after[0].root, warehouse.root)
    return warehouse


@pytest.fixture
def rebuilt(before_and_after) -> Warehouse:
    return before_and_after[1]


def test_refresh_matches_rebuild_and_skips_unaffected_partitions(behind, rebuilt):
    files_before = list_data_files(behind.root)
    refresh(behind)

    assert_same_tables(behind, rebuilt)
    first_day_df = behind.read(tables.CITY_DAY, [date(2024, 3, 5)])
    assert dict(first_day_df.select("city", "aqi").collect()) == {
        "Alpha": 50,
        "East": 20,
        "Newcomer": 50,
    }
    rewritten_partitions = get_table_partitions(
        behind.root, files_before - list_data_files(behind.root)
    )
    assert {table for table, day in rewritten_partitions if day == "05"} == {
        "city_hour",
        "city_day",
    }
    assert not {table for table, day in rewritten_partitions if day == "07"}

    files_after = list_data_files(behind.root)
    refresh(behind)
    assert list_data_files(behind.root) == files_after
    apply_readings(checkpoint(behind.read(tables.CLEAN_READINGS)), behind)
    assert_same_tables(behind, rebuilt)


def test_new_hour_is_appended_to_existing_date_partition(spark, warehouse, tmp_path):
    for landed_files in (INITIAL_FILES[:2], INITIAL_FILES[2:3]):
        files_before = list_data_files(warehouse.root)
        load_pending(
            make_dataframe(spark, LANDED_FILES.schema, landed_files), warehouse
        )
        refresh(warehouse)

    rewritten_tables = {
        path.relative_to(warehouse.root).parts[1]
        for path in files_before - list_data_files(warehouse.root)
    }
    assert rewritten_tables == {"dim_date", "dim_location", "location_days", "city_day"}
    expected = Warehouse(spark, str(tmp_path / "expected"))
    rebuild(expected, source=warehouse)
    assert_same_tables(warehouse, expected)


def test_resend_with_null_duplicate_and_unparseable_readings_matches_rebuild(
    spark, warehouse, tmp_path
):
    # The unparseable values are synthetic labels that describe each row's role in the merge.
    retained_rows = 2 * [
        make_reading(
            at_hour(0), "CO", "other feed", (None, None), feed="north", city=None
        )
    ]
    retained_rows += [
        make_reading(at_hour(1), "CO", "stored first"),
        make_reading(at_hour(1), None, None, station=None),
    ]
    upserted_rows = 2 * [
        make_reading(
            at_hour(0), "CO", "correction", state=None, file_load_ts=at_hour(9)
        )
    ]
    upserted_rows += [
        make_reading(at_hour(24), "CO", "late"),
        make_reading(at_hour(24), "NO2", ""),
        make_reading(at_hour(24), "SO2", "7"),
    ]
    ignored_rows = [
        make_reading(at_hour(1), "CO", "same version"),
        make_reading(at_hour(0), "CO", "older", feed="north", file_load_ts=at_hour(0)),
    ]
    append_input_rows(
        tmp_path,
        STATION_READINGS,
        [*retained_rows, make_reading(at_hour(0), "CO", "withdrawn", ELSEWHERE)],
    )
    append_input_rows(tmp_path, RESENT_READINGS, upserted_rows + ignored_rows)
    refresh_after_resend(spark, str(tmp_path), warehouse.root)

    expected = Warehouse(spark, str(tmp_path / "expected"))
    merged_df = make_dataframe(spark, READING_COLUMNS, retained_rows + upserted_rows)
    store_model(merged_df, expected)
    for table in CHECKED_TABLES:
        assert_same_rows(
            warehouse.read(table),
            merged_df if table == tables.CLEAN_READINGS else expected.read(table),
        )
    assert warehouse.read(tables.REJECTED_READINGS).count() == 7
    assert warehouse.read(tables.DIM_LOCATION).count() == 4


def test_empty_warehouse_quarantines_unparseable_readings_in_first_batches(
    spark, warehouse
):
    for rows in ([], [make_reading(at_hour(0), "CO", "n/a")]):
        apply_readings(
            with_fileless_load_audit(make_dataframe(spark, READING_COLUMNS, rows)),
            warehouse,
        )
        assert_same_rows(
            warehouse.read(tables.REJECTED_READINGS),
            make_dataframe(spark, READING_COLUMNS, rows),
        )


def simulate_crash_during_write(monkeypatch, target_table: Table) -> None:
    """Simulate a worst-case crash: after the old partitions are deleted but before the new ones are in place."""
    replace_partitions = Warehouse.replace_partitions

    def crashing_replace_partitions(warehouse, table, df, **options):
        if table != target_table:
            return replace_partitions(warehouse, table, df, **options)
        files_before = list_data_files(warehouse.path(table))
        replace_partitions(warehouse, table, df, **options)
        for path in list_data_files(warehouse.path(table)) - files_before:
            path.unlink()
        raise SimulatedCrash

    monkeypatch.setattr(Warehouse, "replace_partitions", crashing_replace_partitions)


@pytest.mark.parametrize(
    "victim",
    [tables.REJECTED_READINGS, tables.CLEAN_READINGS, tables.CITY_HOUR],
    ids=lambda table: table.name,
)
def test_refresh_can_be_retried_after_crash(behind, rebuilt, monkeypatch, victim):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        simulate_crash_during_write(patch, victim)
        refresh(behind)
    refresh(behind)
    assert_same_tables(behind, rebuilt)


def test_correction_after_crashed_refresh_leaves_no_stale_rows(
    spark, behind, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        simulate_crash_during_write(patch, tables.CITY_DAY)
        refresh(behind)
    correction_file = make_landed_file(
        "day4_fix", make_document(records(at_hour(72), 80, point=SHARED)), at_hour(200)
    )
    load_pending(make_dataframe(spark, LANDED_FILES.schema, [correction_file]), behind)
    refresh(behind)
    assert {row.city for row in behind.read(tables.CITY_DAY).collect()} == {
        "Alpha",
        "East",
        "Quiet",
    }


def test_full_build_overwrites_all_data_after_crash(
    spark, behind, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        simulate_crash_during_write(patch, tables.CLEAN_READINGS)
        refresh(behind)
    append_input_rows(tmp_path, LANDED_FILES, INITIAL_FILES[-1:])

    assert [
        row.city for row in build_warehouse(spark, str(tmp_path), behind.root).collect()
    ] == ["Quiet"]
    refresh(behind)
    load_pending(
        make_dataframe(spark, LANDED_FILES.schema, INCREMENTAL_FILES[:1]), behind
    )
    refresh(behind)
    assert {row.file_name for row in behind.read(tables.CLEAN_READINGS).collect()} == {
        "day3",
        "day2_fix",
    }


def test_feed_to_state_maps_is_idempotent(spark, warehouse, tmp_path):
    append_input_rows(tmp_path, LANDED_FILES, INITIAL_FILES[-1:])
    append_input_rows(
        tmp_path,
        FEED_RESPONSES,
        [make_response(1, make_document(records(at_hour(0), 40)))],
    )

    state_maps = feed_to_state_maps(spark, str(tmp_path), warehouse.root).toArrow()
    files_after_first_run = list_data_files(warehouse.root)
    assert sorted(state_maps["aqi"].to_pylist()) == [40, 70]
    assert_same_rows(
        feed_to_state_maps(spark, str(tmp_path), warehouse.root), state_maps
    )
    assert list_data_files(warehouse.root) == files_after_first_run
