"""Incremental refresh of the stored tables with new, late-arriving and corrected snapshots.

The result always equals a full rebuild, but only the affected snapshot times and cities are
recomputed. New hours are appended. A correction rewrites only the affected date partitions and, in the
long-format readings, only the files containing its snapshot. A step that fails at any point is safe to retry.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import CITY, SNAPSHOT_COLUMNS
from hazeline.operators import corrections, dashboards, snapshots, star
from hazeline.operators.joins import (
    materialize_keys,
    semi_join,
    anti_join,
    replace_matching,
)
from hazeline.operators.station_hours import (
    station_hours,
    find_unparseable_readings,
    build_wide_table,
)
from hazeline.plans.landing import land
from hazeline.plans.loading import (
    ATTEMPTED_THROUGH,
    REFRESHED_THROUGH,
    get_last_batch_id,
    load_pending,
)
from hazeline.plans.modelling import rebuild, store_long_readings, store_model
from hazeline.runtime import checkpoint, run_concurrently, summarise_in_small_tasks
from hazeline.sources import tables
from hazeline.sources.inputs import (
    FEED_RESPONSES,
    LANDED_FILES,
    RESENT_READINGS,
    STATION_READINGS,
)
from hazeline.sources.landing import LandingFolder
from hazeline.sources.warehouse import (
    Table,
    Warehouse,
    get_partition_dates,
    build_file_index,
)


def refresh(warehouse: Warehouse, source: Warehouse | None = None) -> None:
    """Refresh the derived tables up to the latest load batch of ``source``, which defaults to ``warehouse``.

    Falls back to a full rebuild on the first run and whenever the raw table has been replaced.
    """
    source = source or warehouse
    watermark = warehouse.note(REFRESHED_THROUGH)
    last_batch_id = get_last_batch_id(source)
    if str(watermark) not in source.partitions(tables.RAW_SNAPSHOTS):
        rebuild(warehouse, source)
        return
    # Replay an interrupted refresh over its original batch range first: a newer file could mask its partial writes.
    for target_batch_id in (
        warehouse.note(ATTEMPTED_THROUGH) or watermark,
        last_batch_id,
    ):
        if target_batch_id > watermark:
            warehouse.set_note(ATTEMPTED_THROUGH, target_batch_id)
            new_snapshots = snapshots.deduplicate_snapshots(
                source.read(
                    tables.RAW_SNAPSHOTS, range(watermark + 1, target_batch_id + 1)
                )
            )
            apply_readings(
                checkpoint(snapshots.flatten_records(new_snapshots)), warehouse
            )
            warehouse.set_note(REFRESHED_THROUGH, target_batch_id)
            watermark = target_batch_id


def apply_readings(incoming_df: DataFrame, warehouse: Warehouse) -> None:
    """Merge complete files of long-format readings and update all downstream tables."""
    if not warehouse.exists(tables.REJECTED_READINGS):
        warehouse.replace(tables.REJECTED_READINGS, incoming_df.limit(0))
    update_model(merge_readings(incoming_df, warehouse), warehouse)


def merge_readings(incoming_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the new or superseding snapshots in ``incoming_df`` and return the `determine_merge_actions` result.

    If the warehouse has a quarantine table for unparseable readings, the same snapshots are replaced there.
    """
    warehouse.recover(tables.CLEAN_READINGS)
    snapshot_keys = materialize_keys(incoming_df.select(*SNAPSHOT_COLUMNS))
    existing_df = warehouse.read(
        tables.CLEAN_READINGS, get_partition_dates(snapshot_keys, "index_record_ts")
    )
    file_index = build_file_index(existing_df, corrections.FILE_KEY, snapshot_keys)
    merge_actions = checkpoint(
        corrections.determine_merge_actions(file_index, incoming_df)
    )
    upsert_keys = materialize_keys(
        merge_actions.filter("action != 'kept'").select(*corrections.FILE_KEY)
    )
    partition_dates = get_partition_dates(upsert_keys, "index_record_ts")
    updates_df = semi_join(incoming_df, upsert_keys)
    delete_keys = [upsert_keys.select(*SNAPSHOT_COLUMNS)]
    # Upsert the quarantine table first: until the readings are replaced, a retry computes the same upsert keys.
    if warehouse.exists(tables.REJECTED_READINGS):
        warehouse.upsert(
            tables.REJECTED_READINGS,
            find_unparseable_readings(updates_df),
            delete_keys,
            partition_dates,
        )
    warehouse.upsert(
        tables.CLEAN_READINGS, updates_df, delete_keys, partition_dates, file_index
    )
    return merge_actions


def update_model(changed_snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Recompute the modelled tables from the stored readings for the timestamps in ``changed_snapshots``."""
    changed_times = materialize_keys(changed_snapshots.select("index_record_ts"))
    partition_dates = get_partition_dates(changed_times, "index_record_ts")
    if not partition_dates:
        return
    readings = semi_join(
        warehouse.read(tables.CLEAN_READINGS, partition_dates), changed_times
    )
    rewritten_dates, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            tables.STATION_HOUR,
            station_hours(readings),
            [changed_times],
            partition_dates,
        ),
        # Snapshots are replaced but never deleted, so the date dimension never loses a timestamp or date.
        lambda: warehouse.rewrite(
            tables.DIM_DATE,
            lambda df: df.union(star.build_date_dimension(changed_times)).distinct(),
        ),
    )

    def update_from_station_hours(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        # A retry finds the station-hours already stored and rewrites their partitions, which also clears a partial append.
        if rewritten_dates:
            rewritten_df = warehouse.read(tables.STATION_HOUR, rewritten_dates)
            warehouse.replace_partitions(table, transform(rewritten_df), clustered=True)
        if appended_dates := set(partition_dates).difference(rewritten_dates):
            warehouse.append(
                table,
                transform(
                    semi_join(
                        warehouse.read(tables.STATION_HOUR, appended_dates),
                        changed_times,
                    )
                ),
            )

    location_days = checkpoint(
        star.location_days(warehouse.read(tables.STATION_HOUR, partition_dates))
    )
    locations, *_ = run_concurrently(
        warehouse.spark,
        lambda: _rebuild_location_dimension(location_days, partition_dates, warehouse),
        lambda: update_from_station_hours(
            tables.AIR_QUALITY_FACT, star.build_fact_table
        ),
        lambda: update_from_station_hours(tables.AQI_WIDE, build_wide_table),
    )
    _update_rollups(changed_times, partition_dates, locations, warehouse)
    # Write these two last: until they are replaced, a retry detects the same location changes.
    warehouse.rewrite(tables.DIM_LOCATION, lambda _: locations)
    warehouse.replace_partitions(tables.LOCATION_DAYS, location_days)


def _rebuild_location_dimension(
    location_days: DataFrame, partition_dates: list[date], warehouse: Warehouse
) -> DataFrame:
    """Return the location dimension after replacing the data for ``partition_dates`` with ``location_days``.

    Other partitions are read only if a location was removed from these dates.
    """
    warehouse.recover(tables.DIM_LOCATION)
    existing_df = warehouse.read(tables.DIM_LOCATION)
    previous_locations = warehouse.read(tables.LOCATION_DAYS, partition_dates).select(
        *existing_df.columns
    )
    removed_locations = materialize_keys(
        anti_join(previous_locations, location_days.select(*existing_df.columns))
    )
    if not removed_locations.isEmpty():
        other_dates = set(warehouse.partitions(tables.LOCATION_DAYS)) - set(
            map(str, partition_dates)
        )
        location_days = location_days.unionByName(
            semi_join(
                warehouse.read(tables.LOCATION_DAYS, other_dates), removed_locations
            )
        )
    return checkpoint(
        replace_matching(existing_df, removed_locations, location_days).distinct()
    )


def _update_rollups(
    changed_times: DataFrame,
    partition_dates: list[date],
    locations: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Update the city rollups for ``changed_times``.

    Cities that gained or lost a dimension row for an existing location key are also backfilled for other timestamps.
    """
    existing_df = warehouse.read(tables.DIM_LOCATION)
    symmetric_diff = (
        existing_df.unionByName(locations)
        .groupBy(*existing_df.columns)
        .count()
        .filter("count = 1")
    )
    renamed_locations = materialize_keys(
        semi_join(symmetric_diff, existing_df.select("location_pk").distinct()).select(
            "location_pk", *CITY
        )
    )
    backfill_cities = renamed_locations.select(*CITY)

    fact_df = semi_join(
        warehouse.read(tables.AIR_QUALITY_FACT, partition_dates), changed_times
    )
    updates_df = star.city_hours(fact_df, anti_join(locations, backfill_cities))
    if not renamed_locations.isEmpty():
        location_days = semi_join(
            warehouse.read(tables.LOCATION_DAYS),
            renamed_locations.select("location_pk"),
        )
        partition_dates = sorted(
            {*partition_dates, *get_partition_dates(location_days, "measurement_date")}
        )
        backfill_locations = semi_join(locations, backfill_cities)
        backfill_keys = materialize_keys(
            backfill_locations.selectExpr("location_pk AS location_fk")
        )
        backfill_fact_df = semi_join(
            warehouse.read(tables.AIR_QUALITY_FACT, partition_dates), backfill_keys
        )
        updates_df = updates_df.unionByName(
            star.city_hours(backfill_fact_df, backfill_locations)
        )

    warehouse.upsert(
        tables.CITY_HOUR,
        updates_df,
        [changed_times.toDF("measurement_time"), backfill_cities],
        partition_dates,
    )
    warehouse.replace_partitions(
        tables.CITY_DAY,
        star.city_days(warehouse.read(tables.CITY_HOUR, partition_dates)),
    )


def _store_and_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, *also_store: Callable
) -> DataFrame:
    run_concurrently(
        spark,
        lambda: store_long_readings(STATION_READINGS.read(spark, data_dir), warehouse),
        *also_store,
    )
    return merge_readings(
        snapshots.with_fileless_load_audit(RESENT_READINGS.read(spark, data_dir)),
        warehouse,
    )


def merge_resent_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write ``station_readings``, merge in ``resent_readings`` and return the merged table's file inventory."""
    warehouse = Warehouse(spark, root)
    merge_actions = _store_and_merge(spark, data_dir, warehouse)
    merged_df = warehouse.read(tables.CLEAN_READINGS)
    return summarise_in_small_tasks(
        merged_df,
        lambda readings: corrections.build_file_inventory(readings, merge_actions),
    )


def refresh_after_resend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the warehouse from ``station_readings``, apply ``resent_readings`` and return the diff for each city-day."""
    warehouse = Warehouse(spark, root)
    merge_actions = _store_and_merge(
        spark,
        data_dir,
        warehouse,
        # This also writes the quarantine table, so it must finish before the merge starts.
        lambda: store_model(STATION_READINGS.read(spark, data_dir), warehouse),
    )
    before_df = checkpoint(warehouse.read(tables.CITY_DAY))
    update_model(merge_actions, warehouse)
    return corrections.diff_city_days(before_df, warehouse.read(tables.CITY_DAY))


def feed_to_state_maps(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land ``feed_responses`` alongside ``landed_files``, load both, refresh and return every state's daily maps.

    Each stage detects its own pending work, so calling again with the same ``root`` resumes the run.
    """
    warehouse = Warehouse(spark, root)
    landing_folder = LandingFolder(spark, f"{warehouse.root}/landing")
    existing_files = LANDED_FILES.read(spark, data_dir)
    run_concurrently(
        spark,
        lambda: land(
            FEED_RESPONSES.read(spark, data_dir), landing_folder, existing_files
        ),
        lambda: load_pending(existing_files, warehouse),
    )
    load_pending(landing_folder, warehouse)
    refresh(warehouse)
    return dashboards.build_state_maps(
        warehouse.read(tables.CITY_DAY), warehouse.read(tables.DIM_LOCATION)
    )
