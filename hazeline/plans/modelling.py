"""Full builds of the clean and consumption layers, either end to end or one table at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, least, lit

from hazeline.columns import MEASURE_COLUMNS
from hazeline.functions import aqi, values
from hazeline.operators import snapshots, star
from hazeline.operators.joins import union_all
from hazeline.operators.station_hours import (
    STATION_HOUR_KEY,
    pivot_max_by_pollutant,
    station_hours,
    find_unparseable_readings,
    build_wide_table,
)
from hazeline.plans import derived
from hazeline.plans.loading import (
    ATTEMPTED_THROUGH,
    REFRESHED_THROUGH,
    get_last_batch_id,
    reload_all,
)
from hazeline.runtime import run_concurrently
from hazeline.sources import tables
from hazeline.sources.inputs import LANDED_FILES, STATION_READINGS
from hazeline.sources.warehouse import Table, Warehouse, is_clustered

PREVIEW_ROWS = 10


def store_readings(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the raw snapshots and write their records as long-format readings.

    All records of a file belong to one partition, so the shuffle runs before flattening, on far fewer rows.
    """
    deduplicated_df = warehouse.by_folder(
        tables.CLEAN_READINGS, snapshots.deduplicate_snapshots(raw_df)
    )
    return warehouse.replace(
        tables.CLEAN_READINGS,
        snapshots.flatten_records(deduplicated_df),
        clustered=True,
    )


def store_long_readings(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write readings that are already in long format, shuffling only if the input is not clustered by date."""
    audited_df = snapshots.with_fileless_load_audit(readings)
    return warehouse.replace(
        tables.CLEAN_READINGS,
        audited_df,
        clustered=is_clustered(audited_df, tables.CLEAN_READINGS),
    )


def store_station_hours(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the station-hour table and quarantine readings with unparseable values."""
    station_hours_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.STATION_HOUR, station_hours(readings)),
        lambda: warehouse.replace(
            tables.REJECTED_READINGS, find_unparseable_readings(readings)
        ),
    )
    return station_hours_df


def store_model(readings: DataFrame, warehouse: Warehouse) -> None:
    """Write every table downstream of the long-format readings, building each from its persisted upstream table."""
    station_hours_df = store_station_hours(readings, warehouse)

    def store_locations() -> DataFrame:
        location_days = warehouse.replace(
            tables.LOCATION_DAYS, star.location_days(station_hours_df)
        )
        return warehouse.replace(
            tables.DIM_LOCATION, star.build_location_dimension(location_days)
        )

    def store_star_and_rollups() -> None:
        fact_df, locations = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                tables.AIR_QUALITY_FACT,
                star.build_fact_table(station_hours_df),
                clustered=True,
            ),
            store_locations,
        )
        city_hours_df = warehouse.replace(
            tables.CITY_HOUR, star.city_hours(fact_df, locations)
        )
        warehouse.replace(tables.CITY_DAY, star.city_days(city_hours_df))

    def store_date_and_wide_tables() -> None:
        warehouse.replace(tables.DIM_DATE, star.build_date_dimension(station_hours_df))
        warehouse.replace(
            tables.AQI_WIDE, build_wide_table(station_hours_df), clustered=True
        )

    run_concurrently(
        warehouse.spark, store_star_and_rollups, store_date_and_wide_tables
    )


def rebuild(warehouse: Warehouse, source: Warehouse | None = None) -> None:
    """Rebuild all derived tables from the raw table of ``source``, which defaults to ``warehouse``."""
    source = source or warehouse
    last_batch_id = get_last_batch_id(source)
    warehouse.set_note(REFRESHED_THROUGH, None)
    warehouse.set_note(ATTEMPTED_THROUGH, None)
    store_model(
        store_readings(
            source.read(tables.RAW_SNAPSHOTS, range(last_batch_id + 1)), warehouse
        ),
        warehouse,
    )
    warehouse.set_note(REFRESHED_THROUGH, last_batch_id)


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all layers from ``landed_files``, overwriting any previous build, and return the city-day table."""
    warehouse = Warehouse(spark, root)
    reload_all(LANDED_FILES.read(spark, data_dir), warehouse)
    rebuild(warehouse)
    return warehouse.read(tables.CITY_DAY)


def clean_readings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load ``landed_files`` and write the records of each snapshot's latest file as long-format readings."""
    warehouse = Warehouse(spark, root)
    raw_df = reload_all(LANDED_FILES.read(spark, data_dir), warehouse)
    return store_readings(raw_df, warehouse).drop("file_md5", "loaded_at")


def station_hour(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one pivoted, rounded, zero-filled row per snapshot time and station."""
    return store_station_hours(
        STATION_READINGS.read(spark, data_dir), Warehouse(spark, root)
    )


def aqi_wide(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the station-hours with calendar columns, prominent pollutant and AQI."""
    return Warehouse(spark, root).replace(
        tables.AQI_WIDE, derived.load_wide_table(spark, data_dir)
    )


def dim_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the date dimension: one keyed row per snapshot time."""
    return Warehouse(spark, root).replace(
        tables.DIM_DATE, derived.load_date_dimension(spark, data_dir)
    )


def dim_location(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the location dimension: distinct names and coordinates, keyed by the coordinates."""
    return Warehouse(spark, root).replace(
        tables.DIM_LOCATION, derived.locations(spark, data_dir)
    )


def air_quality_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the fact table: keys, measures and AQI for each station-hour."""
    return Warehouse(spark, root).replace(
        tables.AIR_QUALITY_FACT, star.build_fact_table(derived.hours(spark, data_dir))
    )


def city_hour(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each city's pollutant means and AQI per snapshot time."""
    return Warehouse(spark, root).replace(
        tables.CITY_HOUR, derived.StarSchema(spark, data_dir).city_hours()
    )


def city_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each city's daily pollutant means, prominent pollutant and AQI."""
    return Warehouse(spark, root).replace(
        tables.CITY_DAY, derived.StarSchema(spark, data_dir).city_days()
    )


def get_table_row_count(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return one row with a stored table's name, layer and row count."""
    metadata_cols = lit(table.name).alias("table_name"), lit(table.layer).alias("layer")
    return warehouse.read(table).select(*metadata_cols, count("*").alias("row_count"))


def get_table_overview(
    warehouse: Warehouse, table: Table, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the `get_table_row_count` result with up to ``preview_rows`` arbitrary rows as JSON."""
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    preview_df = (
        warehouse.read(table)
        .limit(preview_rows)
        .selectExpr(f"collect_list({json_expr})")
    )
    preview_count = least("row_count", lit(preview_rows)).cast("int")
    return get_table_row_count(warehouse, table).withColumns(
        {"preview_rows": preview_count, "preview": preview_df.scalar()}
    )


def check_stored_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the seven modelled tables, then read each one back and return its row count and a preview."""
    warehouse = Warehouse(spark, root)
    store_model(STATION_READINGS.read(spark, data_dir), warehouse)
    return union_all(
        map(partial(get_table_overview, warehouse), tables.MODELLED_TABLES)
    )


def sql_aqi_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the AQI rules as SQL functions and apply them to unrounded, nullable values in a SQL query."""
    aqi.register_sql_functions(spark)
    readings = STATION_READINGS.read(spark, data_dir)
    unrounded_df = pivot_max_by_pollutant(
        readings, values.parse_number("pollutant_avg", data_type="double")
    )
    measures_sql = ", ".join(MEASURE_COLUMNS)
    return spark.sql(
        f"""
        SELECT {", ".join(STATION_HOUR_KEY)},
               prominent_index({measures_sql}) AS prominent_pollutant,
               three_sub_index_criteria({measures_sql}) AS score,
               get_int(pm25_avg) AS pm25_whole,
               if(score = {aqi.MAX_COVERAGE_SCORE}, get_int(greatest({measures_sql})), 0) AS aqi
        FROM {{unrounded}}
        """,
        unrounded=unrounded_df.withColumn("state", values.normalize_state_name()),
    )
