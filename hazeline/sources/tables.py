"""Core warehouse table definitions, from raw documents to daily city rollups."""

from hazeline.columns import MEASURE_COLUMNS, PUBLISHED_MEASURE_COLUMNS
from hazeline.sources.inputs import READING_COLUMNS
from hazeline.sources.warehouse import Table


def columns_ddl(names: list[str], data_type: str) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


CITY_COLUMNS = "country string, state string, city string"
STATION_COLUMNS = f"{CITY_COLUMNS}, station string"
POINT_COLUMNS = "latitude decimal(12,7), longitude decimal(12,7)"
_CALENDAR_COLUMNS = (
    "aqi_year int, aqi_month int, aqi_quarter int, aqi_day int, aqi_hour int"
)
_LOAD_AUDIT_COLUMNS = "file_md5 string, loaded_at timestamp_ntz"
# Documents expand about 20x when decompressed, so the default row group size could run a reader out of memory.
DOCUMENT_ROW_GROUP_MIB = 8


def _scored_columns_ddl(data_type: str) -> str:
    return f"{columns_ddl(PUBLISHED_MEASURE_COLUMNS, data_type)}, prominent_pollutant string, aqi {data_type}"


RAW_SNAPSHOTS = Table(
    "stage",
    "raw_snapshots",
    "id bigint, feed string, file_name string, index_record_ts timestamp_ntz, record_count bigint,"
    f" json_version string, file_load_ts timestamp_ntz, {_LOAD_AUDIT_COLUMNS}, payload string, load_batch bigint",
    split_by="load_batch",
    row_group_mib=DOCUMENT_ROW_GROUP_MIB,
)
REJECTED_FILES = Table(
    "quarantine",
    "rejected_files",
    f"feed string, file_name string, file_load_ts timestamp_ntz, {_LOAD_AUDIT_COLUMNS}, payload string, fault string",
    split_by="fault",
    row_group_mib=DOCUMENT_ROW_GROUP_MIB,
)
REJECTED_READINGS = Table(
    "quarantine", "rejected_readings", READING_COLUMNS, dated_by="index_record_ts"
)

CLEAN_READINGS = Table(
    "clean",
    "clean_readings",
    f"{READING_COLUMNS}, {_LOAD_AUDIT_COLUMNS}",
    dated_by="index_record_ts",
    bucketed_by="feed",
)
STATION_HOUR = Table(
    "clean",
    "station_hour",
    f"index_record_ts timestamp_ntz, {STATION_COLUMNS}, {POINT_COLUMNS}, {columns_ddl(MEASURE_COLUMNS, 'bigint')}",
    dated_by="index_record_ts",
)
# Tracks which locations report on each day, so a refresh can remove a location without scanning the full history.
LOCATION_DAYS = Table(
    "clean",
    "location_days",
    f"measurement_date date, location_pk bigint, {POINT_COLUMNS}, {STATION_COLUMNS}",
    dated_by="measurement_date",
)

AQI_WIDE = Table(
    "consumption",
    "aqi_wide",
    f"index_record_ts timestamp_ntz, {_CALENDAR_COLUMNS}, {STATION_COLUMNS}, {POINT_COLUMNS}, {_scored_columns_ddl('bigint')}",
    dated_by="index_record_ts",
)
DIM_DATE = Table(
    "consumption",
    "dim_date",
    f"date_pk bigint, measurement_time timestamp_ntz, {_CALENDAR_COLUMNS}",
)
DIM_LOCATION = Table(
    "consumption",
    "dim_location",
    f"location_pk bigint, {POINT_COLUMNS}, {STATION_COLUMNS}",
)
AIR_QUALITY_FACT = Table(
    "consumption",
    "air_quality_fact",
    f"aqi_pk bigint, date_fk bigint, location_fk bigint, index_record_ts timestamp_ntz, {_scored_columns_ddl('bigint')}",
    dated_by="index_record_ts",
    sorted_by="location_fk",
)
CITY_HOUR = Table(
    "consumption",
    "city_hour",
    f"measurement_time timestamp_ntz, {CITY_COLUMNS}, {_scored_columns_ddl('decimal(18,6)')}",
    dated_by="measurement_time",
)
CITY_DAY = Table(
    "consumption",
    "city_day",
    f"measurement_date date, {CITY_COLUMNS}, {_scored_columns_ddl('bigint')}",
    dated_by="measurement_date",
    sorted_by="state",
)

MODELLED_TABLES = (
    STATION_HOUR,
    AQI_WIDE,
    DIM_DATE,
    DIM_LOCATION,
    AIR_QUALITY_FACT,
    CITY_HOUR,
    CITY_DAY,
)
DERIVED_TABLES = (CLEAN_READINGS, *MODELLED_TABLES)
ALL_TABLES = (
    RAW_SNAPSHOTS,
    REJECTED_FILES,
    REJECTED_READINGS,
    LOCATION_DAYS,
    *DERIVED_TABLES,
)
