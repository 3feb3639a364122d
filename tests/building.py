"""Builders for small input tables. All names and values are synthetic test data."""

import json
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.inputs import InputTable

START = datetime(2024, 3, 5)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,7)": pa.decimal128(12, 7),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def to_decimal_degrees(value) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.7f}")


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema string and rows given as tuples or dictionaries."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_input_rows(data_dir: Path, table: InputTable, rows: list) -> None:
    """Append rows to an input table as one new Parquet file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.schema, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def make_reading(
    time: datetime, pollutant_id, value, point=(12.5, 77.25), **overrides
) -> dict:
    return {
        "index_record_ts": time,
        "country": "Testland",
        "state": "Test_State",
        "city": "Alpha",
        "station": "A",
        "latitude": to_decimal_degrees(point[0]),
        "longitude": to_decimal_degrees(point[1]),
        "pollutant_id": pollutant_id,
        "pollutant_max": value,
        "pollutant_min": value,
        "pollutant_avg": value,
        "feed": "test_feed",
        "file_name": f"test_feed/{time:%Y%m%d%H%M}.json",
        "file_load_ts": time + timedelta(minutes=10),
        **overrides,
    }


def make_readings_for_aqi(time: datetime, aqi: int, **overrides) -> list[dict]:
    """Build the minimal set of readings that gives a station-hour the specified AQI."""
    return [
        make_reading(time, name, value, **overrides)
        for name, value in (("PM2.5", str(aqi)), ("NO2", "1"), ("CO", "1"))
    ]


def records(
    time: datetime, aqi: int, station="A", city="Alpha", point=(12.5, 77.25)
) -> list[dict]:
    """Build the same readings as `make_readings_for_aqi`, formatted as JSON document records."""
    common_fields = {
        "country": "Testland",
        "state": "Test_State",
        "city": city,
        "station": station,
    }
    common_fields |= {
        "last_update": f"{time:%d-%m-%Y %H:%M:%S}",
        "latitude": str(point[0]),
        "longitude": str(point[1]),
    }
    averages = {"PM2.5": str(aqi), "NO2": "1", "CO": "1"}
    return [
        {**common_fields, "pollutant_id": name, "avg_value": value}
        for name, value in averages.items()
    ]


def make_document(document_records: list, **header) -> str:
    return json.dumps(
        {
            "version": "1.0",
            "total": len(document_records),
            "records": document_records,
            **header,
        },
        indent=2,
    )


def make_landed_file(
    file_name: str, payload: str, landed_at: datetime = START, feed: str = "test_feed"
) -> dict:
    return {
        "file_name": file_name,
        "feed": feed,
        "file_load_ts": landed_at,
        "payload": payload,
    }


def make_response(
    response_id: int,
    payload: str | None,
    time=START,
    status: int | None = 200,
    **overrides,
) -> dict:
    return {
        "response_id": response_id,
        "feed": "test_feed",
        "requested_at": time,
        "endpoint": "https://feed.invalid/hourly",
        "record_limit": None,
        "http_status": status,
        "payload": payload,
        **overrides,
    }


def list_data_files(directory) -> set[Path]:
    """Return all Parquet files under a directory.

    Spark never reuses a file name, so an unchanged set means nothing was rewritten.
    """
    return set(Path(directory).rglob("*.parquet"))


def get_table_partitions(root, files: set[Path]) -> set[tuple[str, str]]:
    """Return (table name, day of month) pairs for warehouse data files. The day is empty for unpartitioned tables."""
    path_parts = (path.relative_to(root).parts for path in files)
    return {
        (table, rest[0][-2:] if len(rest) > 1 else "")
        for layer, table, *rest in path_parts
        if layer != "staging"
    }
