"""Input table definitions. Each table is a file or directory named ``NAME.parquet`` in the data directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline.runtime import scan_in_small_tasks

# By default, the file stream source ignores files more than a week older than the newest file it has seen.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(64 * 2**30)}

READING_COLUMNS = (
    "index_record_ts timestamp_ntz, country string, state string, city string, station string,"
    " latitude decimal(12,7), longitude decimal(12,7), pollutant_id string, pollutant_max string,"
    " pollutant_min string, pollutant_avg string, feed string, file_name string, file_load_ts timestamp_ntz"
)


@dataclass(frozen=True)
class InputTable:
    """An input table and its schema. ``dense`` tables have many rows per byte and are read in smaller splits."""

    name: str
    schema: str
    dense: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self._scan(
            spark,
            lambda session: session.read.schema(self.schema).parquet(
                self.path(data_dir)
            ),
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a file stream, including files added later."""
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        pattern = f"{data_dir}/{{{self.name}}}.parquet"

        def read_stream(session: SparkSession) -> DataFrame:
            return (
                session.readStream.schema(self.schema)
                .options(**FILE_STREAM_OPTIONS)
                .parquet(pattern)
            )

        return self._scan(spark, read_stream)

    def _scan(
        self, spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
    ) -> DataFrame:
        return scan_in_small_tasks(spark, read_fn) if self.dense else read_fn(spark)


FEED_RESPONSES = InputTable(
    "feed_responses",
    "response_id bigint, feed string, requested_at timestamp_ntz, endpoint string, record_limit int,"
    " http_status int, payload string",
)
LANDED_FILES = InputTable(
    "landed_files",
    "file_name string, feed string, file_load_ts timestamp_ntz, payload string",
)
LOAD_HISTORY = InputTable(
    "load_history", "raw_id bigint, file_name string, loaded_at timestamp_ntz"
)
STATION_READINGS = InputTable("station_readings", READING_COLUMNS, dense=True)
RESENT_READINGS = InputTable("resent_readings", READING_COLUMNS, dense=True)
DASHBOARD_REQUESTS = InputTable(
    "dashboard_requests",
    "request_id bigint, requested_at timestamp_ntz, dashboard string, state string, city string,"
    " station string, selected_date date",
)
POLLUTANT_LIMITS = InputTable(
    "pollutant_limits",
    "limit_id bigint, country string, pollutant string, averaging_hours int, limit_value decimal(18,6),"
    " valid_from date, valid_to date",
)

INPUTS = (
    FEED_RESPONSES,
    LANDED_FILES,
    LOAD_HISTORY,
    STATION_READINGS,
    RESENT_READINGS,
    DASHBOARD_REQUESTS,
    POLLUTANT_LIMITS,
)
