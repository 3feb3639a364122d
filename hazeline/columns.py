"""Definitions of the seven pollutants and the column groups shared across tables."""

from typing import NamedTuple


class Pollutant(NamedTuple):
    label: str
    feed_id: str
    measure: str
    caption: str


# Output label, lowercase feed id, wide-format column name and chart caption. The order breaks ties.
POLLUTANTS = (
    Pollutant("PM25", "pm2.5", "pm25_avg", "PM2.5"),
    Pollutant("PM10", "pm10", "pm10_avg", "PM10"),
    Pollutant("SO2", "so2", "so2_avg", "SO2"),
    Pollutant("NO2", "no2", "no2_avg", "NO2"),
    Pollutant("NH3", "nh3", "nh3_avg", "NH3"),
    Pollutant("CO", "co", "co_avg", "CO"),
    Pollutant("O3", "ozone", "o3_avg", "O3"),
)

POLLUTANT_LABELS = [pollutant.label for pollutant in POLLUTANTS]
MEASURE_COLUMNS = [pollutant.measure for pollutant in POLLUTANTS]
# The consumption layer lists PM10 first.
PUBLISHED_MEASURE_COLUMNS = [
    "pm10_avg",
    "pm25_avg",
    "so2_avg",
    "no2_avg",
    "nh3_avg",
    "co_avg",
    "o3_avg",
]
SCORE_COLUMNS = ["prominent_pollutant", "aqi"]

STATE_COLUMNS = ["country", "state"]
CITY = [*STATE_COLUMNS, "city"]
STATION = [*CITY, "station"]
COORDINATE_COLUMNS = ["latitude", "longitude"]
LOCATION_COLUMNS = [*STATION, *COORDINATE_COLUMNS]

SNAPSHOT_COLUMNS = ["feed", "index_record_ts"]
# When a snapshot has multiple files, the one that sorts last by these columns is used.
FILE_VERSION_COLUMNS = ["file_load_ts", "file_name"]
