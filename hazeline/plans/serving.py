"""Dashboard queries: serve a single selection from a warehouse, or all logged selections in one batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazeline.functions.aqi import register_sql_functions
from hazeline.operators import dashboards, star
from hazeline.operators.joins import skew_aware_join, semi_join
from hazeline.operators.station_hours import station_hours
from hazeline.plans import derived
from hazeline.runtime import checkpoint
from hazeline.sources import tables
from hazeline.sources.inputs import DASHBOARD_REQUESTS, STATION_READINGS
from hazeline.sources.warehouse import Warehouse


def create_views(*warehouses: Warehouse) -> None:
    """Register the AQI SQL functions and a same-named view for each stored table. Later warehouses take precedence."""
    for warehouse in warehouses:
        register_sql_functions(warehouse.spark)
        for table in filter(warehouse.exists, tables.ALL_TABLES):
            warehouse.create_view(table)


def serve_filter_options(
    warehouse: Warehouse,
    state: str | None = None,
    city: str | None = None,
    station: str | None = None,
) -> DataFrame:
    """The options, in order, for the first of state, city, station and day that is still to be chosen."""
    locations = _read_locations(warehouse)
    if state is None:
        options = dashboards.get_state_options(locations)
    elif city is None:
        options = dashboards.get_city_options(
            _filter_by_selection(locations, state=state)
        )
    elif station is None:
        options = dashboards.get_station_options(
            _filter_by_selection(locations, state=state, city=city)
        )
    else:
        options = dashboards.get_date_options(warehouse.read(tables.DIM_DATE))
    return options.orderBy("position")


def serve_station_trend(
    warehouse: Warehouse, state: str, city: str, station: str, day: date
) -> DataFrame:
    """Return one station's trend for a day, ordered by time.

    The fact table scan is pruned to that day's partition and to the Parquet pages in the station's key range.
    """
    _validate_selection(state=state, city=city, station=station, day=day)
    selected_locations = _filter_by_selection(
        _read_locations(warehouse), state=state, city=city, station=station
    )
    key_range = selected_locations.select(
        F.min("location_pk"), F.max("location_pk")
    ).first()
    fact_df = warehouse.read(tables.AIR_QUALITY_FACT, [day]).filter(
        col("location_fk").between(*key_range)
    )
    return dashboards.build_station_trends(
        fact_df, selected_locations.withColumn("selected_date", lit(day))
    ).orderBy("measurement_time")


def serve_state_map(warehouse: Warehouse, state: str, day: date) -> DataFrame:
    """Return one state's bubble map data for a day, reading only that day's partition of the rollup."""
    _validate_selection(state=state, day=day)
    city_days_df = _filter_by_selection(
        warehouse.read(tables.CITY_DAY, [day]), state=state
    )
    return dashboards.build_state_maps(city_days_df, _read_locations(warehouse))


def _read_locations(warehouse: Warehouse) -> DataFrame:
    if not warehouse.exists(tables.DIM_LOCATION):
        raise FileNotFoundError(f"No tables have been built in {warehouse.root}.")
    return warehouse.read(tables.DIM_LOCATION)


def _validate_selection(**choices) -> None:
    if missing := [name for name, value in choices.items() if value is None]:
        raise ValueError(f"The selection lacks: {', '.join(missing)}.")


def _filter_by_selection(df: DataFrame, **choices: str) -> DataFrame:
    """Filter on the selected values, which are bound as literals and never interpolated into SQL."""
    for column, value in choices.items():
        df = df.filter(col(column) == lit(value))
    return df


def _build_fact_for_locations(
    selected_locations: DataFrame, data_dir: str
) -> DataFrame:
    """Build fact rows for the selected locations and dates, filtering the readings before the pivot."""
    readings = STATION_READINGS.read(selected_locations.sparkSession, data_dir)
    return star.build_fact_table(
        checkpoint(
            station_hours(
                dashboards.filter_to_selected_points(readings, selected_locations)
            )
        )
    )


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state filter options in ascending order."""
    return dashboards.get_state_options(derived.locations(spark, data_dir))


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city filter options for each state, in descending order."""
    return dashboards.get_city_options(derived.locations(spark, data_dir))


def list_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station filter options for each city, in descending order."""
    return dashboards.get_station_options(derived.locations(spark, data_dir))


def list_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that have data, newest first."""
    return dashboards.get_date_options(derived.load_date_dimension(spark, data_dir))


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pollutant values and AQI for every station and day requested in ``dashboard_requests``."""
    selections = dashboards.get_trend_selections(
        DASHBOARD_REQUESTS.read(spark, data_dir)
    )
    selected_locations = checkpoint(
        derived.locations(spark, data_dir).join(
            selections, dashboards.STATION_SELECTION
        )
    )
    return dashboards.build_station_trends(
        _build_fact_for_locations(selected_locations, data_dir), selected_locations
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every requested station trend as labelled series for the AQI line, the pollutant charts and the map."""
    return dashboards.build_chart_points(station_trend(spark, data_dir))


def city_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station whose coordinates represent each city on the map, skipping cities with missing name fields."""
    return dashboards.get_anchor_locations(
        checkpoint(derived.locations(spark, data_dir))
    )


def state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's coordinates, AQI, colour and bubble size for every state and day in ``dashboard_requests``."""
    selections = dashboards.get_map_selections(DASHBOARD_REQUESTS.read(spark, data_dir))
    locations = checkpoint(derived.locations(spark, data_dir))
    selected_locations = skew_aware_join(
        locations, selections, ["state"], spread_by=["location_pk"]
    )
    city_hours_df = star.city_hours(
        _build_fact_for_locations(selected_locations, data_dir), locations
    )
    # Coordinates shared by two states also yield a partial day for the unselected state, so filter those rows out.
    city_days_df = semi_join(
        star.city_days(city_hours_df),
        selections.withColumnRenamed("selected_date", "measurement_date"),
    )
    return dashboards.build_state_maps(city_days_df, locations)


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre coordinates of each requested map."""
    return dashboards.compute_map_centers(state_map(spark, data_dir))


def first_rollup_rows(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` rows of both the hourly and the daily city rollup, by location and time."""
    city_hours_df = checkpoint(derived.StarSchema(spark, data_dir).city_hours())
    hourly_preview = dashboards.preview_rollup(city_hours_df, "measurement_time", limit)
    daily_preview = dashboards.preview_rollup(
        star.city_days(city_hours_df), "measurement_date", limit
    )
    return hourly_preview.selectExpr("'hour' AS grain", "*").unionByName(
        daily_preview.selectExpr("'day' AS grain", "*")
    )


def aqi_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected station's latest landed AQI as of each trend request, along with its age."""
    readings = STATION_READINGS.read(spark, data_dir)
    requests = DASHBOARD_REQUESTS.read(spark, data_dir)
    return dashboards.get_aqi_as_of_request(readings, requests)


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboard requests that return no rows, with the reason for each."""
    location_days = checkpoint(
        star.location_days(STATION_READINGS.read(spark, data_dir))
    )
    return dashboards.find_requests_without_data(
        DASHBOARD_REQUESTS.read(spark, data_dir), location_days
    )
