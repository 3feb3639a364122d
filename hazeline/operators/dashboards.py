"""Datasets for the two dashboards: the daily station trend and the daily state map."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    row_number,
    struct,
    to_date,
)

from hazeline.columns import (
    CITY,
    MEASURE_COLUMNS,
    COORDINATE_COLUMNS,
    POLLUTANTS,
    PUBLISHED_MEASURE_COLUMNS,
    SCORE_COLUMNS,
)
from hazeline.functions.aqi import aqi_color, bubble_radius
from hazeline.functions.times import seconds_between
from hazeline.functions.values import VALUE_TYPE
from hazeline.operators.joins import (
    skew_aware_join,
    join_null_safe,
    materialize_keys,
    semi_join,
    anti_join,
)
from hazeline.operators.ranking import with_row_number, with_running_total
from hazeline.operators.station_hours import (
    decode_ranks,
    aggregate_max_ranks,
    with_aqi_score,
)
from hazeline.runtime import checkpoint

STATION_SELECTION = ["state", "city", "station"]
TREND_SELECTION = [*STATION_SELECTION, "selected_date"]
MAP_SELECTION = ["state", "selected_date"]


def get_state_options(locations: DataFrame) -> DataFrame:
    """Return the distinct states, numbered in ascending order."""
    return with_row_number(
        locations.select("state").distinct(), [], [asc_nulls_last("state")]
    )


def get_city_options(locations: DataFrame) -> DataFrame:
    """Return each state's cities, numbered in descending order."""
    return _get_cascading_options(locations, ["state"], "city")


def get_station_options(locations: DataFrame) -> DataFrame:
    """Return each city's stations, numbered in descending order."""
    return _get_cascading_options(locations, ["state", "city"], "station")


def get_date_options(dates: DataFrame) -> DataFrame:
    """Return the distinct dates in the date dimension, numbered newest first."""
    days = dates.select(
        to_date("measurement_time").alias("measurement_date")
    ).distinct()
    return with_row_number(days, [], [desc("measurement_date")])


def _get_cascading_options(
    locations: DataFrame, parent_columns: list[str], option_column: str
) -> DataFrame:
    options = (
        locations.dropna(subset=parent_columns)
        .select(*parent_columns, option_column)
        .distinct()
    )
    return with_row_number(options, parent_columns, [desc_nulls_first(option_column)])


def get_trend_selections(requests: DataFrame) -> DataFrame:
    """Return the distinct selections made in the station trend dashboard."""
    return requests.filter("dashboard = 'trend'").select(*TREND_SELECTION).distinct()


def get_map_selections(requests: DataFrame) -> DataFrame:
    """Return the distinct selections made in the map dashboard."""
    return requests.filter("dashboard = 'map'").select(*MAP_SELECTION).distinct()


def filter_to_selected_points(
    readings: DataFrame, selected_locations: DataFrame
) -> DataFrame:
    """Keep the readings that match a selected location's coordinates and ``selected_date``, regardless of name."""
    point_date_keys = materialize_keys(
        selected_locations.select(*COORDINATE_COLUMNS, "selected_date")
    )
    with_date = readings.withColumn("selected_date", to_date("index_record_ts"))
    return semi_join(with_date, point_date_keys).drop("selected_date")


def build_station_trends(fact: DataFrame, selected_locations: DataFrame) -> DataFrame:
    """Join the fact table to the selected location dimension rows on location key and ``selected_date``."""
    with_date = fact.withColumn("selected_date", to_date("index_record_ts"))
    locations = selected_locations.withColumnRenamed("location_pk", "location_fk")
    joined = skew_aware_join(
        with_date,
        locations,
        ["location_fk", "selected_date"],
        spread_by=["index_record_ts", *MEASURE_COLUMNS],
    )
    return joined.selectExpr(
        *TREND_SELECTION,
        "index_record_ts AS measurement_time",
        "hour(index_record_ts) AS hour",
        *(
            f"try_cast({coordinate} AS decimal(10,7)) AS {coordinate}"
            for coordinate in COORDINATE_COLUMNS
        ),
        *MEASURE_COLUMNS,
        *SCORE_COLUMNS,
    )


def build_chart_points(trends: DataFrame) -> DataFrame:
    """Unpivot each trend row into nine labelled points: one for the AQI line, seven for pollutants and one for the map."""
    pollutant_series = [
        ("pollutants", pollutant.caption, pollutant.measure) for pollutant in POLLUTANTS
    ]
    series = [("aqi", "AQI", "aqi"), *pollutant_series, ("point", "AQI", "aqi")]
    stack_args = ", ".join(
        f"'{chart}', '{caption}', {column}" for chart, caption, column in series
    )
    return trends.selectExpr(
        "*", f"stack({len(series)}, {stack_args}) AS (chart, series, value)"
    ).selectExpr(
        *TREND_SELECTION,
        "hour",
        "chart",
        "series",
        "value",
        "if(chart = 'point', double(latitude), NULL) AS lat",
        "if(chart = 'point', double(longitude), NULL) AS lon",
    )


def get_anchor_locations(locations: DataFrame) -> DataFrame:
    """Return the rows with each city's minimum ``location_pk``, including ties. These position the city on the map."""
    # A rank window would cause skew by sending all rows that share an anchor point to one task.
    min_keys = locations.groupBy(*CITY).agg(F.min("location_pk").alias("location_pk"))
    return locations.join(min_keys, [*CITY, "location_pk"], "left_semi")


def build_state_maps(city_days: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one coloured map bubble per city-day and anchor location of that city."""
    anchors = get_anchor_locations(locations).select(*CITY, *COORDINATE_COLUMNS)
    return skew_aware_join(
        city_days, anchors, CITY, spread_by=["measurement_date"]
    ).select(
        "state",
        col("measurement_date").alias("selected_date"),
        "country",
        "city",
        *(col(coordinate).cast("double") for coordinate in COORDINATE_COLUMNS),
        "aqi",
        aqi_color("aqi").alias("color"),
        bubble_radius("aqi").alias("radius"),
    )


def compute_map_centers(maps: DataFrame) -> DataFrame:
    """Compute each map's bubble count and the unweighted mean of the bubble coordinates."""
    return maps.groupBy(*MAP_SELECTION).agg(
        count("*").alias("bubbles"), *(avg(c).alias(c) for c in COORDINATE_COLUMNS)
    )


def preview_rollup(rollup: DataFrame, period_column: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of a city rollup by location, then time, in a schema common to both grains."""
    sort_order = [asc_nulls_last(column) for column in (*CITY, period_column)]
    return (
        rollup.orderBy(*sort_order)
        .limit(limit)
        .withColumns(
            {
                column: col(column).cast(VALUE_TYPE)
                for column in (*MEASURE_COLUMNS, "aqi")
            }
        )
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("position"),
            col(period_column).cast("timestamp_ntz").alias("period_start"),
            *CITY,
            *PUBLISHED_MEASURE_COLUMNS,
            *SCORE_COLUMNS,
        )
    )


def find_requests_without_data(
    requests: DataFrame, location_days: DataFrame
) -> DataFrame:
    """Return requests that produce an empty dashboard, with the reason: 'incomplete', 'unknown_place' or 'no_readings'.

    As in the dashboards, a place matches the readings at every point ever recorded for it in the output
    of `location_days`, and maps include only cities with no null name columns.
    """

    def find_unmatched_requests(
        dashboard: str, place_columns: list[str], visible_locations: DataFrame
    ) -> DataFrame:
        selection_columns = [*place_columns, "selected_date"]
        dashboard_requests = requests.filter(col("dashboard") == dashboard)
        points = visible_locations.select(*place_columns, "location_pk").distinct()
        requested_points = skew_aware_join(
            dashboard_requests.select(*selection_columns).distinct(),
            points,
            place_columns,
            spread_by=["selected_date"],
        )
        matched = semi_join(
            requested_points,
            location_days.selectExpr(
                "location_pk", "measurement_date AS selected_date"
            ).distinct(),
        )
        reason_sql = f"""CASE WHEN {" OR ".join(f"{column} IS NULL" for column in selection_columns)} THEN 'incomplete'
                          WHEN known THEN 'no_readings' ELSE 'unknown_place' END"""
        known_places = location_days.selectExpr(
            *place_columns, "true AS known"
        ).distinct()
        unmatched = join_null_safe(
            anti_join(
                dashboard_requests, matched.select(*selection_columns).distinct()
            ),
            known_places,
            place_columns,
            "left",
        )
        return unmatched.selectExpr(
            "request_id", "dashboard", f"{reason_sql} AS reason"
        )

    unmatched_map_requests = find_unmatched_requests(
        "map", ["state"], location_days.dropna(subset=CITY)
    )
    return (
        find_unmatched_requests("trend", STATION_SELECTION, location_days)
        .union(unmatched_map_requests)
        .distinct()
    )


def get_aqi_as_of_request(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """For each trend request, return the station's latest AQI whose readings had all been loaded by the request time.

    This is an as-of join. Load events and requests are unioned into one timeline per station, which is
    range-partitioned evenly so that a hot station spans many tasks. Each request gets a running count of
    the preceding load events, which is the equi-join key for looking up the latest AQI at that point.
    """
    station_hours = with_aqi_score(
        decode_ranks(
            aggregate_max_ranks(readings, F.max("file_load_ts").alias("known_at"))
        )
    )
    load_order_window = Window.partitionBy(*reversed(STATION_SELECTION)).orderBy(
        "time", "index_record_ts"
    )
    load_events = checkpoint(
        station_hours.dropna(subset=STATION_SELECTION)
        .groupBy(*STATION_SELECTION, "index_record_ts")
        .agg(F.max("aqi").alias("aqi"), F.max("known_at").alias("time"))
        .select(
            *STATION_SELECTION,
            "time",
            count("*").over(load_order_window).alias("landed"),
            F.max(struct("index_record_ts", "aqi"))
            .over(load_order_window)
            .alias("newest"),
        )
    )
    trend_requests = requests.filter("dashboard = 'trend'").selectExpr(
        *STATION_SELECTION, "requested_at AS time", "request_id"
    )
    timeline = load_events.drop("newest").unionByName(
        trend_requests.distinct(), allowMissingColumns=True
    )
    # Load events have a null request_id, so they sort before requests with the same timestamp.
    with_load_count = with_running_total(
        timeline,
        STATION_SELECTION,
        ["time", "request_id", "landed"],
        expr("nvl2(landed, 1, 0)"),
    )
    return (
        with_load_count.filter("landed IS NULL")
        .withColumn("landed", col("running"))
        .join(load_events.drop("time"), [*STATION_SELECTION, "landed"], "left")
        .select(
            "request_id",
            col("newest.index_record_ts").alias("measurement_time"),
            "newest.aqi",
            seconds_between("newest.index_record_ts", "time").alias("age_seconds"),
        )
    )
