"""Measured hourly series, in which missing stays apart from zero, and analyses along them.

Windows here run over one station or city *after* reduction to clock hours. However many readings
that key has, its window holds one row per hour of history. Pollutants are windowed side by side
and unpivoted last, so that a seventh of the rows is shuffled and sorted.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from hazeline.columns import CITY, POLLUTANT_LABELS, COORDINATE_COLUMNS, STATION
from hazeline.functions import values
from hazeline.functions.aqi import SEVERE_AQI
from hazeline.functions.times import to_epoch_hour, from_epoch_hour
from hazeline.runtime import checkpoint

SENSOR_KEY = [*STATION, "pollutant"]


def pivot_hourly_measurements(
    readings: DataFrame, labels: Sequence[str] = POLLUTANT_LABELS
) -> DataFrame:
    """One row per fully named station and clock hour, with a column for each pollutant in ``labels``.

    It holds the hour's greatest non-negative number, or null; hours without any are left out. The
    hour comes both as ``hour_ts`` and as a consecutive ``hour_number``.
    """
    measured = readings.dropna(subset=STATION).withColumns(
        {
            "state": values.normalize_state_name(),
            "hour_number": to_epoch_hour("index_record_ts"),
            "pollutant": values.pollutant_label("pollutant_id", labels),
            "value": values.parse_number(
                "pollutant_avg", values.UNSIGNED_NUMBER_PATTERN
            ),
        }
    )
    if len(labels) < len(POLLUTANT_LABELS):
        # The aggregate ignores other pollutants anyway; filtering pays only where it drops most rows.
        measured = measured.filter("pollutant IS NOT NULL")
    return (
        measured.groupBy(*STATION, "hour_number")
        .agg(
            *(
                expr(f"max(if(pollutant = '{label}', value, NULL)) AS {label}")
                for label in labels
            )
        )
        .dropna(how="all", subset=list(labels))
        .withColumn("hour_ts", from_epoch_hour("hour_number"))
    )


def unpivot_measurements(hours: DataFrame) -> DataFrame:
    """Unpivot `measured_hours` to ``pollutant`` and ``value``. Unlike ``unpivot``, this keeps the partitioning."""
    labels = [label for label in POLLUTANT_LABELS if label in hours.columns]
    others = [column for column in hours.columns if column not in labels]
    stacked = ", ".join(f"'{label}', {label}" for label in labels)
    unpivoted = hours.selectExpr(
        *others, f"stack({len(labels)}, {stacked}) AS (pollutant, value)"
    )
    return unpivoted.filter("value IS NOT NULL")


def station_hour_window() -> WindowSpec:
    """A window over one station's `measured_hours`, with frames counted in clock hours."""
    # With the most telling name first, most comparisons of the sort end at the first column.
    return Window.partitionBy(*reversed(STATION)).orderBy("hour_number")


def _explode_pollutants(
    hours: DataFrame, fields: Callable[[str], dict[str, Column]]
) -> DataFrame:
    """One row per measured value, with the ``fields`` that are worked out from its pollutant's column."""
    packed = {
        label: when(
            isnotnull(label),
            struct(*(field.alias(name) for name, field in fields(label).items())),
        )
        for label in POLLUTANT_LABELS
    }
    return unpivot_measurements(hours.withColumns(packed)).select(
        *SENSOR_KEY, "hour_number", "hour_ts", "value.*"
    )


def compute_rolling_means(hours: DataFrame) -> DataFrame:
    """Each value's trailing 8-hour and 24-hour mean and 24-hour maximum. Missing hours are skipped."""
    frames = {span: station_hour_window().rangeBetween(1 - span, 0) for span in (8, 24)}

    def totals(label: str) -> dict[str, Column]:
        return {
            **{
                f"count_{span}": count(label).over(frame)
                for span, frame in frames.items()
            },
            **{
                f"sum_{span}": F.sum(label).over(frame)
                for span, frame in frames.items()
            },
            "peak": F.max(label).over(frames[24]),
        }

    # A sliding frame is summed anew for every row, and longs add far faster than decimals.
    millionths = hours.withColumns(
        {
            label: expr(f"bigint({label} * {values.MICROS_PER_UNIT})")
            for label in POLLUTANT_LABELS
        }
    )
    means = [
        (
            f"int(count_{span}) AS hours_{span}",
            f"sum_{span} / (count_{span} * {values.MICROS_PER_UNIT}) AS mean_{span}",
        )
        for span in frames
    ]
    peak = f"CAST(peak * 0.000001 AS {values.VALUE_TYPE}) AS max_24"
    return _explode_pollutants(millionths, totals).selectExpr(
        *SENSOR_KEY, "hour_ts", *chain(*means), peak
    )


def interpolate_gaps(hours: DataFrame, max_missing_hours: int = 3) -> DataFrame:
    """The long series plus linearly interpolated rows, marked ``filled``, for its short gaps."""
    within_reach = station_hour_window().rangeBetween(1, max_missing_hours + 1)

    def next_value(label: str) -> dict[str, Column]:
        return {
            "start": col(label),
            "end": first(label, ignorenulls=True).over(within_reach),
            "end_hour": F.min(expr(f"nvl2({label}, hour_number, NULL)")).over(
                within_reach
            ),
        }

    spans = _explode_pollutants(
        hours.withColumns(
            {label: expr(f"double({label})") for label in POLLUTANT_LABELS}
        ),
        next_value,
    )
    steps = expr("explode(sequence(0, coalesce(end_hour - hour_number - 1, 0)))")
    return spans.withColumn("step", steps).selectExpr(
        *SENSOR_KEY,
        "if(step = 0, hour_ts, hour_ts + step * INTERVAL 1 HOUR) AS hour_ts",
        "if(step = 0, start, start + (end - start) * step / (end_hour - hour_number)) AS value",
        "step > 0 AS filled",
    )


def find_repeated_value_runs(hours: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours in which a sensor gave the same value."""
    clock = station_hour_window()

    def changes(label: str, step: int) -> Column:
        adjacent = lead("hour_number", step).over(clock) == expr(
            f"hour_number + {step}"
        )
        return ~equal_null(when(adjacent, lead(label, step).over(clock)), col(label))

    def run(label: str) -> dict[str, Column]:
        since = F.max(when(changes(label, -1), col("hour_number"))).over(clock)
        return {"value": col(label), "since": since, "ends": changes(label, 1)}

    ends = _explode_pollutants(hours, run).withColumn(
        "hours", expr("bigint(hour_number - since + 1)")
    )
    return ends.filter(f"ends AND hours >= {min_hours}").select(
        *SENSOR_KEY,
        from_epoch_hour("since").alias("first_hour"),
        col("hour_ts").alias("last_hour"),
        "hours",
        "value",
    )


def find_outages(hours: DataFrame) -> DataFrame:
    """The stretches without any measurement after a station's first, up to the network's newest hour."""
    next_up = lead("hour_number").over(station_hour_window())
    last_up = checkpoint(
        hours.select(*STATION, "hour_number", next_up.alias("next_up")).filter(
            "NOT next_up <=> hour_number + 1"
        )
    )
    horizon = last_up.select(F.max("hour_number")).scalar()
    return (
        last_up.withColumn("last_down", coalesce(col("next_up") - 1, horizon))
        .filter("last_down > hour_number")
        .select(
            *STATION,
            from_epoch_hour("hour_number + 1").alias("first_hour"),
            from_epoch_hour("last_down").alias("last_hour"),
            expr("bigint(last_down - hour_number) AS hours"),
            isnull("next_up").alias("ongoing"),
        )
    )


def find_severe_episodes(
    city_hours: DataFrame, threshold: int = SEVERE_AQI
) -> DataFrame:
    """Each city's unbroken runs of clock hours with an AQI above ``threshold``, with their earliest peak."""
    severe = (
        city_hours.dropna(subset=CITY)
        .groupBy(*CITY, to_epoch_hour("measurement_time").alias("hour_number"))
        .agg(F.max("aqi").alias("aqi"))
        .filter(col("aqi") > threshold)
    )
    # Within a run, the hour and the row number rise together.
    run = col("hour_number") - row_number().over(
        Window.partitionBy(*CITY).orderBy("hour_number")
    )
    spells = severe.withColumn("run", run).groupBy(*CITY, "run")
    return spells.agg(
        from_epoch_hour("min(hour_number)").alias("first_hour"),
        from_epoch_hour("max(hour_number)").alias("last_hour"),
        count("*").alias("hours"),
        F.max("aqi").alias("peak_aqi"),
        from_epoch_hour("max_by(hour_number, struct(aqi, -hour_number))").alias(
            "peak_hour"
        ),
    ).drop("run")


def build_location_history(readings: DataFrame) -> DataFrame:
    """Where each station stood, as numbered validity periods: a slowly changing dimension of type 2.

    Stays are first merged within each day, so the window over a station's whole history sees one
    row per day and move instead of one per snapshot.
    """
    sightings = (
        readings.dropna(subset=[*STATION, *COORDINATE_COLUMNS])
        .withColumn("state", values.normalize_state_name())
        .select(
            *STATION, *COORDINATE_COLUMNS, col("index_record_ts").alias("valid_from")
        )
        .distinct()
        .withColumn("day", to_date("valid_from"))
        .repartition(*STATION, "day")
        .groupBy(*STATION, "day", "valid_from")
        .agg(
            F.min(struct(*COORDINATE_COLUMNS)).alias("point"), lit(1).alias("snapshots")
        )
    )
    stays = _merge_validity_periods(
        _merge_validity_periods(sightings, [*STATION, "day"]), STATION
    )
    valid_to = lead("valid_from").over(Window.partitionBy(*STATION).orderBy("version"))
    return stays.select(
        *STATION,
        "version",
        "point.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "snapshots",
    )


def _merge_validity_periods(stays: DataFrame, keys: Sequence[str]) -> DataFrame:
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        stays.withColumn("moved", ~col("point").eqNullSafe(lag("point").over(in_time)))
        .withColumn("version", count_if("moved").over(in_time).cast("int"))
        .groupBy(*keys, "version", "point")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("snapshots").alias("snapshots"),
        )
    )
