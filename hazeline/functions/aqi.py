"""AQI scoring rules, available as column expressions and SQL functions.

Each rule takes seven column names in the order PM2.5, PM10, SO2, NO2, NH3, CO, O3. The feeds
provide sub-indices rather than concentrations, so no breakpoint table is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at

from hazeline.columns import POLLUTANT_LABELS

MAX_COVERAGE_SCORE = 3
SEVERE_AQI = 200

# Inclusive upper AQI bounds of the first five bands, and the map colours (RGBA) of all six.
BAND_LIMITS = (50, 100, 150, 200, 300)
BAND_COLORS = (
    (0, 228, 0, 160),
    (255, 255, 0, 160),
    (255, 126, 0, 160),
    (255, 0, 0, 160),
    (143, 63, 151, 160),
    (126, 0, 35, 160),
)
# Map bubble size, in metres.
RADIUS_PER_AQI_POINT = 150
MIN_RADIUS = 2000


def _prominent_pollutant_sql(measure_cols: Sequence[str]) -> str:
    coalesced = [f"coalesce({col_name}, 0)" for col_name in measure_cols]
    cases = " ".join(
        f"WHEN {expr} THEN '{label}'"
        for expr, label in zip(coalesced, POLLUTANT_LABELS, strict=True)
    )
    return f"CASE greatest({', '.join(coalesced)}) {cases} END"


def _coverage_score_sql(measure_cols: Sequence[str]) -> str:
    pm25, pm10, *gases = measure_cols
    gas_count_sql = " + ".join(f"if({gas} != 0, 1, 0)" for gas in gases)
    return f"CAST(if({pm25} > 0 OR {pm10} > 0, 1, 0) + least(2, {gas_count_sql}) AS bigint)"


def prominent_pollutant(measure_cols: Sequence[str]) -> Column:
    """Return the label of the pollutant with the highest value. Nulls count as 0 and ties go to the first pollutant."""
    return F.expr(_prominent_pollutant_sql(measure_cols))


def coverage_score(measure_cols: Sequence[str]) -> Column:
    """Score data coverage: one point if PM2.5 or PM10 is above 0, plus one per non-zero gas, up to two."""
    return F.expr(_coverage_score_sql(measure_cols))


def aqi(measure_cols: Sequence[str], scored_on: Sequence[str] | None = None) -> Column:
    """Return the highest sub-index if the coverage score is at its maximum, otherwise 0 (insufficient data)."""
    return F.expr(
        f"if({_coverage_score_sql(scored_on or measure_cols)} = {MAX_COVERAGE_SCORE}, greatest({', '.join(measure_cols)}), 0)"
    )


def aqi_band(aqi_col: str) -> Column:
    """Return the colour band of an AQI value, from 1 to 6."""
    return F.expr(
        " + ".join(
            ["1", *(f"CAST({aqi_col} > {limit} AS int)" for limit in BAND_LIMITS)]
        )
    )


def aqi_color(aqi_col: str) -> Column:
    """Return the RGBA map colour for an AQI value."""
    palette = F.expr(f"array({', '.join(f'array{color}' for color in BAND_COLORS)})")
    return element_at(palette, aqi_band(aqi_col))


def bubble_radius(aqi_col: str) -> Column:
    """Return the map bubble radius for an AQI value."""
    return F.expr(f"greatest({MIN_RADIUS}, {aqi_col} * {RADIUS_PER_AQI_POINT})")


def register_sql_functions(spark: SparkSession) -> None:
    """Register the rules as temporary SQL functions. Spark inlines them, so there is no UDF overhead.

    * ``prominent_index(pm25, pm10, so2, no2, nh3, co, o3)`` is equivalent to `prominent_pollutant`;
    * ``three_sub_index_criteria(pm25, pm10, so2, no2, nh3, co, o3)`` is equivalent to `coverage_score`;
    * ``get_int(value)`` truncates to an integer and replaces null with 0.
    """
    param_names = [label.lower() for label in POLLUTANT_LABELS]
    params_sql = ", ".join(f"{name} double" for name in param_names)
    for signature, body in {
        f"prominent_index({params_sql}) RETURNS string": _prominent_pollutant_sql(
            param_names
        ),
        f"three_sub_index_criteria({params_sql}) RETURNS bigint": _coverage_score_sql(
            param_names
        ),
        "get_int(value double) RETURNS bigint": "coalesce(CAST(value AS bigint), 0)",
    }.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
