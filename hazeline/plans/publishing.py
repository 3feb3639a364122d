"""Reports built from a stored warehouse. Each reads its tables and writes only to the publish layer."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import audits, lead_lag, reports, series, statistics
from hazeline.plans.loading import reload_all
from hazeline.plans.modelling import rebuild, store_long_readings, store_model
from hazeline.runtime import run_concurrently
from hazeline.sources import tables
from hazeline.sources.inputs import LANDED_FILES, STATION_READINGS
from hazeline.sources.warehouse import Table, Warehouse


class Report(NamedTuple):
    """A report definition: its source table and the transformation applied to it."""

    source: Table
    derive: Callable[[DataFrame], DataFrame]


def _hourly_measurement_report(transform: Callable[[DataFrame], DataFrame]) -> Report:
    return Report(
        tables.CLEAN_READINGS,
        lambda readings: transform(series.pivot_hourly_measurements(readings)),
    )


# Each report produces the same rows as the job of the same name.
DAILY_REPORTS = {
    "state_day_max_aqi": Report(tables.CITY_DAY, reports.state_day_peaks),
    "worst_cities": Report(tables.CITY_DAY, reports.most_polluted_cities),
    "city_day_trend": Report(tables.CITY_DAY, reports.daily_trends),
    "geography_rollup": Report(tables.AQI_WIDE, reports.geography_subtotals),
    "city_percentiles": _hourly_measurement_report(statistics.pollutant_percentiles),
    "pollution_episodes": Report(tables.CITY_HOUR, series.find_severe_episodes),
    "aqi_band_shares": Report(tables.AQI_WIDE, reports.band_shares),
}
REPORTS = DAILY_REPORTS | {
    "daily_rhythm": _hourly_measurement_report(statistics.hour_of_day_profiles),
    "pollutant_correlation": _hourly_measurement_report(
        statistics.pollutant_correlations
    ),
    "approx_hotspots": _hourly_measurement_report(statistics.hotspots),
    "station_level_trends": _hourly_measurement_report(statistics.robust_trends),
    "rolling_means": _hourly_measurement_report(series.compute_rolling_means),
    "fill_short_gaps": _hourly_measurement_report(series.interpolate_gaps),
    "stuck_sensors": _hourly_measurement_report(series.find_repeated_value_runs),
    "station_outages": _hourly_measurement_report(series.find_outages),
    "station_completeness": _hourly_measurement_report(audits.data_capture),
    "city_lead_lag": Report(
        tables.CLEAN_READINGS,
        lambda readings: lead_lag.lagged_correlations(
            series.pivot_hourly_measurements(readings, ["PM25"])
        ),
    ),
    "station_location_history": Report(
        tables.CLEAN_READINGS, series.build_location_history
    ),
    "feed_freshness": Report(tables.CLEAN_READINGS, audits.delivery_record),
    "reading_quality": Report(tables.CLEAN_READINGS, audits.value_quality),
    "conflicting_readings": Report(tables.CLEAN_READINGS, audits.value_conflicts),
}


def run_reports(
    warehouse: Warehouse,
    report_names: Iterable[str] = DAILY_REPORTS,
    source: Warehouse | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the named `REPORTS` in the warehouse's publish layer and return the stored tables by name.

    Input tables are read from ``source``, which defaults to ``warehouse``. If any is missing, no report runs.
    """
    source_dfs = {
        name: (source or warehouse).require(REPORTS[name].source)
        for name in report_names
    }

    def store_report(name: str) -> DataFrame:
        report_df = REPORTS[name].derive(source_dfs[name])
        return warehouse.replace(
            Table("publish", name, ", ".join(map(" ".join, report_df.dtypes))),
            report_df,
            clustered=True,
        )

    return dict(
        zip(
            source_dfs,
            run_concurrently(
                warehouse.spark, *(partial(store_report, name) for name in source_dfs)
            ),
        )
    )


def trace_city_day_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the landed files that contributed to each stored city-day."""
    required_tables = (tables.CLEAN_READINGS, tables.DIM_LOCATION, tables.CITY_DAY)
    return audits.files_behind_city_days(*map(warehouse.require, required_tables))


def publish_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the warehouse from ``station_readings``, publish the daily reports and return each city's daily bulletin."""
    warehouse = Warehouse(spark, root)
    readings = STATION_READINGS.read(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store_long_readings(readings, warehouse),
        lambda: store_model(readings, warehouse),
    )
    return reports.bulletin(warehouse.read(tables.CITY_DAY), run_reports(warehouse))


def city_day_lineage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the warehouse from ``landed_files`` and trace each city-day to its source files, for debugging its AQI."""
    warehouse = Warehouse(spark, root)
    reload_all(LANDED_FILES.read(spark, data_dir), warehouse)
    rebuild(warehouse)
    return trace_city_day_lineage(warehouse)
