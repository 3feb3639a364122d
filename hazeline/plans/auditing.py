"""Data quality audit jobs for the feeds and the metrics published from them."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import audits, corrections, snapshots, star
from hazeline.operators.station_hours import STATION_HOUR_KEY
from hazeline.plans import derived
from hazeline.runtime import checkpoint, repartition_small_scan
from hazeline.sources.inputs import LANDED_FILES, RESENT_READINGS, STATION_READINGS


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(LANDED_FILES.read(spark, data_dir), "file_name")


def unloadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that a load would quarantine, each with its first validation error. Nothing is written."""
    validated_files = snapshots.with_header(_read_landed_files(spark, data_dir))
    return validated_files.filter("fault IS NOT NULL").select(
        "file_name", "feed", "file_load_ts", "fault"
    )


def snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every loadable copy of each snapshot, flagging the one deduplication keeps and any that differ from it."""
    return audits.snapshot_copies(_read_landed_files(spark, data_dir))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files were truncated by the request limit, contain multiple timestamps, or are misnamed."""
    return audits.snapshot_findings(_read_landed_files(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record fields and JSON types that each feed sends, with when they were first and last seen."""
    return audits.field_history(_read_landed_files(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing hours and landing delays per feed and day."""
    return audits.delivery_record(STATION_READINGS.read(spark, data_dir))


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, negative and inconsistent readings per feed, day and pollutant."""
    return audits.value_quality(STATION_READINGS.read(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values, and flag where string comparison misses the numeric maximum."""
    return audits.value_conflicts(STATION_READINGS.read(spark, data_dir))


def star_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the points whose coordinate key is not unique, and the resulting row fan-out in a star join."""
    hours = checkpoint(derived.hours(spark, data_dir).select(*STATION_HOUR_KEY))
    return audits.shared_points(hours, star.build_location_dimension(hours))


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that the corrected files in ``resent_readings`` add, remove or change."""
    return corrections.diff_corrected_values(
        STATION_READINGS.read(spark, data_dir), RESENT_READINGS.read(spark, data_dir)
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measured hours per station, pollutant and day, and check them against the 16 required for a daily mean."""
    return audits.data_capture(derived.load_hourly_measurements(spark, data_dir))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published, zero-filled city-day means with the means of measured values only."""
    city_days = derived.StarSchema(spark, data_dir).city_days()
    return audits.published_against_measured(
        city_days, derived.load_hourly_measurements(spark, data_dir)
    )
