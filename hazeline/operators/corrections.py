"""Late-arriving and corrected snapshots. A newer file version replaces the whole snapshot; files are never combined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, struct

from hazeline.columns import (
    CITY,
    FILE_VERSION_COLUMNS,
    PUBLISHED_MEASURE_COLUMNS,
    SCORE_COLUMNS,
    SNAPSHOT_COLUMNS,
    STATION,
)
from hazeline.operators.joins import join_null_safe, materialize_keys, semi_join
from hazeline.operators.snapshots import latest_file_agg

FILE_KEY = [*SNAPSHOT_COLUMNS, *FILE_VERSION_COLUMNS]


def determine_merge_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each snapshot's latest incoming file with its merge ``action``, unless a stored file supersedes it.

    The action is 'inserted' for a new snapshot, 'replaced' if the file supersedes all stored files, and
    'kept' if it is already the latest stored file, as when a batch is replayed.
    """

    def get_latest_files(readings: DataFrame, alias: str) -> DataFrame:
        # A max over a struct sorts its input. Spark would optimise away a plain `distinct` here and sort all readings.
        files = readings.groupBy(*FILE_KEY).count()
        return files.groupBy(*SNAPSHOT_COLUMNS).agg(
            latest_file_agg("count").dropFields("count").alias(alias)
        )

    action_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new > old THEN 'replaced' WHEN new = old THEN 'kept' END"
    joined = get_latest_files(incoming, "new").join(
        get_latest_files(stored, "old"), SNAPSHOT_COLUMNS, "left"
    )
    return joined.selectExpr(
        *SNAPSHOT_COLUMNS, "new.*", f"{action_sql} AS action"
    ).filter("action IS NOT NULL")


def build_file_inventory(merged: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per file in the merged readings, with its merge action and its reading and station counts."""
    files = merged.groupBy(*FILE_KEY).agg(
        count("*").alias("readings"), count_distinct("station").alias("stations")
    )
    return files.join(actions, FILE_KEY, "left").selectExpr(
        *SNAPSHOT_COLUMNS,
        "file_name",
        "file_load_ts",
        "coalesce(action, 'kept') AS action",
        "readings",
        "stations",
    )


def diff_corrected_values(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the averages added, removed or changed by replacement files, per snapshot, station and pollutant id."""
    overlapping = semi_join(
        stored, materialize_keys(incoming.select(*SNAPSHOT_COLUMNS))
    )
    replacement_files = materialize_keys(
        determine_merge_actions(overlapping, incoming)
        .filter("action = 'replaced'")
        .select(*FILE_KEY)
    )
    diff_key = [*SNAPSHOT_COLUMNS, *STATION, "pollutant_id"]
    old = semi_join(stored, replacement_files.select(*SNAPSHOT_COLUMNS)).selectExpr(
        *diff_key, "pollutant_avg", "'old' AS side"
    )
    new = semi_join(incoming, replacement_files).selectExpr(
        *diff_key, "pollutant_avg", "'new' AS side"
    )
    value_aggs = [
        expr(
            f"if(bool_or(side = '{side}'), sort_array(collect_set(pollutant_avg) FILTER (WHERE side = '{side}')), NULL)"
        ).alias(f"{side}_values")
        for side in ("old", "new")
    ]
    change_sql = "CASE WHEN old_values IS NULL THEN 'added' WHEN new_values IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old.unionByName(new)
        .groupBy(*diff_key)
        .agg(*value_aggs)
        .filter("old_values IS DISTINCT FROM new_values")
        .selectExpr(*diff_key, f"{change_sql} AS change", "old_values", "new_values")
    )


def diff_city_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every city-day in either rollup, with its new values, old AQI and change type."""
    join_keys = ["measurement_date", *CITY]
    value_columns = [*PUBLISHED_MEASURE_COLUMNS, *SCORE_COLUMNS]
    old = before.select(*join_keys, struct(*value_columns).alias("old"))
    new = after.select(*join_keys, struct(*value_columns).alias("new"))
    change_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                     WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    return join_null_safe(new, old, join_keys, "full").selectExpr(
        *join_keys, "new.*", "old.aqi AS old_aqi", f"{change_sql} AS change"
    )
