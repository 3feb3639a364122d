"""Validate, name, deduplicate and flatten snapshot documents into long-format readings.

Documents are large, so decisions are computed on a few header columns and then joined back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    isnull,
    lit,
    md5,
    struct,
    when,
    zeroifnull,
)

from hazeline.columns import FILE_VERSION_COLUMNS, SNAPSHOT_COLUMNS, STATION
from hazeline.functions import documents
from hazeline.functions.times import (
    to_epoch_hour,
    parse_feed_time,
    to_utc_timestamp_ntz,
)
from hazeline.operators.joins import materialize_keys, join_group_aggregates
from hazeline.runtime import checkpoint

HTTP_OK = 200


def with_parsed_document(files: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``document`` and add its snapshot time, or a ``fault`` code if that can't be extracted."""
    first_record_time = get(documents.extract_record_times("document"), 0)
    fault = (
        when(isnull("document"), "invalid_json")
        .when(zeroifnull(documents.count_records("document")) == 0, "no_records")
        .when(expr("coalesce(last_update, '') = ''"), "no_last_update")
        .when(isnull("index_record_ts"), "bad_last_update")
    )
    return (
        files.withColumn("document", documents.parse_document("payload"))
        .withColumn("last_update", first_record_time)
        .withColumn("index_record_ts", parse_feed_time("last_update"))
        .withColumn("fault", fault)
    )


def with_header(files: DataFrame) -> DataFrame:
    """Apply `with_parsed_document` and add the header fields the raw table requires. ``fault`` is null for loadable files."""
    header_columns = {
        "record_count": documents.extract_declared_total("document"),
        "json_version": documents.extract_format_version("document"),
    }
    header_fault = when(isnull("record_count"), "bad_total").when(
        isnull("json_version"), "bad_version"
    )
    payload_fault = when(isnull("payload"), "unreadable").when(
        col("payload") == "", "empty"
    )
    return (
        with_parsed_document(files)
        .withColumns(header_columns)
        .withColumn("fault", coalesce(payload_fault, "fault", header_fault))
    )


def with_load_audit(files: DataFrame) -> DataFrame:
    """Add audit columns: the payload's MD5 checksum and the load time in UTC."""
    return files.withColumns(
        {
            "file_md5": md5("payload"),
            "loaded_at": to_utc_timestamp_ntz("current_timestamp()"),
        }
    )


def with_fileless_load_audit(readings: DataFrame) -> DataFrame:
    """Add audit columns to readings loaded from a table. The checksum is null because there is no source file."""
    return with_load_audit(readings.selectExpr("*", "string(NULL) AS payload")).drop(
        "payload"
    )


def filter_loadable_files(files: DataFrame) -> DataFrame:
    """Return the files that pass validation for the raw table, with their header columns."""
    return with_header(files).filter("fault IS NULL")


def validate_responses(responses: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return each response's metadata, its ``fault`` or ``snapshot_ts``, and ``extra_columns``, dropping the payload."""
    return (
        with_parsed_document(responses)
        .withColumn("fault", expr(f"if(http_status = {HTTP_OK}, fault, 'http_error')"))
        .withColumn("snapshot_ts", expr("if(fault IS NULL, index_record_ts, NULL)"))
        .select(
            "response_id",
            "feed",
            "requested_at",
            "fault",
            "snapshot_ts",
            *extra_columns,
        )
    )


def get_failed_polls(responses: DataFrame) -> DataFrame:
    """Return failed polls with the reason, any HTTP error status and body, and the feed's previous successful poll time.

    That time is looked up within the hour and then across hourly aggregates, so no window holds all of a feed's polls.
    """
    http_error_sql = "concat(http_status, ' - ', coalesce(payload, ''))"
    message = expr(f"if(http_status != {HTTP_OK}, {http_error_sql}, NULL) AS message")
    polls = checkpoint(
        validate_responses(
            responses,
            "http_status",
            message,
            to_epoch_hour("requested_at").alias("hour"),
        )
    )
    success_time = expr("if(fault IS NULL, requested_at, NULL)")
    prior_hours_window = (
        Window.partitionBy("feed")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_success_by_hour = polls.groupBy("feed", "hour").agg(
        F.max(success_time).alias("good_at")
    )
    last_success_by_hour = last_success_by_hour.select(
        "feed", "hour", F.max("good_at").over(prior_hours_window).alias("before_hour")
    )
    # Sort failures first so that a successful poll with the same timestamp does not count as earlier.
    same_hour_window = Window.partitionBy("feed", "hour").orderBy(
        "requested_at", isnull("fault")
    )
    failed_polls = polls.withColumn(
        "within_hour", F.max(success_time).over(same_hour_window)
    ).filter("fault IS NOT NULL")
    return join_group_aggregates(
        failed_polls, last_success_by_hour, ["feed", "hour"]
    ).selectExpr(
        "response_id",
        "feed",
        "requested_at",
        "http_status",
        "fault AS reason",
        "message",
        "coalesce(within_hour, before_hour) AS last_good_at",
    )


def with_target_name(validated_responses: DataFrame) -> DataFrame:
    """Add the landing file name to `validate_responses` output. The name is null for responses with a fault."""
    return validated_responses.withColumn(
        "target_name",
        concat(documents.build_landing_stem("feed", "snapshot_ts"), lit(".json.gz")),
    )


def determine_landing_outcomes(
    named_responses: DataFrame, landed_names: DataFrame
) -> DataFrame:
    """Assign each response an outcome, landing only the earliest for each target name not in ``landed_names``."""
    valid_responses = named_responses.filter("fault IS NULL")
    existing_targets = landed_names.selectExpr(
        "file_name AS target_name", "true AS taken"
    ).distinct()
    first_per_target = (
        valid_responses.groupBy("target_name")
        .agg(expr("min(struct(requested_at, response_id)).response_id AS first_id"))
        .join(existing_targets, "target_name", "left")
    )
    outcome = expr(
        "if(taken, 'already_landed', if(response_id = first_id, 'landed', 'duplicate'))"
    )
    valid_outcomes = join_group_aggregates(
        valid_responses, first_per_target, ["target_name"]
    ).withColumn("outcome", outcome)
    failed_outcomes = named_responses.filter("fault IS NOT NULL").withColumnRenamed(
        "fault", "outcome"
    )
    output_columns = ["response_id", "feed", "outcome", "snapshot_ts", "target_name"]
    return valid_outcomes.select(*output_columns).unionByName(
        failed_outcomes.select(*output_columns)
    )


def latest_file_agg(*extra_columns: str) -> Column:
    """Return an aggregate that selects a snapshot's latest file, breaking ties by greatest file name."""
    return F.max(struct(*FILE_VERSION_COLUMNS, *extra_columns))


def deduplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Keep the latest raw row per snapshot. Anti-joining on the few superseded IDs avoids shuffling the documents."""
    latest_ids = raw.groupBy(*SNAPSHOT_COLUMNS).agg(
        latest_file_agg("id")["id"].alias("id")
    )
    superseded_ids = raw.select("id").join(latest_ids, "id", "left_anti")
    return raw.join(materialize_keys(superseded_ids), "id", "left_anti")


def flatten_records(raw: DataFrame) -> DataFrame:
    """Explode raw rows to one long-format reading per record. Values stay strings and use their file's snapshot time."""
    lineage_columns = ["feed", "file_name", "file_load_ts", "file_md5", "loaded_at"]
    return raw.select(
        "index_record_ts", *lineage_columns, inline(documents.parse_records("payload"))
    ).select(
        "index_record_ts",
        *STATION,
        documents.parse_coordinate("latitude").alias("latitude"),
        documents.parse_coordinate("longitude").alias("longitude"),
        "pollutant_id",
        col("max_value").alias("pollutant_max"),
        col("min_value").alias("pollutant_min"),
        col("avg_value").alias("pollutant_avg"),
        *lineage_columns,
    )
