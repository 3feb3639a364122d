"""Poll the feeds and ingest their snapshots into the landing folder."""

import re
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, substring_index

from hazeline.functions import documents
from hazeline.functions.times import to_utc_timestamp_ntz
from hazeline.operators import snapshots
from hazeline.operators.joins import materialize_keys
from hazeline.operators.ranking import with_row_number
from hazeline.runtime import checkpoint, new_scratch_path, repartition_small_scan
from hazeline.sources import feeds, files
from hazeline.sources.inputs import FEED_RESPONSES, LANDED_FILES, LOAD_HISTORY
from hazeline.sources.landing import LandingFolder
from hazeline.sources.tables import DOCUMENT_ROW_GROUP_MIB

SNAPSHOT_FILE_PATTERN = "air_quality_data_*.json.gz"


def poll(
    feed_list: DataFrame,
    api_key: str,
    transport: feeds.Transport = feeds.http_transport,
) -> DataFrame:
    """Request each feed (``feed``, ``endpoint``, ``record_limit``) now, and return rows in the ``feed_responses`` schema.

    Response ids increase with the poll time, so ids from different runs never collide. The responses
    are checkpointed so that downstream actions never resend a request.
    """
    metadata_columns = {
        "response_id": expr(
            "shiftleft(unix_millis(current_timestamp()), 20) + position"
        ),
        "requested_at": to_utc_timestamp_ntz("current_timestamp()"),
    }
    requests = with_row_number(
        feed_list, [], ["feed", "endpoint", "record_limit"]
    ).withColumns(metadata_columns)
    requests = requests.repartition(
        feed_list.sparkSession.sparkContext.defaultParallelism, "response_id"
    )
    return checkpoint(
        feeds.fetch(requests, api_key, transport).select(FEED_RESPONSES.columns)
    )


def poll_and_log(
    feed_list: DataFrame,
    api_key: str,
    log_dir: str,
    transport: feeds.Transport = feeds.http_transport,
) -> DataFrame:
    """`poll` every feed, append all responses, including failures, to ``feed_responses`` in ``log_dir``, and return them."""
    responses = poll(feed_list, api_key, transport)
    _append_to_log(responses, log_dir)
    return responses


def _append_to_log(responses: DataFrame, log_dir: str) -> None:
    writer = responses.select(FEED_RESPONSES.columns).write.option(
        "parquet.block.size", DOCUMENT_ROW_GROUP_MIB << 20
    )
    writer.parquet(FEED_RESPONSES.path(log_dir), mode="append")


def _resolve_api_key(transport: feeds.Transport, api_key: str | None) -> str | None:
    """Return ``api_key``, defaulting to a random placeholder for the replay transport, which needs no real key."""
    return (
        secrets.token_hex()
        if api_key is None and transport is feeds.replay_transport
        else api_key
    )


def land(
    responses: DataFrame,
    folder: LandingFolder,
    previously_landed: DataFrame | None = None,
) -> DataFrame:
    """Write each valid response whose snapshot is new to ``folder``, and return every response's outcome.

    A snapshot is new if its file name is in neither the folder nor ``previously_landed``.
    """
    responses = repartition_small_scan(responses, "response_id")
    named_responses = checkpoint(
        snapshots.with_target_name(snapshots.validate_responses(responses))
    )
    existing_names = folder.existing(
        named_responses.selectExpr("target_name AS file_name").dropna().distinct()
    )
    if previously_landed is not None:
        existing_names = existing_names.union(previously_landed.select("file_name"))
    outcomes = checkpoint(
        snapshots.determine_landing_outcomes(named_responses, existing_names)
    )

    keys_to_land = materialize_keys(
        outcomes.filter("outcome = 'landed'").select("response_id", "target_name")
    )
    if not keys_to_land.isEmpty():
        new_snapshots = responses.join(keys_to_land, "response_id")
        folder.write(
            new_snapshots.selectExpr(
                "target_name AS file_name",
                "feed",
                "requested_at AS file_load_ts",
                "payload",
            )
        )
    return outcomes


def poll_feeds(
    spark: SparkSession,
    data_dir: str,
    api_key: str | None = None,
    transport: feeds.Transport = feeds.replay_transport,
) -> DataFrame:
    """Send every request in ``feed_responses`` through ``transport``, and report each request's outcome.

    By default the recorded responses are replayed, which requires neither network access nor a real API key.
    """
    requests = repartition_small_scan(
        FEED_RESPONSES.read(spark, data_dir), "response_id"
    )
    responses = feeds.fetch(requests, _resolve_api_key(transport, api_key), transport)
    is_ok = f"http_status = {snapshots.HTTP_OK}"
    return responses.selectExpr(
        "response_id",
        "feed",
        "concat(endpoint, '?format=json&limit=', record_limit) AS request_url",
        f"CASE WHEN {is_ok} THEN 'ok' WHEN http_status IS NULL THEN 'no_response' ELSE 'http_error' END AS outcome",
        f"if({is_ok}, body_md5, NULL) AS body_md5",
        f"if({is_ok}, body_bytes, NULL) AS body_bytes",
    )


def record_polls(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    api_key: str | None = None,
    transport: feeds.Transport = feeds.replay_transport,
) -> DataFrame:
    """Send the requests in ``feed_responses`` that are not yet logged, log every response, and return the log's failed polls.

    ``log_dir`` can be the data directory of any job that reads ``feed_responses``. The log itself tracks
    progress, so rerunning the job, even after an interruption, never logs a response twice.
    """
    log_dir = log_dir or new_scratch_path(spark, "responses")
    requests = repartition_small_scan(
        FEED_RESPONSES.read(spark, data_dir), "response_id"
    )
    if files.exists(spark, FEED_RESPONSES.path(log_dir)):
        requests = requests.join(
            FEED_RESPONSES.read(spark, log_dir), "response_id", "left_anti"
        )
    _append_to_log(
        feeds.fetch(requests, _resolve_api_key(transport, api_key), transport), log_dir
    )
    return snapshots.get_failed_polls(FEED_RESPONSES.read(spark, log_dir))


def land_feed_snapshots(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Validate ``feed_responses``, and land each snapshot not in the optional ``landed_files`` table as one gzipped file."""
    folder = LandingFolder(spark, landing_dir or new_scratch_path(spark, "landing"))
    previously_landed = (
        LANDED_FILES.read(spark, data_dir)
        if files.exists(spark, LANDED_FILES.path(data_dir))
        else None
    )
    return land(FEED_RESPONSES.read(spark, data_dir), folder, previously_landed)


def list_landing_files(
    spark: SparkSession, data_dir: str, pattern: str = SNAPSHOT_FILE_PATTERN
) -> DataFrame:
    """List the landed files whose base name matches ``pattern`` (* is a wildcard), with each file's load count."""
    base_name_regex = rf"(?s)\A{'.*'.join(map(re.escape, pattern.split('*')))}\z"
    load_counts = LOAD_HISTORY.read(spark, data_dir).groupBy("file_name").count()
    return (
        LANDED_FILES.read(spark, data_dir)
        .filter(substring_index("file_name", "/", -1).rlike(base_name_regex))
        .selectExpr(
            "file_name",
            "regexp_extract(file_name, '(?s)(.*)/') AS folder",
            "bigint(octet_length(payload)) AS size_bytes",
            "file_load_ts",
        )
        .join(load_counts, "file_name", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS times_loaded")
    )


def scan_landing_folder(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Restore ``landed_files`` to a directory tree, scan it, and report each document's checksum and record count."""
    folder = LandingFolder(spark, landing_dir or new_scratch_path(spark, "landing"))
    folder.write(
        repartition_small_scan(LANDED_FILES.read(spark, data_dir), "file_name")
    )
    scanned_files = snapshots.with_load_audit(
        folder.scan().filter("NOT payload <=> ''")
    )
    return scanned_files.withColumn(
        "document", documents.parse_document("payload")
    ).select(
        "file_name",
        "file_md5",
        isnotnull("document").alias("is_json"),
        documents.count_records("document").cast("bigint").alias("records"),
    )
