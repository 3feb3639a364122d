"""Tests for polling feeds and writing their documents to the landing folder."""

import gzip
import hashlib
import io
import json
import urllib.error
import urllib.request

import pytest

from hazeline.plans.landing import (
    land,
    land_feed_snapshots,
    poll,
    poll_feeds,
    record_polls,
)
from hazeline.sources import feeds
from hazeline.sources.inputs import FEED_RESPONSES, LANDED_FILES
from hazeline.sources.landing import LandingFolder
from tests.building import (
    append_input_rows,
    at_hour,
    make_document,
    make_dataframe,
    make_landed_file,
    records,
    make_response,
)

# Dummy key, not a real credential.
API_KEY = "not-a-real/key"
FEED_LIST_SCHEMA = "feed string, endpoint string, record_limit int"
TARGET_PATH = "test_feed/2024_03_05/air_quality_data_2024_03_05_13_00_00.json.gz"


def collect_outcomes(result_df) -> list[str]:
    return [row.outcome for row in result_df.orderBy("response_id").collect()]


def test_api_key_is_sent_in_requests_and_redacted_from_results(spark):
    api_key = API_KEY

    def fake_transport(request):
        if "down" in request.url:
            raise OSError(f"cannot reach {request.url}?api-key={api_key}")
        return 200, json.dumps(
            [
                request.params["api-key"] == api_key,
                request.params,
                request.headers,
                repr(request),
            ]
        )

    feed_rows = [
        ("a", "https://a.invalid", None),
        ("b", "https://b.invalid", 7),
        ("c", "https://down.invalid", None),
    ]
    response_a, response_b, response_c = (
        poll(
            make_dataframe(spark, FEED_LIST_SCHEMA, feed_rows), api_key, fake_transport
        )
        .orderBy("feed")
        .collect()
    )

    expected_params = {"api-key": "[redacted]", "format": "json", "limit": "4000"}
    assert json.loads(response_a.payload)[:3] == [
        True,
        expected_params,
        {"accept": "application/json"},
    ]
    assert json.loads(response_b.payload)[1]["limit"] == "7"
    assert (response_c.http_status, response_c.payload) == (None, None)
    assert api_key not in repr((response_a, response_b, response_c))


def test_body_checksum_and_size_are_computed_before_redaction(spark, tmp_path):
    body = f"é {API_KEY}"
    append_input_rows(tmp_path, FEED_RESPONSES, [make_response(1, body)])
    result = poll_feeds(spark, str(tmp_path), API_KEY).first()
    assert (result.body_md5, result.body_bytes) == (
        hashlib.md5(body.encode()).hexdigest(),
        len(body) + 1,
    )


def test_polls_are_logged_once_and_failures_report_last_successful_poll(
    spark, tmp_path
):
    valid_document = make_document(records(at_hour(0), 50))
    log_dir = str(tmp_path / "log")
    forbidden_response = make_response(3, f"no {API_KEY}", at_hour(5.5), status=403)
    append_input_rows(
        tmp_path,
        FEED_RESPONSES,
        [
            make_response(1, valid_document, at_hour(1)),
            make_response(2, valid_document, at_hour(5.5)),
            forbidden_response,
        ],
    )
    record_polls(spark, str(tmp_path), log_dir, API_KEY)
    append_input_rows(
        tmp_path,
        FEED_RESPONSES,
        [
            make_response(4, "{", at_hour(5.6)),
            make_response(5, "lost", at_hour(1), status=None),
        ],
    )

    failures = (
        record_polls(spark, str(tmp_path), log_dir, API_KEY)
        .orderBy("response_id")
        .collect()
    )
    assert [row[3:] for row in failures] == [
        (403, "http_error", "403 - no [redacted]", at_hour(1)),
        (200, "invalid_json", None, at_hour(5.5)),
        (None, "http_error", None, None),
    ]
    outcomes_from_log = collect_outcomes(land_feed_snapshots(spark, log_dir))
    assert outcomes_from_log == [
        "landed",
        "duplicate",
        "http_error",
        "invalid_json",
        "http_error",
    ]


def test_poll_requires_api_key(spark):
    with pytest.raises(ValueError, match="API key"):
        poll(make_dataframe(spark, FEED_LIST_SCHEMA, []), "")


def test_http_transport_builds_query_string_and_returns_error_responses(monkeypatch):
    def raise_http_error(http_request, timeout):
        raise urllib.error.HTTPError(
            http_request.full_url,
            429,
            "Too Many Requests",
            {},
            io.BytesIO(http_request.full_url.encode()),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    request = feeds.Request(
        "https://feed.invalid/hourly?region=n", {"api-key": API_KEY}, {}, {}
    )
    assert feeds.http_transport(request) == (
        429,
        "https://feed.invalid/hourly?region=n&api-key=not-a-real%2Fkey",
    )
    with pytest.raises(ValueError, match="HTTP"):
        feeds.http_transport(feeds.Request("file:///anything", {}, {}, {}))


def test_snapshot_is_landed_once_and_never_overwritten(spark, tmp_path):
    original = make_document(records(at_hour(13), 50))
    revised = make_document(records(at_hour(13), 99))
    responses = [
        make_response(1, revised, at_hour(14)),
        make_response(2, original, at_hour(13.5)),
    ]
    responses += [
        make_response(3, make_document([])),
        make_response(4, original, status=500),
    ]
    folder = LandingFolder(spark, str(tmp_path))

    result_df = land(make_dataframe(spark, FEED_RESPONSES.schema, responses), folder)
    assert collect_outcomes(result_df) == [
        "duplicate",
        "landed",
        "no_records",
        "http_error",
    ]
    assert collect_outcomes(
        land(make_dataframe(spark, FEED_RESPONSES.schema, responses[:1]), folder)
    ) == ["already_landed"]
    folder.write(
        make_dataframe(
            spark,
            LANDED_FILES.schema,
            [make_landed_file(TARGET_PATH, revised, at_hour(1))],
        )
    )

    assert [row.file_name for row in folder.listing().collect()] == [TARGET_PATH]
    assert gzip.decompress((tmp_path / TARGET_PATH).read_bytes()).decode() == original
    assert folder.scan().first().file_load_ts == at_hour(13.5)


def test_file_names_round_trip_without_path_traversal(spark, tmp_path):
    file_names = [
        "../../escape.json",
        "/rooted.json.gz",
        "_a/.b",
        "a b+c%2F.json",
        "plain.zst",
    ]
    payloads = {name: f"﻿{name}\r\né\n" for name in file_names}
    folder = LandingFolder(spark, str(tmp_path / "outer" / "landing area"))
    folder.write(
        make_dataframe(
            spark,
            LANDED_FILES.schema,
            [make_landed_file(name, payload) for name, payload in payloads.items()],
        )
    )

    assert {row.file_name: row.payload for row in folder.scan().collect()} == payloads
    assert all(
        "landing area" in str(path) for path in tmp_path.rglob("*") if path.is_file()
    )
    assert [row.file_name for row in folder.listing("*.gz").collect()] == [
        "/rooted.json.gz"
    ]
