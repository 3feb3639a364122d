"""Fetch feeds over HTTP on the executors, using a pluggable transport."""

import hashlib
import logging
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_RECORD_LIMIT = 4000
TIMEOUT_SECONDS = 60
_RESPONSE_SCHEMA = pa.schema(
    {
        "http_status": "int32",
        "payload": "string",
        "body_md5": "string",
        "body_bytes": "int64",
    }
)
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class Request:
    """An HTTP GET request. ``row`` is the request table row it was built from."""

    url: str
    params: Mapping[str, str] = field(repr=False)
    headers: Mapping[str, str]
    row: Mapping[str, object] = field(repr=False)


# A transport returns the HTTP status and body, and raises if no response is received.
Transport = Callable[[Request], tuple[int, str | None]]


def http_transport(request: Request) -> tuple[int, str | None]:
    """Send the request over HTTP(S) and return the response status and body."""
    url = urllib.parse.urlsplit(request.url)
    if url.scheme not in ("http", "https"):
        raise ValueError("A feed endpoint must be an HTTP or HTTPS address.")
    query = "&".join(filter(None, [url.query, urllib.parse.urlencode(request.params)]))
    http_request = urllib.request.Request(
        url._replace(query=query).geturl(), headers=dict(request.headers)
    )
    try:
        response = urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def replay_transport(request: Request) -> tuple[int, str | None]:
    """Return the response recorded in the request's row, so past polls can be replayed offline."""
    if request.row["http_status"] is None:
        raise ConnectionError("The recorded poll got no answer.")
    return request.row["http_status"], request.row["payload"]


def fetch(
    requests_df: DataFrame, api_key: str, transport: Transport = http_transport
) -> DataFrame:
    """Send one GET per row of ``requests_df`` (``endpoint``, ``record_limit``) and add the response columns.

    ``http_status`` and ``payload`` are null if the transport failed. Requests are not retried or
    paginated. The API key never appears in a column or the query plan, and is redacted from
    response bodies. ``body_md5`` and ``body_bytes`` are computed before redaction.
    """
    if not api_key:
        raise ValueError("An API key is required.")
    requests_df = requests_df.withColumn(
        "record_limit", coalesce("record_limit", lit(DEFAULT_RECORD_LIMIT))
    )
    request_cols = [
        name for name in requests_df.columns if name not in _RESPONSE_SCHEMA.names
    ]
    schema = StructType(
        [
            *requests_df.select(*request_cols).schema,
            *from_arrow_schema(_RESPONSE_SCHEMA),
        ]
    )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                response_rows = [
                    _send_request(row, api_key, transport) for row in chunk.to_pylist()
                ]
                responses = pa.RecordBatch.from_pylist(response_rows, _RESPONSE_SCHEMA)
                yield pa.record_batch(
                    [*chunk.select(request_cols).columns, *responses.columns],
                    request_cols + _RESPONSE_SCHEMA.names,
                )

    return requests_df.mapInArrow(fetch_batches, schema)


def _send_request(
    row: Mapping[str, object], api_key: str, transport: Transport
) -> dict[str, object]:
    params = {"api-key": api_key, "format": "json", "limit": str(row["record_limit"])}
    try:
        status, body = transport(
            Request(row["endpoint"], params, {"accept": "application/json"}, row)
        )
    except Exception as exc:
        # Log only the exception type: network error messages often contain the full URL, including the API key.
        logging.getLogger(__name__).info(
            "No answer from %s: %s", row["endpoint"], type(exc).__name__
        )
        return {}
    if body is None:
        return {"http_status": status}
    raw_body = body.encode()
    for key_variant in {api_key, urllib.parse.quote_plus(api_key)}:
        body = body.replace(key_variant, "[redacted]")
    return {
        "http_status": status,
        "payload": body,
        "body_md5": hashlib.md5(raw_body).hexdigest(),
        "body_bytes": len(raw_body),
    }
