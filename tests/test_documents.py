"""Tests for parsing snapshot documents. All payloads are synthetic, and some are intentionally malformed."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, repeat, replace

from hazeline.functions import documents
from hazeline.operators import snapshots
from hazeline.plans.loading import reload_all
from hazeline.sources.inputs import LANDED_FILES
from tests.building import at_hour, make_dataframe, make_landed_file, records

RECORD = json.dumps(records(at_hour(0), 50)[0])
# A non-object element in the records array forces the parser onto its slow path.
WITH_AND_WITHOUT_INVALID_ELEMENT = pytest.mark.parametrize(
    "stray", ["", ", 5"], ids=["regular", "with a stray element"]
)


def text(more_records: str = "", more_members: str = "") -> str:
    return f'{{"version": "1", "total": 1, "records": [{RECORD}{more_records}]{more_members}}}'


def make_landed_files_df(spark, payloads):
    return make_dataframe(
        spark,
        LANDED_FILES.schema,
        [
            make_landed_file(f"{index:03}", payload)
            for index, payload in enumerate(payloads)
        ],
    )


def headers(spark, payloads, *columns) -> list[tuple]:
    headers_df = snapshots.with_header(make_landed_files_df(spark, payloads))
    return [
        tuple(row) for row in headers_df.orderBy("file_name").select(*columns).collect()
    ]


def flatten_documents(spark, payloads):
    return snapshots.flatten_records(
        snapshots.with_load_audit(
            snapshots.filter_loadable_files(make_landed_files_df(spark, payloads))
        )
    )


def test_payload_must_be_single_complete_json_value(spark):
    valid_json = [
        "{}",
        " 5\n",
        "null",
        '"text"',
        "[{}]",
        '{"records": {"a": [1]}}',
        '{"records": ""}',
    ]
    invalid_json = [
        " ",
        "{} {}",
        "1,2",
        "{},{}",
        "[1]]",
        '{"a": 1,}',
        '{"a": NaN}',
        "1,0]",
    ]
    invalid_json += ["{'a': 1}", '{},"b":1', '1],"b":[2']
    invalid_json += [
        text() + "x",
        text()[:-1],
        text(', {"a": 01}'),
        text(", 5 5"),
        text(', {"last_update": "\t"}'),
    ]
    faults = [fault for (fault,) in headers(spark, valid_json + invalid_json, "fault")]
    assert faults == ["no_records"] * len(valid_json) + ["invalid_json"] * len(
        invalid_json
    )


@WITH_AND_WITHOUT_INVALID_ELEMENT
def test_header_parsing_distinguishes_json_types(spark, stray):
    versions = {"1.10": "1.10", '"true"': "true", '""': "", "-1e2": "-1e2"}
    versions |= {"true": None, "[1]": None, "{}": None, "null": None}
    totals = {"7": 7, '"007"': 7, "7.0": None, "-7": None, "[7]": None, "1" * 19: None}
    payloads = [text(stray, f', "version": {version}') for version in versions]
    payloads += [text(stray, f', "total": {total}') for total in totals]
    expected = [(version, 1) for version in versions.values()] + [
        ("1", total) for total in totals.values()
    ]
    assert headers(spark, payloads, "json_version", "record_count") == expected


@WITH_AND_WITHOUT_INVALID_ELEMENT
def test_json_numbers_are_preserved_verbatim_in_string_fields(spark, stray):
    numbers = '"city": 10000000.0, "station" : 12.50, "pollutant_id":-0.0, "avg_value": 80.50, "min_value": 0.00001'
    coordinates = '"latitude": 1.25e1, "longitude": "1.25e1", "state": "\\": 5"'
    row = flatten_documents(
        spark, [text(f", {{{numbers}, {coordinates}}}{stray}")]
    ).collect()[1]
    assert row[2:11] == (
        '": 5',
        "10000000.0",
        "12.50",
        Decimal("12.5"),
        None,
        "-0.0",
        None,
        "0.00001",
        "80.50",
    )


def test_string_only_records_skip_number_regex(spark, monkeypatch):
    original_regexp_replace = regexp_replace

    def regexp_replace_with_marker(column, *args):
        return original_regexp_replace(
            replace(column, lit("Alpha"), lit("Searched")), *args
        )

    monkeypatch.setattr(F, "regexp_replace", regexp_replace_with_marker)
    payloads = [
        text(),
        '{"títle": "Ζ", ' + text(more_members=', "öffset": 0.50')[1:],
        text(', {"avg_value": 1}'),
    ]
    cities_df = make_landed_files_df(spark, payloads).select(
        "file_name", documents.parse_records("payload")[0].city
    )
    assert [city for _, city in sorted(cities_df.collect())] == [
        "Alpha",
        "Alpha",
        "Searched",
    ]


def test_detects_single_number_or_exponent_among_string_only_records(spark):
    cases = {
        '"avg_value": -0': ("-0", None, None),
        '"avg_value": 80.50': ("80.50", None, None),
        '"avg_v\\u0061lue"\n:\t1e400': ("1e400", None, None),
        '"avg_value": "[\\": 1.50]"': ('[": 1.50]', None, None),
        '"latitude": 1.25e1': (None, Decimal("12.5"), None),
        '"latitude": "1.25e1", "longitude": "7"': (None, None, 7),
        '"longitude": "1E1"': (None, None, None),
        '"latitude": "-0.00000005", "longitude": "100000"': (
            None,
            Decimal("-0.0000001"),
            None,
        ),
    }
    result_df = (
        flatten_documents(spark, [text(f", {{{members}}}") for members in cases])
        .filter("city IS NULL")
        .orderBy("file_name")
    )
    assert result_df.select("pollutant_avg", "latitude", "longitude").collect() == list(
        cases.values()
    )


def test_parser_limits_do_not_reject_valid_documents(spark):
    nested_array = "[" * 5_000 + "]" * 5_000
    long_string = "x" * 21_000_000
    payloads = [
        text(
            f', {{"extra": {nested_array}, "city": "Deep"}}',
            f', "meta": {nested_array}',
        ),
        text(f', {{"city": "{long_string}"}}'),
    ]
    payloads.append(text(f', {{"{"k" * 60_000}": {"1" * 2_000}, "city": "Wide"}}'))
    lengths = flatten_documents(spark, payloads).select(F.length("city")).collect()
    assert sorted(length for (length,) in lengths) == [4, 4, 5, 5, 5, len(long_string)]


def test_loads_and_flattens_170_mb_document(spark, warehouse):
    num_copies = 170_000_000 // len(RECORD)
    payload = concat(
        lit(text()[:-2]), repeat(concat(lit(","), "payload"), num_copies), lit("]}")
    )
    raw_df = reload_all(
        make_landed_files_df(spark, [RECORD])
        .repartition(16)
        .withColumn("payload", payload),
        warehouse,
    )
    assert (
        snapshots.flatten_records(raw_df).filter("pollutant_avg = '50'").count()
        == num_copies + 1
    )
