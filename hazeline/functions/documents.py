"""Expressions for parsing snapshot documents: JSON with ``version``, ``total`` and a ``records`` array.

The parser streams each document and materializes only the requested fields, so documents can have
any size and nesting depth. For duplicate keys, the last value is used.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_keys,
    octet_length,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

# Accept only standard JSON, and raise every configurable parser limit to its maximum.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
    **dict.fromkeys(("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)),
}
# These options make parsing fail at the first numeric literal.
_NO_NUMBERS_PARSER_OPTIONS = _PARSER_OPTIONS | {"maxNumLen": "0"}
_HEADER_SCHEMA = "total string, version string, _version_token string"
_RECORD_TIME_SCHEMA = "struct<last_update: string>"
_RECORD_SCHEMA = (
    "struct<country: string, state: string, city: string, station: string, latitude: string,"
    " longitude: string, pollutant_id: string, max_value: string, min_value: string, avg_value: string>"
)
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Key length is the only parser limit that is not configurable. No requested field has a key this long.
_OVERSIZED_KEY_PATTERN = r'"(?<!\\")(?:[^"\\]|\\.){50000,}+"(?=\s*:)'
_NUMBER_VALUE_PATTERN = r'(?<=[a-z]")\s*+:\s*+(-?[0-9][0-9.eE+-]*+)'
_COORDINATE_EXPONENT_PATTERN = r'(?<=itude")\s*+:\s*+"[0-9.-]*+[eE][0-9+-]*+"'
# Matches the key unless its opening quote is escaped, and captures the start of a non-string value.
_VERSION_KEY_PATTERN = r'"version"(?<!\\.{9})(?=\s*:\s*([\w.+\[{-]*))'
_DECIMAL_PATTERN = r"^-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]{1,3})?\z"
_COUNT_PATTERN = r"^[0-9]{1,18}\z"


def parse_document(payload_col: str) -> Column:
    """Parse the header and each record's ``last_update``. Return null unless the payload is exactly one JSON value.

    Spark's parser stops after the first value, so it accepts ``503 Service Unavailable``. To detect
    trailing content, the payload's hash is appended as a sentinel and must be the next value parsed.
    The result is a generator expression, so each row is parsed once regardless of how many filters
    and projections reference it.
    """
    sentinel = xxhash64(payload_col).cast("string")
    # Parsing discards JSON types and number formatting, so copy the raw version token into a sibling field.
    annotated_json = regexp_replace(
        payload_col, _VERSION_KEY_PATTERN, '"_version_token":"$1","version"'
    )
    pair_json = concat(
        lit('{"pair":['), annotated_json, lit(',{"seal":"'), sentinel, lit('"}]}')
    )
    parsed = _parse_json_fields(
        pair_json,
        f"pair array<struct<{_HEADER_SCHEMA}, records array<{_RECORD_TIME_SCHEMA}>, seal string>>",
    )

    def parse_with_schema_mismatch(text: Column) -> Column:
        def sentinel_matches(prefix: str, suffix: str) -> Column:
            wrapped = concat(
                lit(f'{{"value":{prefix}'),
                text,
                lit(f'{suffix},"seal":"'),
                sentinel,
                lit('"}'),
            )
            return _parse_json_fields(wrapped, "seal string").seal == sentinel

        header = _parse_json_fields(text, _HEADER_SCHEMA).dropFields("_unparsed")
        header_fields = coalesce(header, from_json(lit("{}"), _HEADER_SCHEMA))
        # Only a single JSON value is valid both as an object member and as an array element.
        is_valid_json = sentinel_matches("", "") & sentinel_matches("[", "]")
        return when(
            is_valid_json,
            header_fields.withField(
                "records",
                _parse_array_elementwise(text, "records", _RECORD_TIME_SCHEMA),
            ),
        )

    def extract_document(result: Column) -> Column:
        document = get(result.pair, 0)
        trailer = get(result.pair, 1)
        matches_schema = (
            result["_unparsed"].isNull()
            & document.isNotNull()
            & (trailer.seal == sentinel)
        )
        fallback = _evaluate_once(
            _blank_oversized_keys(annotated_json), parse_with_schema_mismatch
        )
        return when(matches_schema, document.dropFields("seal")).otherwise(fallback)

    return explode_outer(transform(array(parsed), extract_document))


def count_records(document_col: str) -> Column:
    """Return the length of the ``records`` array, or null if there is no such array."""
    return array_size(col(document_col).records)


def extract_record_times(document_col: str) -> Column:
    """Return each record's ``last_update`` as a string, or null where it is missing."""
    return col(document_col).records.last_update


def extract_declared_total(document_col: str) -> Column:
    """Return the document's declared ``total``, which must be a JSON number or string of up to 18 digits."""
    return regexp_extract(col(document_col).total, _COUNT_PATTERN, 0).try_cast("bigint")


def extract_format_version(document_col: str) -> Column:
    """Return the document's ``version`` verbatim if it is a JSON string or number."""
    token = coalesce(col(document_col)["_version_token"], lit(""))
    return when(token == "", col(document_col).version).when(
        token.rlike("^-?[0-9]"), token
    )


def parse_records(payload_col: str) -> Column:
    """Parse a valid document's records into structs of strings. Non-object elements have all fields null.

    Numbers are quoted before parsing to preserve their digits, as in 80.50. Exponent notation is valid
    only in numeric coordinates, so string coordinates that use it become empty. This regex pass is
    slower than parsing, so it runs on the records only if the parser finds a number or possible exponent.
    """

    def may_have_exponent(record: Column) -> Column:
        return lower(concat_ws("", record.latitude, record.longitude)).contains("e")

    def extract_records(parsed: Column) -> Column:
        use_fast_path = parsed["_unparsed"].isNull() & ~exists(
            parsed.records, may_have_exponent
        )
        return when(use_fast_path, parsed.records).otherwise(
            _parse_array(_quote_numbers(col(payload_col)), "records", _RECORD_SCHEMA)
        )

    return _evaluate_once(
        _parse_json_fields(
            _quote_header_numbers(col(payload_col)),
            f"records array<{_RECORD_SCHEMA}>",
            _NO_NUMBERS_PARSER_OPTIONS,
        ),
        extract_records,
    )


def extract_record_fields(payload_col: str) -> Column:
    """Return the ``field`` and ``json_type`` pairs of each object in a valid document's records."""
    # Prefix every string, including keys, with "s" so that a value's first character identifies its type.
    records = _parse_array(
        regexp_replace(payload_col, _STRING_PATTERN, '"s$1"'),
        "srecords",
        "map<string, string>",
    )

    def describe_field(entry: Column) -> Column:
        json_type = when(entry.value.isNull(), "null")
        for type_name, first_chars in {
            "string": "s",
            "boolean": "tf",
            "object": "{",
            "array": "[",
        }.items():
            json_type = json_type.when(
                entry.value.substr(1, 1).isin(*first_chars), type_name
            )
        return struct(
            substr(entry.key, lit(2)).alias("field"),
            json_type.otherwise("number").alias("json_type"),
        )

    def describe_record(record: Column) -> Column:
        entries = map_entries(record)
        keys = map_keys(record)
        deduplicated = F.filter(
            entries,
            lambda entry, i: array_position(reverse(keys), entry.key) == size(keys) - i,
        )
        return transform(
            when(array_distinct(keys) == keys, entries).otherwise(deduplicated),
            describe_field,
        )

    return transform(records, describe_record)


def parse_coordinate(text_col: str) -> Column:
    """Parse a coordinate from `parse_records` as decimal degrees. Non-numeric or overflowing values become null."""
    return when(
        col(text_col).rlike(_DECIMAL_PATTERN), col(text_col).try_cast("decimal(12,7)")
    )


def build_landing_stem(feed_col: str, time_col: str) -> Column:
    """Build a snapshot's landing path without its suffix: ``FEED/YYYY_MM_DD/air_quality_data_YYYY_MM_DD_HH_MM_SS``."""
    timestamp_sql = f"translate(CAST({time_col} AS string), '- :', '___')"
    return expr(
        f"concat({feed_col}, '/', left({timestamp_sql}, 10), '/air_quality_data_', {timestamp_sql})"
    )


def _quote_numbers(text: Column) -> Column:
    return regexp_replace(
        text, f'"(?:{_NUMBER_VALUE_PATTERN}|{_COORDINATE_EXPONENT_PATTERN})', '":"$1"'
    )


def _quote_header_numbers(text: Column) -> Column:
    """Quote the numbers before the first array and after the last. Slicing by byte offset avoids scanning the text."""
    prefix = substring_index(text, "[", 1)
    suffix = substring_index(text, "]", -1)
    start = octet_length(prefix)
    end = octet_length(text) - octet_length(suffix)
    body = substring(text.cast("binary"), start + 1, end - start).cast("string")
    return when(
        start < end, concat(_quote_numbers(prefix), body, _quote_numbers(suffix))
    ).otherwise(text)


def _parse_json_fields(
    text: Column, schema: str, options: dict[str, str] = _PARSER_OPTIONS
) -> Column:
    """Parse the fields in ``schema``, plus ``_unparsed``, which is set only on a syntax error or schema mismatch."""
    return from_json(text, f"{schema}, _unparsed string", options)


def _parse_array(text: Column, key: str, element_type: str) -> Column:
    elementwise_result = _parse_array_elementwise(
        _blank_oversized_keys(text), key, element_type
    )
    bulk_result = _parse_json_fields(text, f"{key} array<{element_type}>")
    return _evaluate_once(
        bulk_result,
        lambda parsed: when(parsed["_unparsed"].isNull(), parsed[key]).otherwise(
            elementwise_result
        ),
    )


def _parse_array_elementwise(text: Column, key: str, element_type: str) -> Column:
    """Parse each element separately. Slower than bulk parsing, but a malformed element does not affect the others."""
    elements = _parse_json_fields(text, f"{key} array<string>")[key]
    return transform(
        elements, lambda element: from_json(element, element_type, _PARSER_OPTIONS)
    )


def _blank_oversized_keys(text: Column) -> Column:
    return regexp_replace(text, _OVERSIZED_KEY_PATTERN, '""')


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]
