"""Parsing and normalization of the names and values that feeds send as strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hazeline.columns import POLLUTANT_LABELS, POLLUTANTS

NOT_MEASURED = "NA"
VALUE_TYPE = "decimal(18,6)"
NUMBER_PATTERN = r"^-?[0-9]{1,9}(?:[.][0-9]{1,6})?\z"
UNSIGNED_NUMBER_PATTERN = r"^[0-9]{1,9}(?:[.][0-9]{1,6})?\z"
MICROS_PER_UNIT = 1_000_000

_RANK_FIELD_BITS = 30


def normalize_state_name(state_col: str = "state") -> Column:
    """Replace underscores in a state name with spaces."""
    return expr(f"replace({state_col}, '_', ' ')")


def pollutant_label(
    pollutant_id_col: str, labels: Sequence[str] = POLLUTANT_LABELS
) -> Column:
    """Map a feed's pollutant id to its label, ignoring case but not whitespace. Unmatched ids become null."""
    cases = " ".join(
        f"WHEN '{p.feed_id}' THEN '{p.label}'" for p in POLLUTANTS if p.label in labels
    )
    return expr(f"CASE lower({pollutant_id_col}) {cases} END")


def parse_number(
    text_col: str, pattern: str = NUMBER_PATTERN, data_type: str = VALUE_TYPE
) -> Column:
    """Cast strings that fully match ``pattern`` to ``data_type``. Any other input becomes null."""
    return expr(
        f"if({text_col} RLIKE r'{pattern}', CAST({text_col} AS {data_type}), NULL)"
    )


def is_valid_reading(text_col: str) -> Column:
    """Check whether a value is a number or the "not measured" marker. Null input returns null."""
    return expr(
        f"{text_col} = '{NOT_MEASURED}' OR {text_col} RLIKE r'{NUMBER_PATTERN}'"
    )


def encode_text_rank(text_col: str) -> Column:
    """Encode a valid reading as a long whose maximum decodes to the same integer as the lexicographic maximum.

    Deduplication publishes the *lexicographically* greatest reading: '9' ranks above '100' and 'NA'
    ranks above every number. Spark needs a sort aggregate for the maximum of strings, but can use a
    hash aggregate for longs. From most to least significant bits, the rank contains:

    * the category: -1 for a number with a minus sign, 0 for any other number, 1 for 'NA';
    * the integer digits, left-aligned, or their count if they are all zeros;
    * the absolute value, rounded half up, which also orders '1.9' before '10'.

    Invalid readings become null.
    """
    sign_bit = f"bigint(startswith({text_col}, '-'))"
    integer_text = f"substring_index({text_col}, '.', 1)"
    abs_integer = f"abs(bigint({integer_text}))"
    num_digits = f"(octet_length({integer_text}) - {sign_bit})"
    left_aligned = f"if({abs_integer} = 0, {num_digits}, {abs_integer} * bigint(pow(10, 9 - {num_digits})) + 9)"
    rounded = f"{abs_integer} + int(contains({text_col}, '.') AND substring_index({text_col}, '.', -1) >= '5')"
    return expr(f"""
        CASE WHEN {text_col} RLIKE r'{NUMBER_PATTERN}'
                 THEN (-{sign_bit} << {2 * _RANK_FIELD_BITS}) | ({left_aligned} << {_RANK_FIELD_BITS}) | ({rounded})
             WHEN {text_col} = '{NOT_MEASURED}' THEN {1 << 2 * _RANK_FIELD_BITS}
        END""")


def decode_text_rank(rank_col: str) -> Column:
    """Decode a rank from `encode_text_rank` to its number, rounded half away from zero. 'NA' and null become 0."""
    magnitude = f"({rank_col} & {2**_RANK_FIELD_BITS - 1})"
    return expr(f"coalesce(if({rank_col} < 0, -{magnitude}, {magnitude}), 0)")


def sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array that contains no nulls, or null if it is empty."""
    return expr(
        f"(get({array_col}, (size({array_col}) - 1) >> 1) + get({array_col}, size({array_col}) >> 1)) / 2"
    )


def divide_and_round(dividend: str, divisor: str, places: int = 0) -> Column:
    """Divide exactly and round once, half away from zero. Return a long, or a decimal if ``places`` is non-zero."""
    scale_factor = 10**places
    fraction = f"({dividend} % {divisor} * {2 * scale_factor} + if({dividend} < 0, -{divisor}, {divisor})) div (2 * {divisor})"
    scaled_quotient = f"({dividend} div {divisor} * {scale_factor} + {fraction})"
    return expr(
        f"CAST({scaled_quotient} * 1e-{places}BD AS decimal(18,{places}))"
        if places
        else scaled_quotient
    )
