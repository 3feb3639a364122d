"""Wall-clock time arithmetic.

Feed timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert through the session time zone, which shifts values that fall in a daylight-saving gap.
The functions here avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, hour, month, quarter, year

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FEED_TIME_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})\z"


def parse_feed_time(text_col: str) -> Column:
    """Parse ``day-month-year hour:minute:second``, with optional zero padding. Any other input becomes null."""
    year_first_sql = (
        f"regexp_replace({text_col}, r'{_FEED_TIME_PATTERN}', '$3-$2-$1 $4')"
    )
    return expr(
        f"if({text_col} RLIKE r'{_FEED_TIME_PATTERN}', try_cast({year_first_sql} AS timestamp_ntz), NULL)"
    )


def epoch_micros(time_col: str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return expr(
        f"CAST(CAST({time_col} - {EPOCH_SQL} AS decimal(18,6)) * 1000000 AS bigint)"
    )


def to_epoch_hour(time_col: str) -> Column:
    """Return the number of whole hours since the Unix epoch, so consecutive hours differ by one."""
    return expr(f"unix_date(to_date({time_col})) * 24 + hour({time_col})")


def from_epoch_hour(epoch_hour_col: str) -> Column:
    """Return the start timestamp of an hour produced by `to_epoch_hour`."""
    return expr(f"{EPOCH_SQL} + ({epoch_hour_col}) * INTERVAL 1 HOUR")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in seconds, rounded down."""
    return expr(
        f"CAST(floor(CAST({end_col} - {start_col} AS decimal(18,6))) AS bigint)"
    )


def to_utc_timestamp_ntz(instant_col: str) -> Column:
    """Convert an instant to its UTC wall-clock time as a ``timestamp_ntz``."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({instant_col}), {EPOCH_SQL})")


def calendar_parts(time_col: str, first_hour: int = 0) -> list[Column]:
    """Return year, month, quarter, day-of-month and hour columns, with hours numbered from ``first_hour``."""
    return [
        year(time_col).alias("aqi_year"),
        month(time_col).alias("aqi_month"),
        quarter(time_col).alias("aqi_quarter"),
        dayofmonth(time_col).alias("aqi_day"),
        (hour(time_col) + first_hour).alias("aqi_hour"),
    ]
