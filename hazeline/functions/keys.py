"""Surrogate keys for the star schema. Fact and dimension tables derive them identically, so loads need no lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, xxhash64

from hazeline.functions.times import epoch_micros


def date_key(time_col: str) -> Column:
    """Return the surrogate key for a snapshot time. Keys are unique per timestamp and sort chronologically."""
    return epoch_micros(time_col)


def _coordinate_to_string_sql(coordinate_col: str) -> str:
    # With ANSI mode off, casting a decimal below 1e-6 (including zero) to string uses scientific notation.
    fixed_point_sql = f"if(abs({coordinate_col}) < 0.000001, format_number({coordinate_col}, 7), CAST({coordinate_col} AS string))"
    return f"coalesce({fixed_point_sql}, '~')"


def location_key(
    latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> Column:
    """Return the surrogate key for a location: 60 bits of the MD5 of ``latitude|longitude``, with '~' for null.

    A city's minimum key determines its position on the map, so this derivation must never change.
    """
    hash_input = f"concat({_coordinate_to_string_sql(latitude_col)}, '|', {_coordinate_to_string_sql(longitude_col)})"
    # The key is never null. The coalesce marks it non-nullable, so joins do not recompute it for a null filter.
    return expr(
        f"coalesce(CAST(conv(left(md5({hash_input}), 15), 16, 10) AS bigint), 0)"
    )


def fact_key(date_fk: str, location_fk: str) -> Column:
    """Return a 64-bit hash of the date and location keys. It identifies rows and is never used as a join key."""
    return xxhash64(date_fk, location_fk)
