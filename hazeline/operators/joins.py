"""Null-safe and skew-aware join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    octet_length,
)

from hazeline.runtime import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
_HASH_ENTRY_BYTES = 32

MATCHES_PER_SALT = 32
MAX_SALTS = 512
MAX_SALTED_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the output."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates back to their rows in a way that lets Spark split skewed groups.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    In a plain join the aggregate keeps its partitioning, so all rows of a hot key go to one task.
    Null-safe keys hash differently, which forces the required shuffle on the aggregate side.
    """
    return join_null_safe(rows, aggregates, keys)


def materialize_keys(
    keys: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Deduplicate and checkpoint ``keys``, adding a broadcast hint if their estimated size is at most ``max_bytes``.

    AQE would also detect a small side, but only after shuffling the large one. Falls back to a regular
    shuffle join if the keys exceed the limit or the session disables broadcast joins.
    """
    keys = checkpoint(keys.distinct())
    return broadcast(keys) if _can_broadcast(keys, max_bytes) else keys


def _can_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    string_columns = (col(name).cast("string") for name in rows.columns)
    row_bytes = octet_length(concat_ws("", *string_columns)) + _HASH_ENTRY_BYTES
    return (rows.select(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys``, joining on all columns of ``keys``."""
    return join_null_safe(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``; the complement of `semi_join`."""
    return join_null_safe(rows, keys, keys.columns, "left_anti")


def replace_matching(
    stored: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace the stored rows that match ``keys`` with ``replacements``, combining an upsert and a delete."""
    return anti_join(stored, keys).unionByName(replacements.select(*stored.columns))


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner equi-join a large table to one with skewed join keys.

    ``right`` is broadcast if it is small enough. Otherwise its hot keys are salted, because AQE splits
    partitions by input size and misses keys with a large join *output*. Right rows with a hot key are
    replicated across several salts, and each left row is assigned one salt by hashing ``spread_by``.
    The number of salted keys is capped; keys beyond the cap still join correctly, without salting.
    """
    right = checkpoint(right)
    if _can_broadcast(right):
        return left.join(broadcast(right), list(keys))

    hot_keys = broadcast(
        right.groupBy(*keys)
        .agg(expr(f"least(ceil(count(*) / {MATCHES_PER_SALT}), {MAX_SALTS}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    hashed_salt = expr(f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))")
    exploded_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    left = (
        left.join(hot_keys, list(keys), "left")
        .withColumn("_salt", hashed_salt)
        .drop("_salts")
    )
    right = (
        right.join(hot_keys, list(keys), "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return left.join(right, [*keys, "_salt"]).drop("_salt")
