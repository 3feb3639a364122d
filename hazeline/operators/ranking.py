"""Running totals, row numbers and exact quantiles for groups of any size.

A window function sorts each group in one task, and ``percentile`` holds it in memory. These
operators range-partition the rows instead, so one group can span the whole cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from hazeline.operators.joins import join_null_safe
from hazeline.runtime import checkpoint


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    *,
    gathered: bool = False,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` within each group, and the group's ``total``.

    ``order_by`` must be unique within a group. Set ``gathered`` to avoid all shuffles when every group
    is small and ``df`` is already partitioned by a subset of ``keys``.
    """
    if gathered:
        return df.withColumns(_window_sums(keys, order_by, weight))

    # Range bounds are sampled, so checkpoint to make both downstream branches see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    segment_keys = ["_range", *keys]

    # Only a partition's first and last group can span partitions, so this has at most two rows per partition.
    group_window = Window.partitionBy(*keys)
    segment_offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *segment_keys,
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_before"),
            (F.sum("_weight").over(group_window) - col("_weight")).alias("_elsewhere"),
            count("*").over(group_window).alias("_pieces"),
        )
        .filter("_pieces > 1")
    )

    segment_sums = _window_sums(segment_keys, order_by, weight)
    return join_null_safe(
        partitioned, broadcast(segment_offsets), segment_keys, "left"
    ).select(
        *df.columns,
        (segment_sums["running"] + zeroifnull("_before")).alias("running"),
        (segment_sums["total"] + zeroifnull("_elsewhere")).alias("total"),
    )


def _window_sums(
    keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> dict[str, Column]:
    full_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {
        "running": F.sum(weight).over(running_window),
        "total": F.sum(weight).over(full_window),
    }


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, sorted by ``order_by``."""
    return (
        with_running_total(df, keys, order_by, lit(1))
        .withColumnRenamed("running", "position")
        .drop("total")
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], *, gathered: bool = False
) -> DataFrame:
    """Compute each group's cumulative count per distinct ``value``, as input to the quantile aggregates below."""
    return with_running_total(
        df.groupBy(*keys, "value").count(),
        keys,
        ["value"],
        col("count"),
        gathered=gathered,
    )


def percentile_of_distribution(percent: int) -> Column:
    """Return an aggregate for a group's nearest-rank percentile, without interpolation."""
    return expr(f"min(if(running * 100 >= total * {percent}, value, NULL))")


def median_of_distribution() -> Column:
    """Return an aggregate for a group's median, averaging the two middle values if the count is even."""
    upper_median = expr("min(if(running * 2 > total, value, NULL))")
    return (percentile_of_distribution(50) + upper_median).cast("double") / 2
