"""Deterministic fold assignment and size-bounded training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, when, xxhash64

MAX_LABELS = 1_000


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Return the CRC-32 of the id cast to a string, modulo ``num_folds``, or null if the id is null."""
    return crc32(col(id_col).cast("string")) % num_folds


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def balanced_sample(
    df: DataFrame, label: str, size: Column, budget: int, sample_hash: Column
) -> DataFrame:
    """Return a stratified sample in which ``size`` sums to about ``budget`` for each non-null label.

    Labels whose total is below the budget keep all their rows. A row is selected when its
    ``sample_hash``, a `uniform_hash`, is below its label's sampling fraction, so the result does
    not depend on partitioning.
    """
    df = df.filter(col(label).isNotNull())
    label_totals = df.groupBy(label).agg(F.sum(size)).limit(MAX_LABELS + 1).collect()
    if len(label_totals) > MAX_LABELS:
        raise ValueError(
            f"{label} has more than {MAX_LABELS} values, which is too many for a class label."
        )
    fraction = when(lit(False), 0.0)
    for label_value, total in label_totals:
        fraction = fraction.when(col(label) == label_value, budget / max(total, 1))
    return df.filter(sample_hash < fraction)
