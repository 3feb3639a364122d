"""PCA and multivariate outlier detection over the station-hours that have all seven pollutants."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, expr, log1p

from hazeline.columns import CITY, POLLUTANT_LABELS, STATION
from hazeline.models.moments import compute_mean_and_covariance, moment_sums
from hazeline.operators.joins import join_group_aggregates
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_CITY_OBSERVATIONS = 50
COVARIANCE_FLOOR = 0.001
OUTLIER_THRESHOLD = 25

_MODEL_FIELDS = [
    *(f"mean_{label}" for label in POLLUTANT_LABELS),
    *(
        f"weight_{row}_{label}"
        for row in range(len(POLLUTANT_LABELS))
        for label in POLLUTANT_LABELS[: row + 1]
    ),
]
_LOADINGS_SCHEMA = pa.schema(
    [
        ("component", pa.int32()),
        ("pollutant", pa.string()),
        ("loading", pa.float64()),
        ("variance_share", pa.float64()),
        ("observations", pa.int64()),
    ]
)


def _log_transform(station_hours: DataFrame) -> DataFrame:
    return station_hours.dropna(subset=POLLUTANT_LABELS).withColumns(
        {label: log1p(label) for label in POLLUTANT_LABELS}
    )


def compute_principal_components(
    station_hours: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute the loadings of the leading principal components of the log values' correlation matrix.

    The 7x7 matrix comes from a single aggregation. The result is empty unless there are more
    observations than pollutants and every pollutant has non-zero variance.
    """
    variance_check = expr(
        " AND ".join(f"min({label}) < max({label})" for label in POLLUTANT_LABELS)
    )
    count, has_variance, sums = (
        _log_transform(station_hours)
        .select(F.count("*"), variance_check, moment_sums(POLLUTANT_LABELS))
        .first()
    )
    rows = []
    if count > len(POLLUTANT_LABELS) and has_variance:
        _, covariance = compute_mean_and_covariance(np.array(sums))
        stddevs = np.sqrt(np.diag(covariance))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        for component in range(1, num_components + 1):
            eigenvector, share = eigenvectors[:, -component], eigenvalues[
                -component
            ] / len(POLLUTANT_LABELS)
            eigenvector = eigenvector * np.sign(max(eigenvector, key=abs))
            rows += [
                (component, label, loading, share, count)
                for label, loading in zip(POLLUTANT_LABELS, eigenvector)
            ]
    loadings = pa.Table.from_pylist(
        [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in rows], _LOADINGS_SCHEMA
    )
    return station_hours.sparkSession.createDataFrame(loadings)


def detect_mixture_outliers(
    station_hours: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return station-hours whose squared Mahalanobis distance from their city's mean exceeds ``threshold``.

    The UDF receives one row of moment sums per city and inverts its matrix. Aggregation and scoring
    run natively in Spark, so a city's observations never have to be collected into one task.
    """
    observations = _log_transform(station_hours)
    whitening_udf = arrow_udf(
        _compute_whitening_params, ", ".join(f"{name} double" for name in _MODEL_FIELDS)
    )
    models = (
        observations.groupBy(*CITY)
        .agg(
            F.count("*").alias("city_observations"),
            moment_sums(POLLUTANT_LABELS).alias("sums"),
        )
        .filter(col("city_observations") >= MIN_CITY_OBSERVATIONS)
        .withColumn("model", whitening_udf("sums"))
        .select(*CITY, "city_observations", "model.*")
    )
    whitened_terms = [
        " + ".join(
            f"weight_{row}_{label} * ({label} - mean_{label})"
            for label in POLLUTANT_LABELS[: row + 1]
        )
        for row in range(len(POLLUTANT_LABELS))
    ]
    # The explode stops Spark from inlining the expression into the filter, which would be too large for efficient codegen.
    score = explode(
        array(expr(" + ".join(f"pow({term}, 2)" for term in whitened_terms)))
    )
    scored = join_group_aggregates(observations, models, CITY).withColumn(
        "score", score
    )
    return scored.filter(col("score") > threshold).select(
        *STATION, "hour_ts", "score", "city_observations"
    )


def _compute_whitening_params(city_sums: pa.Array) -> pa.Array:
    """Compute each city's mean vector and the lower-triangular whitening matrix that decorrelates its deviations."""
    mean, covariance = compute_mean_and_covariance(
        city_sums.flatten().to_numpy().reshape(len(city_sums), -1)
    )
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            covariance + COVARIANCE_FLOOR * np.eye(len(POLLUTANT_LABELS))
        )
    )
    weights = whitening[:, *np.tril_indices(len(POLLUTANT_LABELS))]
    return pa.StructArray.from_arrays([*mean.T, *weights.T], _MODEL_FIELDS)
