"""Source apportionment by non-negative matrix factorisation (NMF).

Each station-hour is modelled as a non-negative combination of a few source profiles. Each source has
a tracer pollutant attributed only to it, which ties each profile to a named source. The split of the
other pollutants across sources is fitted. The result is indicative and does not prove origin.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    count,
    expr,
    inline,
    lit,
    struct,
)

from hazeline.columns import CITY, POLLUTANT_LABELS
from hazeline.models.moments import PARAMETER_DIGITS
from hazeline.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

SOURCE_TRACERS = {
    "traffic": "NO2",
    "dust": "PM10",
    "industry": "SO2",
    "photochemical": "O3",
}
GRID_STEPS = 8
FIT_SWEEPS = 200
MIXING_SWEEPS = 40


def compute_source_shares(station_hours: DataFrame) -> DataFrame:
    """Compute each source's share of each city's summed index values, using only complete station-hours.

    ``profile`` is the source's composition in the order PM2.5, PM10, SO2, NO2, NH3, CO, O3, and sums to 1.
    """
    observations = checkpoint(
        station_hours.dropna(subset=POLLUTANT_LABELS)
        .selectExpr(
            *CITY, *(f"double({label}) AS {label}" for label in POLLUTANT_LABELS)
        )
        .filter(f"{' + '.join(POLLUTANT_LABELS)} > 0")
    )
    profiles, scale = fit_source_profiles(observations)

    def estimate_contributions(mixtures: pa.Array) -> pa.Array:
        scaled = mixtures.flatten().to_numpy().reshape(len(mixtures), -1) / scale
        contributions = _coordinate_descent(
            np.zeros((len(scaled), len(profiles))),
            profiles / scale,
            scaled,
            MIXING_SWEEPS,
        )
        return pa.StructArray.from_arrays(list(contributions.T), list(SOURCE_TRACERS))

    contributions_udf = arrow_udf(
        estimate_contributions,
        ", ".join(f"{source} double" for source in SOURCE_TRACERS),
    )
    city_totals = (
        observations.withColumn("parts", contributions_udf(array(*POLLUTANT_LABELS)))
        .groupBy(*CITY)
        .agg(
            count("*").alias("station_hours"),
            *(F.sum(f"parts.{name}").alias(name) for name in SOURCE_TRACERS),
        )
    )
    total_sql = " + ".join(SOURCE_TRACERS)
    source_structs = [
        struct(
            lit(source).alias("source"),
            expr(
                f"round(try_divide({source}, {total_sql}), {PARAMETER_DIGITS}) AS share"
            ),
            lit(profile.tolist()).alias("profile"),
        )
        for source, profile in zip(SOURCE_TRACERS, profiles)
    ]
    return city_totals.select(*CITY, inline(array(*source_structs)), "station_hours")


def fit_source_profiles(observations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the source profiles and return them with the per-pollutant means used to weight the errors.

    Observations with similar composition carry the same information about the sources, regardless of
    magnitude. They are therefore binned into a composition grid in one pass, and the factorisation
    runs on the cell means. The grid has fewer than 200,000 cells regardless of input size.
    """
    total_sql = " + ".join(POLLUTANT_LABELS)
    cell_key = [
        expr(f"floor(sqrt({label} / ({total_sql})) * {GRID_STEPS}) AS cell_{label}")
        for label in POLLUTANT_LABELS
    ]
    cells = observations.groupBy(*cell_key).agg(
        count("*").alias("count"), *(avg(p).alias(p) for p in POLLUTANT_LABELS)
    )
    summary = np.array(
        sorted(cells.select("count", *POLLUTANT_LABELS).collect())
    ).reshape(-1, 1 + len(POLLUTANT_LABELS))
    counts, means = summary[:, :1], summary[:, 1:]

    scale = (counts * means).sum(axis=0) / max(counts.sum(), 1)
    scale = np.maximum(scale.round(PARAMETER_DIGITS), 1)
    # Normalise to unit length so that observations have equal weight and a spike cannot dominate a profile.
    weighted = (
        np.sqrt(counts)
        * (means / scale)
        / np.linalg.norm(means / scale, axis=1, keepdims=True)
    )

    tracer_mask = np.array(
        [
            [label == tracer for label in POLLUTANT_LABELS]
            for tracer in SOURCE_TRACERS.values()
        ]
    )
    mask = tracer_mask | ~tracer_mask.any(axis=0)
    profiles = np.where(tracer_mask, 1, 0.25 * mask)
    contributions = np.zeros((len(weighted), len(tracer_mask)))
    for _ in range(FIT_SWEEPS):
        contributions = _coordinate_descent(contributions, profiles, weighted, sweeps=3)
        profiles = np.maximum(
            _coordinate_descent(profiles.T, contributions.T, weighted.T, 1, mask.T).T,
            1e-12,
        )
    profiles = profiles * scale
    return (profiles / profiles.sum(axis=1, keepdims=True)).round(
        PARAMETER_DIGITS
    ), scale


def _coordinate_descent(
    factor: np.ndarray,
    basis: np.ndarray,
    target: np.ndarray,
    sweeps: int,
    mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Reduce the squared error between ``factor @ basis`` and ``target`` by coordinate descent.

    ``factor`` is constrained to be non-negative, and zero wherever ``mask`` is false.
    """
    factor, mask = np.array(factor, order="F"), np.broadcast_to(mask, factor.shape)
    gram = basis @ basis.T
    projected = target @ basis.T
    for _ in range(sweeps):
        for k in np.flatnonzero(np.diag(gram)):
            step = (projected[:, k] - factor @ gram[k]) / gram[k, k]
            factor[:, k] = mask[:, k] * np.maximum(0, factor[:, k] + step)
    return factor
