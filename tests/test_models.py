"""Validate models using holdout accuracy, NumPy reference implementations and synthetic ground truth."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from hazeline.columns import CITY, POLLUTANT_LABELS, STATION
from hazeline.models import apportionment, bias, prediction
from hazeline.plans import derived, learning
from hazeline.plans.learning import HOLDOUT_START
from hazeline.runtime import checkpoint
from hazeline.sources.inputs import STATION_READINGS
from hazeline.sources.tables import CITY_COLUMNS, columns_ddl
from tests.building import append_input_rows, at_hour, make_dataframe, make_reading
from tests.comparing import assert_same_rows, run_reference_sql

LAST_DAY = "2024-04-02"


@pytest.fixture(scope="module")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def measured(spark, sample_dir):
    return checkpoint(derived.load_hourly_measurements(spark, sample_dir))


@pytest.fixture(scope="module")
def log_values(data_dir) -> pd.DataFrame:
    """Return log1p of each measured value, with one row per station and hour."""
    series_pdf = run_reference_sql("measured_series", data_dir).to_pandas()
    wide_pdf = series_pdf.pivot(
        index=[*STATION, "hour_ts"], columns="pollutant", values="value"
    )
    return np.log1p(wide_pdf[POLLUTANT_LABELS].astype(float))


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_forecasts_beat_baseline_without_data_leakage(spark, sample_dir, measured):
    forecasts_df = learning.forecast_station_pm25(spark, sample_dir)
    forecasts_pdf = table(forecasts_df)
    assert len(forecasts_pdf) > 2000 and (forecasts_pdf.predicted >= 0).all()
    assert (forecasts_pdf.predicted - forecasts_pdf.actual).abs().mean() < 0.8 * (
        forecasts_pdf.baseline - forecasts_pdf.actual
    ).abs().mean()

    perturbed_pm25 = expr(f"if(to_date(hour_ts) >= '{LAST_DAY}', 999, PM25)")
    perturbed_df = measured.dropna(subset="PM25").withColumn("PM25", perturbed_pm25)
    unaffected_filter = f"hour_ts < TIMESTAMP_NTZ '{LAST_DAY} 06:00:00'"
    perturbed_forecasts_df = prediction.forecast_pm25(perturbed_df, HOLDOUT_START)
    assert_same_rows(
        perturbed_forecasts_df.where(unaffected_filter),
        forecasts_df.where(unaffected_filter).drop("actual"),
    )


def test_forecast_falls_back_to_six_hour_lag_without_training_data(
    spark, data_dir, log_values
):
    actuals_pdf = np.expm1(log_values.PM25.dropna()).reset_index(name="actual")
    lagged_pdf = actuals_pdf.assign(
        hour_ts=actuals_pdf.hour_ts + pd.Timedelta(hours=6)
    ).rename(columns={"actual": "predicted"})
    forecasts_df = learning.forecast_station_pm25(
        spark, data_dir, cut_off=datetime(1900, 1, 1)
    )
    assert_same_rows(forecasts_df, pa.table(actuals_pdf.merge(lagged_pdf)))


def test_imputations_beat_mean_baseline_without_target_leakage(
    spark, sample_dir, measured
):
    imputations_df = learning.impute_pm25(spark, sample_dir)
    imputations_pdf = table(imputations_df)
    eligible_pdf = table(measured.dropna(subset="PM10"))
    train_labels = (
        eligible_pdf.PM25[eligible_pdf.hour_ts < HOLDOUT_START].dropna().astype(float)
    )
    assert (
        len(imputations_pdf) == len(eligible_pdf) - len(train_labels)
        and (imputations_pdf.imputed >= 0).all()
    )
    assert (imputations_pdf.imputed - imputations_pdf.actual).abs().mean() < 0.4 * (
        train_labels.mean() - imputations_pdf.actual
    ).abs().mean()

    perturbed_df = measured.withColumn(
        "PM25", expr(f"if(hour_ts >= TIMESTAMP_NTZ '{HOLDOUT_START}', 999, PM25)")
    )
    assert_same_rows(
        prediction.estimate_pm25_imputations(perturbed_df, HOLDOUT_START),
        imputations_df.drop("actual"),
    )


@pytest.mark.parametrize("rows_per_task", [100, bias.ROWS_PER_TASK])
def test_station_bias_matches_reference_for_small_and_large_cities(
    spark, data_dir, log_values, rows_per_task
):
    y = log_values.PM25.dropna()
    y = y[y.groupby([*CITY, "hour_ts"]).transform("size") > 1]
    station_offset = 0 * y
    for _ in range(10):
        city_level = (y - station_offset).groupby([*CITY, "hour_ts"]).transform("mean")
        station_offset = (y - city_level).groupby(STATION).transform("mean")
    expected_pdf = (
        np.exp(station_offset)
        .groupby(STATION)
        .agg(hours="size", bias_factor="first")
        .reset_index()
    )

    assert set(expected_pdf.groupby(CITY).hours.sum() > 100) == {True, False}
    assert_same_rows(
        bias.estimate_bias_factors(
            derived.load_hourly_measurements(spark, data_dir, ["PM25"]), rows_per_task
        ),
        pa.table(expected_pdf),
    )


def test_diurnal_profile_clusters_are_compact_and_deterministic(spark, sample_dir):
    clusters_df = learning.cluster_station_rhythms(spark, sample_dir)
    clusters_pdf = table(clusters_df).sort_values(STATION)
    series_pdf = run_reference_sql("measured_series", sample_dir).to_pandas()
    series_pdf = series_pdf.query("pollutant == 'PM25'").astype({"value": float})
    medians = (
        series_pdf.groupby([*STATION, series_pdf.hour_ts.dt.hour])
        .value.median()
        .unstack()
        .dropna()
    )
    profiles = pd.DataFrame(np.stack(clusters_pdf.profile))

    assert np.allclose(profiles, medians.div(medians.mean(axis=1), axis=0))
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(clusters_pdf.cluster.values).transform("mean")
    assert np.allclose(
        clusters_pdf.distance, np.linalg.norm(profiles - centroids, axis=1)
    )
    assert (clusters_pdf.distance**2).sum() < 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    assert_same_rows(learning.cluster_station_rhythms(spark, sample_dir), clusters_df)


def test_principal_components_match_numpy_svd(spark, data_dir, log_values):
    complete_cases = log_values.dropna()
    _, singular_values, principal_axes = np.linalg.svd(
        (complete_cases - complete_cases.mean()) / complete_cases.std(),
        full_matrices=False,
    )
    components_pdf = table(learning.pollutant_components(spark, data_dir))
    loadings = components_pdf.pivot(
        index="component", columns="pollutant", values="loading"
    )[POLLUTANT_LABELS].values

    assert np.allclose(np.abs(loadings @ principal_axes[:3].T), np.eye(3))
    assert np.allclose(loadings.max(axis=1), np.abs(loadings).max(axis=1))
    assert np.allclose(
        components_pdf.groupby("component").variance_share.first(),
        (singular_values**2 / (singular_values**2).sum())[:3],
    )
    assert set(components_pdf.observations) == {len(complete_cases)}


def test_unusual_mixtures_match_numpy(spark, data_dir, log_values):
    city_scores = []
    for _, city_pdf in log_values.dropna().groupby(CITY):
        deviations = city_pdf - city_pdf.mean()
        squared_mahalanobis = (
            deviations
            * np.linalg.solve(city_pdf.cov() + 0.001 * np.eye(7), deviations.T).T
        ).sum(axis=1)
        city_scores.append(
            squared_mahalanobis.reset_index(name="score").assign(
                city_observations=len(city_pdf)
            )
        )
    expected_pdf = (
        pd.concat(city_scores)
        .query("score > 25 and city_observations >= 50")
        .reset_index(drop=True)
    )

    assert len(expected_pdf) > 0
    assert_same_rows(learning.unusual_mixtures(spark, data_dir), pa.table(expected_pdf))


def test_apportionment_recovers_synthetic_sources(spark):
    profile_tenths = [
        [1, 0, 0, 4, 0, 5, 0],
        [3, 7, 0, 0, 0, 0, 0],
        [1, 0, 6, 0, 3, 0, 0],
        [0, 0, 0, 0, 0, 0, 10],
    ]
    true_profiles = np.array(profile_tenths) / 10
    rng = np.random.default_rng(5)
    contributions_by_city = {
        source: rng.gamma(0.5, 100 + 600 * np.eye(4)[source_index], (400, 4))
        for source_index, source in enumerate(apportionment.SOURCE_TRACERS)
    }
    rows = [
        ("c", "s", city, *mixture)
        for city, contributions in contributions_by_city.items()
        for mixture in contributions @ true_profiles
    ]
    shares = apportionment.compute_source_shares(
        make_dataframe(
            spark, f"{CITY_COLUMNS}, {columns_ddl(POLLUTANT_LABELS, 'double')}", rows
        )
    ).collect()

    assert len(shares) == 16
    for row in shares:
        source_index = list(apportionment.SOURCE_TRACERS).index(row.source)
        assert row.profile == pytest.approx(true_profiles[source_index], abs=0.05)
        assert row.share == pytest.approx(
            contributions_by_city[row.city][:, source_index].sum()
            / contributions_by_city[row.city].sum(),
            abs=0.05,
        )


def test_source_profiles_are_robust_to_outliers(spark, sample_dir):
    shares_pdf = table(learning.source_apportionment(spark, sample_dir))
    profiles = pd.DataFrame(
        {row.source: row.profile for row in shares_pdf.itertuples()},
        index=POLLUTANT_LABELS,
    )

    assert np.allclose(shares_pdf.groupby(CITY).share.sum(), 1, atol=1e-5)
    assert all(
        profiles.loc[tracer].idxmax() == source
        for source, tracer in apportionment.SOURCE_TRACERS.items()
    )
    assert (profiles.loc["PM25"].idxmax(), profiles.loc["CO"].idxmax()) == (
        "dust",
        "traffic",
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.forecast_station_pm25,
        learning.predict_bad_air_day,
        learning.impute_pm25,
        learning.station_bias,
        learning.cluster_station_rhythms,
        learning.pollutant_components,
        learning.unusual_mixtures,
        learning.source_apportionment,
    ],
)
def test_single_reading_returns_empty_result(spark, tmp_path, job):
    append_input_rows(
        tmp_path, STATION_READINGS, [make_reading(at_hour(0), "PM2.5", "5")]
    )
    assert job(spark, str(tmp_path)).collect() == []
