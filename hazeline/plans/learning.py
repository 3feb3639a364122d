"""Machine learning jobs that fit a model to the readings and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import apportionment, bias, mixtures, prediction, rhythms
from hazeline.plans import derived

# Default train/test split: predictive models train on data before this time and predict the rest.
HOLDOUT_START = datetime(2024, 4, 1)


def forecast_station_pm25(
    spark: SparkSession, data_dir: str, cut_off: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each station's six-hour-ahead PM2.5 forecast, with the actual value and a persistence baseline."""
    return prediction.forecast_pm25(
        derived.load_hourly_measurements(spark, data_dir, ["PM25"]), cut_off
    )


def predict_bad_air_day(
    spark: SparkSession, data_dir: str, cut_off: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict, one day ahead, the probability that a city's AQI exceeds 100."""
    return prediction.predict_bad_day_probabilities(
        derived.StarSchema(spark, data_dir).city_days(), cut_off.date()
    )


def impute_pm25(
    spark: SparkSession, data_dir: str, cut_off: datetime = HOLDOUT_START
) -> DataFrame:
    """Impute PM2.5 from a station's other pollutants, as a more accurate alternative to zero-filling."""
    return prediction.estimate_pm25_imputations(
        derived.load_hourly_measurements(spark, data_dir), cut_off
    )


def station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's multiplicative PM2.5 bias relative to its city over the same hours."""
    return bias.estimate_bias_factors(
        derived.load_hourly_measurements(spark, data_dir, ["PM25"])
    )


def cluster_station_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their diurnal PM2.5 profile."""
    return rhythms.cluster_daily_profiles(
        rhythms.build_daily_profiles(
            derived.load_hourly_measurements(spark, data_dir, ["PM25"])
        )
    )


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the seven pollutants."""
    return mixtures.compute_principal_components(
        derived.load_hourly_measurements(spark, data_dir)
    )


def unusual_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the station-hours whose pollutant mixture is an outlier for their city."""
    return mixtures.detect_mixture_outliers(
        derived.load_hourly_measurements(spark, data_dir)
    )


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit source profiles, such as traffic and dust, and estimate each source's share of every city's pollution."""
    return apportionment.compute_source_shares(
        derived.load_hourly_measurements(spark, data_dir)
    )
