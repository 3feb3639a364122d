"""Forecasting, imputation and classification models, each trained only on rows before a cutoff time."""

import math
from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    expm1,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from hazeline.columns import CITY, POLLUTANT_LABELS, STATION
from hazeline.models.moments import (
    PARAMETER_DIGITS,
    fit_least_squares,
    linear_combination,
)
from hazeline.runtime import checkpoint

HORIZON_HOURS = 6
# Fourier terms with 24- and 12-hour periods capture the day/night cycle and the two rush hours.
SEASONAL_PERIODS = (24, 12)
BAD_DAY_AQI = 100


def _is_before(cutoff: datetime) -> Column:
    return col("hour_ts") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def _inverse_log_transform(estimate: Column) -> Column:
    """Invert ``log1p`` and clamp the result to the valid range of a reading."""
    return least(greatest(expm1(estimate), lit(0.0)), lit(1e9))


def forecast_pm25(station_hours: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each PM2.5 value from ``cutoff`` onwards using the data available six hours earlier.

    On a log scale, each value is decomposed into its station's daily seasonality (``rhythm``) and a level.
    One regression across all stations predicts it from the seasonality and the level's last value, 3-hour
    mean and 24-hour mean. Without training data, the forecast is ``baseline``, the value six hours earlier.
    """
    station_window = Window.partitionBy(*STATION).orderBy("hour_number")
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def lagged_mean(column: str, window_hours: int) -> Column:
        return avg(column).over(
            station_window.rangeBetween(
                1 - window_hours - HORIZON_HOURS, -HORIZON_HOURS
            )
        )

    fourier_terms = [
        expr(f"{trig_func}(hour_number % {period} * {math.tau / period}D)")
        for period in SEASONAL_PERIODS
        for trig_func in ("sin", "cos")
    ]
    train_target = when(_is_before(cutoff), col("target"))
    amplitudes = [
        zeroifnull(covar_pop(train_target, term).over(full_window)) * 2
        for term in fourier_terms
    ]
    level_features = {
        f"level_{window_hours}": lagged_mean("level", window_hours)
        for window_hours in (1, 3, 24)
    }
    dataset = checkpoint(
        station_hours.withColumns(
            {"actual": col("PM25").cast("double"), "target": log1p("PM25")}
        )
        .withColumn(
            "rhythm",
            sum(amplitude * term for amplitude, term in zip(amplitudes, fourier_terms)),
        )
        .withColumn("level", expr("target - rhythm"))
        .withColumns({"baseline": lagged_mean("actual", 1), **level_features})
        .filter("baseline IS NOT NULL")
    )
    model = fit_least_squares(
        dataset.filter(_is_before(cutoff)), "target", ["rhythm", *level_features]
    )
    predicted = col("baseline") if model is None else _inverse_log_transform(model)
    holdout_set = dataset.filter(~_is_before(cutoff))
    return holdout_set.select(
        *STATION, "hour_ts", "actual", "baseline", predicted.alias("predicted")
    )


def estimate_pm25_imputations(station_hours: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate PM2.5 for every station-hour that has PM10 and is not in the training set.

    The model is log-linear in PM10 and the gases of the same hour, with a missing-value indicator
    for each gas. Without training data, the estimate falls back to the PM10 value.
    """
    features = {"log_PM10": log1p("PM10")}
    for gas in POLLUTANT_LABELS[2:]:
        features[f"log_{gas}"] = expr(f"coalesce(log1p({gas}), 0)")
        features[f"no_{gas}"] = expr(f"double({gas} IS NULL)")
    dataset = checkpoint(station_hours.filter("PM10 IS NOT NULL")).withColumns(
        {"target": log1p("PM25"), **features}
    )
    is_training = _is_before(cutoff) & isnotnull("PM25")
    model = fit_least_squares(dataset.filter(is_training), "target", list(features))
    imputed = (
        col("PM10").cast("double") if model is None else _inverse_log_transform(model)
    )
    actual = col("PM25").cast("double")
    return dataset.filter(~is_training).select(
        *STATION, "hour_ts", actual.alias("actual"), imputed.alias("imputed")
    )


def predict_bad_day_probabilities(city_days: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of an AQI above 100 for each city-day from ``cutoff`` onwards.

    Both the day and the previous day must have a positive AQI. The model is a logistic regression on
    the previous day's log AQI and its mean over the previous week. Unless the training set contains
    both classes, the probability falls back to its Laplace-smoothed share of bad days.
    """
    city_window = Window.partitionBy(*CITY).orderBy(unix_date("measurement_date"))
    log_ratio = log(col("aqi") / BAD_DAY_AQI)
    features = {
        f"excess_{days}": avg(log_ratio).over(city_window.rangeBetween(-days, -1))
        for days in (1, 7)
    }
    output_columns = {
        "previous_aqi": F.max("aqi").over(city_window.rangeBetween(-1, -1)),
        "bad_day": col("aqi") > BAD_DAY_AQI,
    }
    dataset = checkpoint(
        city_days.dropna(subset=CITY)
        .filter("aqi > 0")
        .withColumns({**output_columns, **features})
        .filter("previous_aqi IS NOT NULL")
        .select("measurement_date", *CITY, *output_columns, *features)
    )
    training_set = dataset.filter(col("measurement_date") < cutoff)
    num_days, num_bad_days = training_set.select(
        count("*"), count_if("bad_day")
    ).first()
    if 0 < num_bad_days < num_days:
        feature_vector = array_to_vector(array(*features))
        examples = training_set.select(
            col("bad_day").cast("double").alias("label"),
            feature_vector.alias("features"),
        )
        model = LogisticRegression(
            regParam=1 / num_days, maxIter=30, tol=10**-PARAMETER_DIGITS
        ).fit(examples)
        probability = 1 / (
            1
            + exp(
                -linear_combination(model.intercept, model.coefficients, list(features))
            )
        )
    else:
        probability = lit((num_bad_days + 1) / (num_days + 2))
    return (
        dataset.filter(col("measurement_date") >= cutoff)
        .withColumn("probability", probability)
        .drop(*features)
    )
