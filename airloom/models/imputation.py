"""Imputation of missing PM2.5 from suspended particulate matter (SPM)."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from airloom import schema
from airloom.functions.numeric import finite, is_finite
from airloom.models.linear import (
    SPLIT_DATE,
    fit_least_squares,
    inverse_log_transform,
    log_transform,
)

# SPM is in mg/m3 and PM2.5 in ug/m3.
_SPM_UNIT = 0.001
# The slope may change at these SPM values, as dust storms and spikes contain few fine particles.
_SPM_KNOTS = (0.1, 0.2)
# Additional covariates, mapped to their approximate sensor resolution.
_COVARIATE_UNITS = {
    "no2": 0.001,
    "so2": 0.001,
    "ox": 0.001,
    "co": 0.1,
    "hum": 1.0,
    "ws": 1.0,
}


def impute_pm25(readings: DataFrame, split: date = SPLIT_DATE) -> DataFrame:
    """Estimate PM2.5 for every reading with a finite SPM, and use it to fill missing PM2.5.

    The model is trained on the readings before ``split``. Without training data, the estimate is 0.
    """
    features = _build_features()
    df = readings.filter(is_finite("spm")).withColumns(features)
    train_df = df.filter(
        is_finite("pm25") & (col("obsdate") < lit(split).cast(schema.TIMESTAMP_NTZ))
    )
    estimate = lit(0.0)
    if not train_df.isEmpty():
        estimate = inverse_log_transform(
            fit_least_squares(train_df, list(features), log_transform("pm25")).score()
        )
    return df.select(
        *schema.READING_KEY,
        "spm",
        "pm25",
        finite("pm25").isNull().alias("imputed"),
        estimate.alias("pm25_estimate"),
    ).withColumn("pm25_filled", coalesce(finite("pm25"), "pm25_estimate"))


def _build_features() -> dict[str, Column]:
    log_spm = log_transform("spm", _SPM_UNIT)
    zero = lit(0.0)
    features = {"spm_level": log_spm}
    for index, knot in enumerate(_SPM_KNOTS):
        features[f"spm_bend_{index}"] = greatest(
            log_spm - math.log1p(knot / _SPM_UNIT), zero
        )
    for name, unit in _COVARIATE_UNITS.items():
        features[f"{name}_level"] = coalesce(log_transform(name, unit), zero)
        features[f"{name}_missing"] = finite(name).isNull().cast("double")
    return features
