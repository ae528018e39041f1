"""Network-wide linear models: fitted by MLlib, applied as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expm1, greatest, least, lit, log, when

from airloom.functions.numeric import ColumnOrName, as_column, is_finite

# Train/test split: models are trained on readings before this date and tested on the rest.
SPLIT_DATE = date(2024, 1, 1)

# Just enough regularisation to keep the fit stable with constant or collinear features.
_REG_PARAM = 1e-4
# Coefficients are rounded to this precision so that summation order does not affect predictions.
_DECIMALS = 6
_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (
            col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit a least-squares regression in a single pass over ``df``, which must not be empty."""
    return _fit(
        LinearRegression(solver="normal", regParam=_REG_PARAM), df, feature_cols, label
    )


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    """Fit a binary logistic regression. ``df`` must contain both classes."""
    return _fit(LogisticRegression(regParam=_REG_PARAM), df, feature_cols, label)


def log_transform(value: ColumnOrName, unit: float = 1.0) -> Column:
    """Return ``log(1 + value / unit)`` to dampen spikes: 0 if negative, null if not finite."""
    log_value = log(greatest(value, lit(0.0)) + unit) - math.log(unit)
    return when(is_finite(value), log_value)


def inverse_log_transform(log_value: ColumnOrName) -> Column:
    """Invert :func:`log_transform`, clamping so that the result is finite and non-negative.

    Back-transforming a log-scale least-squares fit estimates the median, which suits absolute
    error metrics.
    """
    return expm1(least(greatest(as_column(log_value), lit(0.0)), lit(_MAX_EXPONENT)))


def _fit(
    estimator: Estimator, df: DataFrame, feature_cols: Sequence[str], label: Column
) -> LinearModel:
    features = array_to_vector(array(*feature_cols)).alias("features")
    model = estimator.fit(df.select(features, label.cast("double").alias("label")))
    coefficients = (
        round(float(coef), _DECIMALS) for coef in model.coefficients.toArray()
    )
    return LinearModel(
        round(model.intercept, _DECIMALS), dict(zip(feature_cols, coefficients))
    )
