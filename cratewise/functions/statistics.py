"""Aggregate functions that handle constant and very small groups, where Spark's built-ins raise or return NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct non-null values. Unlike a variance check, this is exact."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def clip_correlation(coefficient: Column) -> Column:
    """Clip a correlation to [-1, 1] to guard against floating-point error. Null and NaN become 0."""
    return F.greatest(
        F.lit(-1.0),
        F.least(F.lit(1.0), F.coalesce(F.nanvl(coefficient, F.lit(0.0)), F.lit(0.0))),
    )


def correlation(left: Column, right: Column) -> Column:
    """Return a group's Pearson correlation over rows with both values present, or 0 if either column is constant."""
    is_complete = ~F.isnan(F.coalesce(left + right, F.lit(math.nan)))
    x = F.when(is_complete, left)
    y = F.when(is_complete, right)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return clip_correlation(
        F.when(has_multiple_values(x) & has_multiple_values(y), coefficient)
    )


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return a group's mean absolute error (MAE)."""
    return F.avg(F.abs(actual - predicted))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return a group's mean squared error (MSE)."""
    error = actual - predicted
    return F.avg(error * error)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return a group's R-squared. For a constant target, return 1 if the predictions are exact and 0 otherwise."""
    mse = mean_squared_error(actual, predicted)
    return (
        F.when(has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
        .when(mse == 0, 1.0)
        .otherwise(0.0)
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions aliased as ``mae``, ``rmse`` and ``r2``."""
    return [
        mean_absolute_error(actual, predicted).alias("mae"),
        F.sqrt(mean_squared_error(actual, predicted)).alias("rmse"),
        r_squared(actual, predicted).alias("r2"),
    ]
