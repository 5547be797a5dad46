"""Missing value imputation using statistics from the training set only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.learning.screening import categorical_columns, numeric_columns
from cratewise.learning.splitting import train_rows
from cratewise.operators.distributions import (
    category_counts,
    compute_quantiles,
    value_counts,
)
from cratewise.runtime import run_concurrently


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each numeric column, omitting columns with no values."""
    if not columns:
        return {}
    return {
        name: median.value
        for name, (median,) in compute_quantiles(
            value_counts(df, columns), [0.5]
        ).items()
    }


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each categorical column, omitting all-null columns. Ties resolve to the smallest value."""
    if not columns:
        return {}
    most_frequent = F.min_by("category", F.struct(F.negative("row_count"), "category"))
    return dict(
        category_counts(df, columns)
        .dropna()
        .groupBy("feature")
        .agg(most_frequent)
        .collect()
    )


def compute_fill_values(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | str]:
    """Return medians for numeric columns and modes for categorical columns, omitting columns with no values."""
    numeric = numeric_columns(train_df, columns)
    categorical = categorical_columns(train_df, columns)
    tasks = [
        lambda: compute_medians(train_df, numeric),
        lambda: compute_modes(train_df, categorical),
    ]
    medians, modes = run_concurrently(train_df.sparkSession, tasks)
    return medians | modes


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Replace null and NaN values. Numeric columns are cast to double first so fractional medians are not truncated."""
    if not fill_values:
        return df
    dtypes = {
        name: "string" if isinstance(value, str) else "double"
        for name, value in fill_values.items()
    }
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    ).fillna(dict(fill_values))


def impute(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute ``columns`` using statistics from the training split, and add a per-row ``missing_count``."""
    numeric = numeric_columns(split_df, columns)
    values = (
        (
            F.nanvl(F.col(name).cast("double"), F.lit(None))
            if name in numeric
            else F.col(name)
        )
        for name in columns
    )
    with_counts_df = split_df.withColumn(
        "missing_count", sum((value.isNull().cast("int") for value in values), F.lit(0))
    )
    return fill_missing(
        with_counts_df, compute_fill_values(train_rows(split_df), columns)
    )
