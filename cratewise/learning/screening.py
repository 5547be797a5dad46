"""Feature screening: select the model's input columns and report why the others are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from cratewise.functions.statistics import has_multiple_values
from cratewise.operators.distributions import category_counts, melt
from cratewise.runtime import create_literal_df, union_all
from cratewise.settings import DEFAULTS, Settings

# The target, and columns that are only available after the forecast month ends.
LEAKAGE_COLUMNS = {
    "retail_sales",
    "rtl_sales",
    "retail_sales_current",
    "retail_transfers",
    "warehouse_sales",
    "source_rows",
    "products_count",
}
# Free-text columns, represented by aggregated features instead.
RAW_TEXT_COLUMNS = {"item_description", "item_code", "supplier"}
# Column name substrings that identify key and audit columns.
TECHNICAL_COLUMN_MARKERS = ("_hk", "hash", "record_source", "load_dttm")


def numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` with a numeric or boolean type."""
    return [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, (NumericType, BooleanType))
    ]


def categorical_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` treated as categorical (neither numeric nor boolean)."""
    numeric = numeric_columns(df, columns)
    return [name for name in columns if name not in numeric]


def _get_exclusion_reason_by_name(name: str) -> str | None:
    rules = {
        "date": name == "period_date",
        "leakage": name in LEAKAGE_COLUMNS,
        "raw_text": name in RAW_TEXT_COLUMNS,
        "technical": any(marker in name.lower() for marker in TECHNICAL_COLUMN_MARKERS),
    }
    return next((reason for reason, applies in rules.items() if applies), None)


def _profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns. ``kinds`` is only used to detect constants, so min and max replace a distinct count."""
    number = F.nanvl("value", F.lit(None))
    return (
        melt(df, columns)
        .groupBy(F.col("metric").alias("feature"))
        .agg(
            F.count("*").alias("rows"),
            F.count(number).alias("filled"),
            F.when(has_multiple_values(number), 2).alias("kinds"),
        )
    )


def _profile_categorical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_count = F.sum(
        F.when(F.isnotnull("category"), F.col("row_count")).otherwise(0)
    )
    return (
        category_counts(df, columns)
        .groupBy("feature")
        .agg(
            F.sum("row_count").alias("rows"),
            non_null_count.alias("filled"),
            F.count("category").alias("kinds"),
        )
    )


def _evaluate_columns(df: DataFrame, settings: Settings) -> DataFrame:
    """Return each column's exclusion ``reason`` and ``nulls`` count. Columns excluded by name are not scanned."""
    column_info = [
        (name, _get_exclusion_reason_by_name(name), dtype == "string")
        for name, dtype in df.dtypes
    ]
    candidates = [name for name, reason, _ in column_info if reason is None]
    numeric = numeric_columns(df, candidates)
    categorical = categorical_columns(df, candidates)

    spark = df.sparkSession
    profiles = [
        create_literal_df(
            spark, [], "feature string, rows bigint, filled bigint, kinds bigint"
        )
    ]
    profiles += [_profile_numeric_columns(df, numeric)] if numeric else []
    profiles += [_profile_categorical_columns(df, categorical)] if categorical else []
    columns_df = create_literal_df(
        spark, column_info, "feature string, by_name string, is_text boolean"
    )

    null_count = F.col("rows") - F.col("filled")
    cardinality = F.coalesce("kinds", F.lit(0))
    profile_reason = (
        F.when(null_count / F.col("rows") > settings.max_missing_share, "missing")
        .when(cardinality <= 1, "constant")
        .when(
            F.col("is_text") & (cardinality > settings.max_category_cardinality),
            "high_cardinality",
        )
    )
    result_columns = (
        F.coalesce("by_name", profile_reason).alias("reason"),
        null_count.alias("nulls"),
    )
    return columns_df.join(union_all(profiles), "feature", "left").select(
        "feature", *result_columns
    )


def screen_features(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per column with its name (``feature``), first matching exclusion ``reason`` and a ``kept`` flag."""
    return _evaluate_columns(df, settings).select(
        "feature", "reason", F.isnull("reason").alias("kept")
    )


def select_features(df: DataFrame, settings: Settings = DEFAULTS) -> dict[str, int]:
    """Map each column that passes screening to its missing value count, in schema order."""
    null_counts = {
        row.feature: row.nulls
        for row in _evaluate_columns(df, settings).filter(F.isnull("reason")).collect()
    }
    return {name: null_counts[name] for name in df.columns if name in null_counts}
