"""Queries for monthly time series and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.columns import SERIES_ROW_KEYS, TARGET_COLUMN
from cratewise.learning.correlation import correlation_matrix
from cratewise.operators import series
from cratewise.operators.marts import retail_by_supplier, top_suppliers
from cratewise.plans.forecasting import build_features
from cratewise.queries import inputs
from cratewise.settings import DEFAULTS
from cratewise.sources.lake import Lake


def supplier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each supplier to its forecast group, so that forecasts can be traced back to suppliers."""
    clean_df = inputs.load_clean_sales(spark, folder)
    return series.with_supplier_group(
        retail_by_supplier(clean_df), top_suppliers(clean_df, DEFAULTS.top_suppliers)
    )


def monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales by item type and top supplier, combining all other suppliers into one group."""
    return inputs.build_top_supplier_panel(inputs.load_clean_sales(spark, folder))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return every panel row with its history features, which are null where the series has too little history."""
    return series.with_history_features(monthly_panel(spark, folder)).select(
        *SERIES_ROW_KEYS, TARGET_COLUMN, *series.HISTORY_COLUMNS
    )


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the forecasting feature table and its reports, and return the table."""
    return build_features(Lake.scratch(spark), inputs.materialize_facts(spark, folder))


def feature_rows_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count feature table rows per item type to show where training data is sparse."""
    return series.count_rows_by_item_type(
        inputs.build_top_supplier_features(inputs.load_clean_sales(spark, folder))
    )


def next_month_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build one feature row per series for scoring the month after its last observation."""
    return series.build_next_month_features(
        inputs.build_top_supplier_features(inputs.load_clean_sales(spark, folder))
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the target and the main numeric features."""
    return correlation_matrix(
        inputs.build_top_supplier_features(inputs.load_clean_sales(spark, folder))
    )


def supplier_series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table with one series per supplier and item type."""
    return inputs.build_all_supplier_features(inputs.load_clean_sales(spark, folder))


def item_series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build history features per item for item-level inventory planning."""
    return series.build_item_features(inputs.load_clean_sales(spark, folder))
