"""Monthly time series and lag features for forecasting.

Sales are aggregated to one row per series and month before any window function runs, so window partitions are
bounded by the number of months, regardless of how many source rows a supplier or item has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.columns import PERIOD_COLUMNS, SERIES_KEYS, TOTAL_SOURCE_COLUMNS
from cratewise.functions.numbers import channel_shares, snap_to_zero
from cratewise.functions.periods import (
    next_month_start,
    year_month_columns,
    seasonal_features,
)
from cratewise.operators.marts import summarize_by_month, summarize_sales

OTHER_SUPPLIERS = "OTHER"

# Number of prior observed months required to compute all history features.
MAX_LAG = 3

# Maps each lag column to (source column, offset in observed rows).
LAGS = {
    "sales_lag_1": ("retail_sales", 1),
    "sales_lag_2": ("retail_sales", 2),
    "sales_lag_3": ("retail_sales", 3),
    "warehouse_sales_lag_1": ("warehouse_sales", 1),
    "retail_transfers_lag_1": ("retail_transfers", 1),
    "source_rows_lag_1": ("source_rows", 1),
    "products_count_lag_1": ("products_count", 1),
}

PANEL_COLUMNS = (
    *PERIOD_COLUMNS,
    *SERIES_KEYS,
    *TOTAL_SOURCE_COLUMNS,
    "source_rows",
    "products_count",
)
SEASONAL_COLUMNS = ("quarter", "month_sin", "month_cos")
SALES_LAG_COLUMNS = ("sales_lag_1", "sales_lag_2", "sales_lag_3")
HISTORY_COLUMNS = (
    *SALES_LAG_COLUMNS,
    "sales_rolling_mean_3",
    "sales_rolling_std_3",
    "sales_pct_change_1",
    "warehouse_sales_lag_1",
    "retail_transfers_lag_1",
    "source_rows_lag_1",
    "products_count_lag_1",
    "warehouse_share_lag_1",
    "transfer_share_lag_1",
)
FEATURE_TABLE_COLUMNS = (*PANEL_COLUMNS, *SEASONAL_COLUMNS, *HISTORY_COLUMNS)


def with_supplier_group(clean: DataFrame, named: DataFrame | None) -> DataFrame:
    """Add ``supplier_group``: the supplier name if it is in ``named`` or ``named`` is None, otherwise OTHER.

    ``named`` holds only the top suppliers, so it is broadcast; a shuffle join would be skewed by a dominant supplier.
    """
    if named is None:
        return clean.withColumn("supplier_group", F.col("supplier"))
    lookup_df = named.select("supplier", F.col("supplier").alias("supplier_group"))
    return clean.join(F.broadcast(lookup_df), "supplier", "left").fillna(
        {"supplier_group": OTHER_SUPPLIERS}
    )


def build_monthly_panel(clean: DataFrame, named: DataFrame | None) -> DataFrame:
    """Aggregate sales by month, item type and supplier group. Missing months are not filled."""
    return summarize_by_month(
        with_supplier_group(clean, named), SERIES_KEYS, counts=("products_count",)
    )


def _with_lags(panel_df: DataFrame, keys: Sequence[str], rows_ahead: int) -> DataFrame:
    """Add lag columns as of ``rows_ahead`` rows after the current row, skipping missing source columns."""
    series_window = Window.partitionBy(*keys).orderBy("period_date")
    return panel_df.withColumns(
        {
            name: F.lag(source_col, offset - rows_ahead)
            .over(series_window)
            .cast("double")
            for name, (source_col, offset) in LAGS.items()
            if source_col in panel_df.columns
        }
    )


def _with_derived_lag_features(lagged_df: DataFrame) -> DataFrame:
    """Add features derived from the lag columns. Each is null if any lag it requires is missing."""
    lag_1, lag_2, lag_3 = map(F.col, SALES_LAG_COLUMNS)
    # Compute the sample variance from pairwise differences so that it is exactly 0 for equal values.
    variance = (
        F.pow(lag_1 - lag_2, 2) + F.pow(lag_2 - lag_3, 2) + F.pow(lag_1 - lag_3, 2)
    ) / 6
    feature_exprs = {
        "sales_rolling_mean_3": (lag_1 + lag_2 + lag_3) / 3,
        "sales_rolling_std_3": F.sqrt(variance),
        "sales_pct_change_1": F.try_divide(lag_1, lag_2) - 1,
    }
    if "warehouse_sales_lag_1" in lagged_df.columns:
        shares = channel_shares(
            lag_1, F.col("warehouse_sales_lag_1"), F.col("retail_transfers_lag_1")
        )
        (
            feature_exprs["warehouse_share_lag_1"],
            feature_exprs["transfer_share_lag_1"],
        ) = shares
    return lagged_df.withColumns(
        {name: snap_to_zero(expr) for name, expr in feature_exprs.items()}
    )


def with_history_features(
    panel_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add lags, rolling statistics, growth and channel shares, all from earlier rows of the same series.

    Lags are row-based, so they skip missing months.
    """
    return _with_derived_lag_features(_with_lags(panel_df, keys, rows_ahead=0))


def _filter_complete_history(history_df: DataFrame) -> DataFrame:
    """Keep rows that have every lag. Growth from a month with zero sales is filled with 0."""
    return history_df.filter(F.isnotnull(SALES_LAG_COLUMNS[-1])).fillna(
        {"sales_pct_change_1": 0.0}
    )


def build_feature_table(panel_df: DataFrame) -> DataFrame:
    """Build the forecasting table of seasonal and history features for panel rows with a complete history."""
    return (
        _filter_complete_history(with_history_features(panel_df))
        .withColumns(seasonal_features())
        .select(*FEATURE_TABLE_COLUMNS)
    )


def build_item_features(clean: DataFrame) -> DataFrame:
    """Build history features with one series per item code, across suppliers, types and descriptions."""
    panel_df = summarize_sales(clean, ("period_date", "item_code"))
    history_df = _filter_complete_history(
        with_history_features(panel_df, ("item_code",))
    )
    return history_df.select(
        *panel_df.columns,
        *(name for name in HISTORY_COLUMNS if name in history_df.columns),
    )


def build_next_month_history(
    panel_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per series with history features and ``months_seen`` for the month after its last observation."""
    series_window = Window.partitionBy(*keys).orderBy("period_date")
    window_exprs = {
        "months_seen": F.row_number().over(series_window).cast("long"),
        "_next": F.lead("period_date").over(series_window),
    }
    latest_df = (
        _with_lags(panel_df, keys, rows_ahead=1)
        .withColumns(window_exprs)
        .filter(F.col("_next").isNull())
        .drop("_next")
    )
    return _with_derived_lag_features(latest_df).withColumn(
        "period_date", next_month_start("period_date")
    )


def build_next_month_features(features_df: DataFrame) -> DataFrame:
    """Build next month's scoring row for each series with at least three feature rows (six observed months).

    Sales amounts are unknown and set to null; row and product counts are carried forward from the last month.
    """
    next_month_df = _filter_complete_history(build_next_month_history(features_df))
    null_amounts = dict.fromkeys(TOTAL_SOURCE_COLUMNS, F.lit(None).cast("double"))
    return next_month_df.withColumns(
        year_month_columns() | seasonal_features() | null_amounts
    ).select(*FEATURE_TABLE_COLUMNS)


def count_rows_by_item_type(features_df: DataFrame) -> DataFrame:
    """Count the feature rows that each item type contributes to training."""
    return features_df.groupBy("item_type").agg(F.count("*").alias("feature_rows"))
