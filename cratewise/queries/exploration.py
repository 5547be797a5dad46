"""Exploratory analysis of the clean table: returns, outliers, distributions and top suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise import tables
from cratewise.columns import AMOUNT_COLUMNS, LABEL_COLUMNS
from cratewise.operators import marts, profiling, sketches
from cratewise.operators.cleaning import ITEM_KEYS, parse_and_fill_lines
from cratewise.plans.exploration import explore
from cratewise.queries import inputs
from cratewise.sources.inbox import Inbox
from cratewise.sources.lake import Lake

_DETAIL_COLUMNS = ("period_date", *LABEL_COLUMNS, *AMOUNT_COLUMNS, "metrics_hashdiff")
_SALE_KEY = ("period_date", "supplier", "item_code", "item_type", "metrics_hashdiff")


def eda_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the EDA report tables and return the clean table's shape and anomalous row counts."""
    lake = Lake.scratch(spark)
    return explore(
        lake,
        lake.store(
            tables.STAGE_SALES, inputs.load_clean_sales(spark, folder, ITEM_KEYS)
        ),
    )


def negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean rows with a negative amount (returns, refunds and reversals)."""
    return (
        inputs.load_clean_sales(spark, folder)
        .filter(profiling.is_negative())
        .select(*_DETAIL_COLUMNS)
    )


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean rows whose retail sales exceed the upper IQR fence."""
    return profiling.outliers(
        inputs.load_clean_sales(spark, folder).select(*_DETAIL_COLUMNS)
    )


def capped_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's three amounts in long format, each capped at its 99th percentile."""
    return profiling.cap_amounts(
        inputs.stored(
            inputs.load_clean_sales(spark, folder).select(*_SALE_KEY, *AMOUNT_COLUMNS)
        ),
        _SALE_KEY,
    )


def sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-width histogram of capped retail sales."""
    return profiling.sales_histogram(inputs.load_clean_sales(spark, folder))


def measure_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the three capped amounts."""
    return profiling.amount_box_plots(inputs.load_clean_sales(spark, folder))


def eda_sales_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate retail sales by month and by item type, in report order."""
    return profiling.report_sales_tables(inputs.load_clean_sales(spark, folder))


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the suppliers with the highest all-time retail sales."""
    return marts.top_suppliers(
        inputs.load_clean_sales(spark, folder), profiling.REPORT_SUPPLIERS
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct suppliers and products per month, per year and overall from stored monthly sketches.

    Duplicates do not affect a sketch, so rows are parsed without deduplication, which avoids a shuffle.
    """
    monthly_sketches_df = sketches.build_monthly_sketches(
        parse_and_fill_lines(Inbox(spark, folder).sales())
    )
    return sketches.estimate_distinct_counts(
        Lake.scratch(spark).store(tables.MONTHLY_SKETCHES, monthly_sketches_df)
    )


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each amount, overall and per item type."""
    return sketches.estimate_quantiles(inputs.load_clean_sales(spark, folder))
