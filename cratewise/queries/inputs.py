"""Intermediate tables shared as inputs by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cratewise.columns import SALE_KEY_COLUMNS
from cratewise.learning.dataset import Dataset
from cratewise.operators.cleaning import build_clean_sales
from cratewise.operators.marts import top_suppliers
from cratewise.operators.series import build_feature_table, build_monthly_panel
from cratewise.plans.deliveries import DELIVERY_SOURCE
from cratewise.runtime import run_concurrently, materialize
from cratewise.settings import DEFAULTS, Audit
from cratewise.sources.inbox import ROW_ORDER_COLUMNS, Inbox
from cratewise.sources.lake import stored


def load_clean_sales(
    spark: SparkSession, folder: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Return the clean sales as a lazily evaluated DataFrame."""
    return build_clean_sales(
        Inbox(spark, folder).sales(), Audit(), ROW_ORDER_COLUMNS, cluster_by
    )


def load_clean_delivery(
    spark: SparkSession, folder: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Return the incremental delivery, cleaned independently of the base sales, as a lazily evaluated DataFrame."""
    return build_clean_sales(
        Inbox(spark, folder).delivery(),
        Audit(DELIVERY_SOURCE),
        ROW_ORDER_COLUMNS,
        cluster_by,
    )


def materialize_facts(
    spark: SparkSession, folder: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the clean sales without descriptions and hash keys, which aggregations do not need."""
    return stored(load_clean_sales(spark, folder, cluster_by).select(*SALE_KEY_COLUMNS))


def materialize_base_and_delivery_facts(
    spark: SparkSession, folder: str, cluster_by: Sequence[str] = ()
) -> list[DataFrame]:
    """Materialize the facts for the base sales and the incremental delivery concurrently."""
    tasks = [
        lambda: materialize_facts(spark, folder, cluster_by),
        lambda: stored(
            load_clean_delivery(spark, folder, cluster_by).select(*SALE_KEY_COLUMNS)
        ),
    ]
    return run_concurrently(spark, tasks)


def build_top_supplier_panel(sales_df: DataFrame) -> DataFrame:
    """Build monthly series for the top suppliers, grouping the rest as OTHER."""
    return build_monthly_panel(
        sales_df, top_suppliers(sales_df, DEFAULTS.top_suppliers)
    )


def build_top_supplier_features(sales_df: DataFrame) -> DataFrame:
    """Build the feature table for the top suppliers, grouping the rest as OTHER."""
    return build_feature_table(build_top_supplier_panel(sales_df))


def build_all_supplier_features(sales_df: DataFrame) -> DataFrame:
    """Build the feature table with separate series for every supplier."""
    return build_feature_table(build_monthly_panel(sales_df, named=None))


def build_top_supplier_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Build the top-supplier dataset, with feature screening and a train/test split applied."""
    return Dataset.prepare(
        materialize(build_top_supplier_features(load_clean_sales(spark, folder)))
    )


def build_all_supplier_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Build the all-supplier dataset, with feature screening and a train/test split applied."""
    return Dataset.prepare(
        stored(build_all_supplier_features(load_clean_sales(spark, folder)))
    )
