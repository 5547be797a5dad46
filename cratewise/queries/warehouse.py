"""Queries for the Data Vault and the data marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cratewise import tables
from cratewise.columns import HASH_KEYS
from cratewise.operators import marts, vault
from cratewise.operators.cleaning import ITEM_KEYS, MONTH_ITEM_KEYS, with_business_keys
from cratewise.plans import extraction, warehouse
from cratewise.queries import inputs
from cratewise.sources.database import embedded_database
from cratewise.sources.inbox import Inbox
from cratewise.sources.lake import Lake


def hub_period(spark: SparkSession, folder: str) -> DataFrame:
    """Build the period hub, with one row per month."""
    return vault.build_vault_rows(
        inputs.load_clean_sales(spark, folder), tables.HUB_PERIOD.name
    )


def hub_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the supplier hub. Names that differ only in case share a hash key."""
    return vault.build_vault_rows(
        inputs.load_clean_sales(spark, folder), tables.HUB_SUPPLIER.name
    )


def hub_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product hub. An item code has one hash key per description."""
    return vault.build_vault_rows(
        inputs.load_clean_sales(spark, folder), tables.HUB_PRODUCT.name
    )


def link_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the link table that relates each sale to its period, supplier and product."""
    clean_df = with_business_keys(
        inputs.stored(
            inputs.load_clean_sales(spark, folder, ITEM_KEYS).drop(*HASH_KEYS)
        )
    )
    return vault.build_vault_rows(
        clean_df, tables.LINK_SALES.name, tasks=vault.estimate_num_partitions(clean_df)
    )


def sat_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the satellite of product descriptions and item types."""
    return vault.build_vault_rows(
        inputs.load_clean_sales(spark, folder), tables.SAT_PRODUCT.name
    )


def sat_sales_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales metrics satellite. Corrections and reversals are additional rows with the same link key."""
    return vault.build_vault_rows(
        inputs.load_clean_sales(spark, folder), tables.SAT_SALES_METRICS.name
    )


def _build_vault_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the vault tables as lazy DataFrames. Each computes its own hash keys to avoid materializing them."""
    clean_df = with_business_keys(
        inputs.stored(inputs.load_clean_sales(spark, folder).drop(*HASH_KEYS))
    )
    return {
        name: vault.build_vault_rows(clean_df, name)
        for name in vault.VAULT_TABLE_COLUMNS
    }


def vault_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate hash keys in each vault table, skipping the period hub, which cannot have any."""
    vault_tables = _build_vault_tables(spark, folder)
    del vault_tables[tables.HUB_PERIOD.name]
    return vault.find_key_conflicts(vault_tables)


def mart_from_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales per supplier key from the vault, without double counting from join fan-out."""
    return vault.aggregate_monthly_supplier_sales(_build_vault_tables(spark, folder))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw layer and the vault, and return the row count of each table."""
    lake = Lake.scratch(spark)
    extraction.land_column_metadata(lake, Inbox(spark, folder).metadata_replies())
    lake.write(tables.STAGE_SALES, inputs.load_clean_sales(spark, folder))
    return warehouse.load_warehouse(lake)


def dm_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, transfers, and active supplier and product counts by month."""
    return marts.monthly_sales(inputs.load_clean_sales(spark, folder))


def dm_item_type_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by month and item type."""
    return marts.item_type_sales(inputs.load_clean_sales(spark, folder))


def dm_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all-time sales and distinct product counts by supplier."""
    return marts.supplier_sales(inputs.load_clean_sales(spark, folder))


def dm_ml_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by month, supplier and item type."""
    return marts.supplier_type_sales(inputs.load_clean_sales(spark, folder))


def _create_lake_with_sales(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.write(
        tables.PREPARTITIONED_SALES,
        inputs.load_clean_sales(spark, folder, MONTH_ITEM_KEYS),
    )
    return lake


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and export the four marts, and return their row counts."""
    return warehouse.build_marts(_create_lake_with_sales(spark, folder))


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts and reconcile their totals against the stored sales."""
    lake = _create_lake_with_sales(spark, folder)
    warehouse.build_marts(lake, export=False)
    return warehouse.reconcile_marts(lake)


def publish_marts_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marts to an embedded SQL database, then read them back and return their totals."""
    lake = Lake.scratch(spark)
    facts_df = inputs.materialize_facts(spark, folder)
    lake.write_all(
        {
            table: partial(mart.build, facts_df)
            for table, mart in warehouse.MARTS.items()
        }
    )
    with embedded_database(spark) as database:
        return warehouse.publish_marts(lake, database)
