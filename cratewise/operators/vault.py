"""Data Vault hubs, link and satellites derived from clean sales.

Each table is deduplicated on all columns. Hash keys are case-insensitive while row values are not, and corrected
amounts share the original sale's key, so keys are not necessarily unique. ``find_key_conflicts`` lists duplicate
keys, and ``aggregate_monthly_supplier_sales`` shows how to aggregate without double counting.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.columns import AMOUNT_COLUMNS, AUDIT_COLUMNS, TOTAL_SOURCE_COLUMNS
from cratewise.functions.hashing import key_to_hex, pack_keys, unpack_keys
from cratewise.functions.numbers import total
from cratewise.operators.cleaning import BUSINESS_KEYS, with_business_keys
from cratewise.runtime import union_all

# Columns that identify a row in each table. The first column is the table's hash key.
VAULT_TABLE_COLUMNS = {
    "dv.hub_period": ("period_hk", "calendar_year", "cal_month_num", "period_date"),
    "dv.hub_supplier": ("supplier_hk", "supplier"),
    "dv.hub_product": ("product_hk", "item_code"),
    "dv.link_sales": ("sales_link_hk", "period_hk", "supplier_hk", "product_hk"),
    "dv.sat_product": ("product_hk", "item_description", "item_type"),
    "dv.sat_sales_metrics": ("sales_link_hk", *AMOUNT_COLUMNS, "metrics_hashdiff"),
}
# Tables at sale grain. Their hash key includes the month, so rows from different months are never duplicates.
SALE_GRAIN_TABLES = ("dv.link_sales", "dv.sat_sales_metrics")
SALES_PER_TASK = 500_000


def build_vault_rows(
    clean: DataFrame, table_name: str, *extra_cols: str, tasks: int | None = None
) -> DataFrame:
    """Build a vault table's rows from a batch of clean sales, with ``extra_cols`` that depend only on the hash key.

    Months, suppliers and products have far lower cardinality than sales, so their keys are hashed after
    deduplication instead of being hashed, or read and shuffled, once per sale.

    Sale-grain tables need one shuffle, with packed keys. It co-locates all versions of a sale, so grouping or joining
    on their key needs no further shuffle. If ``extra_cols`` are given, rows are range-partitioned by them and the key.
    ``tasks`` sets the number of shuffle partitions and defaults to the session setting.
    """
    hash_key, *attributes = VAULT_TABLE_COLUMNS[table_name]
    if table_name not in SALE_GRAIN_TABLES:
        _, business_key_cols = BUSINESS_KEYS[hash_key]
        distinct_df = clean.select(
            *sorted({*business_key_cols, *attributes}), *AUDIT_COLUMNS
        ).distinct()
        return (
            with_business_keys(distinct_df, [hash_key])
            .select(hash_key, *attributes, *AUDIT_COLUMNS, *extra_cols)
            .distinct()
        )
    packed_df = pack_keys(
        clean.select(hash_key, *attributes, *AUDIT_COLUMNS, *extra_cols)
    )
    partition_args = (tasks,) if tasks else ()
    if extra_cols:
        return unpack_keys(
            packed_df.repartitionByRange(
                *partition_args, *extra_cols, hash_key
            ).distinct()
        )
    return unpack_keys(
        packed_df.repartition(*partition_args, key_to_hex(hash_key))
    ).distinct()


def estimate_num_partitions(clean: DataFrame) -> int:
    """Estimate how many partitions the stored clean sales need for each task's keys to fit in memory."""
    return max(
        clean.sparkSession.sparkContext.defaultParallelism,
        math.ceil(clean.count() / SALES_PER_TASK),
    )


def filter_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows that are not already stored, ignoring audit columns.

    A semi join first reduces the existing rows to those in the incoming batch. If the batch is small enough to
    broadcast, the existing table is only scanned, whereas a direct anti join would always shuffle it.
    Keys are compared in packed form.
    """
    join_keys = [name for name in existing_df.columns if name not in AUDIT_COLUMNS]
    packed_df = pack_keys(incoming_df)
    matched_df = pack_keys(existing_df).join(packed_df, join_keys, "left_semi")
    return unpack_keys(packed_df.join(matched_df, join_keys, "left_anti"))


def find_key_conflicts(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Return the hash keys that occur more than once in their table and could cause join fan-out."""
    counts_df = union_all(
        df.groupBy(F.col(VAULT_TABLE_COLUMNS[name][0]).alias("hash_key"))
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in vault.items()
    )
    return counts_df.filter(F.col("row_count") > 1)


def aggregate_monthly_supplier_sales(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate vault sales by month and supplier key, merging case variants under the name that sorts first.

    Each table is reduced to one row per key before joining to avoid double counting and skew.
    Supplier names are joined last, once even a dominant supplier has only one row per month.
    """
    sum_exprs = [
        F.sum(amount).alias(name) for name, amount in TOTAL_SOURCE_COLUMNS.items()
    ]
    sales_df = (
        vault["dv.sat_sales_metrics"]
        .groupBy("sales_link_hk")
        .agg(*sum_exprs, F.count("*").alias("metric_rows"))
    )
    links_df = (
        vault["dv.link_sales"]
        .select("sales_link_hk", "period_hk", "supplier_hk")
        .distinct()
    )
    periods_df = F.broadcast(
        vault["dv.hub_period"].select("period_hk", "period_date")
    )  # Only one row per month
    suppliers_df = (
        vault["dv.hub_supplier"]
        .groupBy("supplier_hk")
        .agg(F.min("supplier").alias("supplier"))
    )
    return (
        sales_df.join(links_df, "sales_link_hk")
        .groupBy("period_hk", "supplier_hk")
        .agg(
            *(total(name).alias(name) for name in TOTAL_SOURCE_COLUMNS),
            F.sum("metric_rows").alias("metric_rows"),
        )
        .join(periods_df, "period_hk")
        .join(suppliers_df, "supplier_hk")
        .select(
            "period_date",
            "supplier_hk",
            "supplier",
            *TOTAL_SOURCE_COLUMNS,
            "metric_rows",
        )
    )
