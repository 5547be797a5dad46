"""Dashboard marts and supplier rankings over the clean sales table.

Every aggregation uses map-side partial aggregates, and Spark first partitions an exact distinct count by the
counted value, so a skewed month or supplier is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.columns import PERIOD_COLUMNS, TOTAL_SOURCE_COLUMNS
from cratewise.functions.numbers import total
from cratewise.functions.periods import year_month_columns
from cratewise.operators.ordering import get_top_n
from cratewise.runtime import union_all

# A mart's total may differ from the clean table's by the absolute tolerance plus the relative tolerance * |total|.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-9

# Maps each exact distinct count to its source column.
DISTINCT_COUNTS = {
    "suppliers_count": "supplier",
    "products_count": "item_code",
    "active_months": "period_date",
}


def summarize_sales(
    clean: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    counts: Sequence[str] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the three amounts, ``source_rows``, the requested distinct ``counts`` and ``extra_aggs`` by key.

    Each distinct count runs as a separate aggregation; otherwise Spark would buffer and shuffle a full set of sums
    per distinct value. Pass ``counted`` to compute the counts from a smaller table with the same keys and values.
    """
    sum_exprs = (
        total(amount).alias(name) for name, amount in TOTAL_SOURCE_COLUMNS.items()
    )
    totals_df = clean.groupBy(*keys).agg(
        *sum_exprs, F.count("*").alias("source_rows"), *extra_aggs
    )
    if not counts:
        return totals_df
    grouped = (clean if counted is None else counted).groupBy(*keys)
    combined_df = union_all(
        [
            totals_df,
            *(
                grouped.agg(F.count_distinct(DISTINCT_COUNTS[name]).alias(name))
                for name in counts
            ),
        ]
    )
    metric_cols = dict.fromkeys(
        [*TOTAL_SOURCE_COLUMNS, "source_rows", *counts, *totals_df.columns[len(keys) :]]
    )
    return combined_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def summarize_by_month(
    clean: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate sales by month and key. Year and month number are added afterwards to avoid shuffling them."""
    totals_df = summarize_sales(
        clean, ("period_date", *keys), *extra_aggs, counts=counts
    )
    return totals_df.withColumns(year_month_columns()).select(
        *PERIOD_COLUMNS, *totals_df.columns[1:]
    )


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Aggregate sales and distinct supplier and product counts by month."""
    return summarize_by_month(clean, (), counts=("suppliers_count", "products_count"))


def item_type_sales(clean: DataFrame) -> DataFrame:
    """Aggregate sales by month and item type."""
    return summarize_by_month(clean, ("item_type",))


def supplier_sales(clean: DataFrame, items_df: DataFrame | None = None) -> DataFrame:
    """Aggregate all-time sales and distinct products by supplier, counting products from ``items_df`` if given."""
    return summarize_sales(
        clean, ("supplier",), counts=("products_count",), counted=items_df
    )


def supplier_type_sales(clean: DataFrame) -> DataFrame:
    """Aggregate sales by month, supplier and item type."""
    return summarize_by_month(clean, ("supplier", "item_type"))


def supplier_rank_order() -> list[Column]:
    """Return the sort order for ranking suppliers: retail sales descending, with ties broken by name."""
    return [F.desc("retail_sales"), F.asc("supplier")]


def retail_by_supplier(clean: DataFrame) -> DataFrame:
    """Sum all-time net retail sales by supplier."""
    return clean.groupBy("supplier").agg(total("rtl_sales").alias("retail_sales"))


def top_suppliers(clean: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` suppliers by all-time net retail sales, with their rank in ``place``."""
    return get_top_n(retail_by_supplier(clean), supplier_rank_order(), n)


def grand_totals(table_name: str, mart_df: DataFrame) -> DataFrame:
    """Return one row with a mart's ``row_count``, total amounts and total ``source_rows``; zeros if it is empty."""
    return mart_df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum("source_rows"), F.lit(0)).alias("source_rows"),
        *(
            F.coalesce(total(name), F.lit(0.0)).alias(name)
            for name in TOTAL_SOURCE_COLUMNS
        ),
    )


def reconcile(
    clean_name: str, clean: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return grand totals for the clean table and each mart, flagged ``balanced`` if they match the clean table."""
    baseline_df = clean.select(
        F.lit(1).alias("source_rows"),
        *(F.col(amount).alias(name) for name, amount in TOTAL_SOURCE_COLUMNS.items()),
    )
    totals_df = union_all(
        grand_totals(*table) for table in {clean_name: baseline_df, **marts}.items()
    ).drop("row_count")

    def get_expected_total(name: str) -> Column:
        return F.max(F.when(F.col("table_name") == clean_name, F.col(name))).over(
            Window.partitionBy()
        )

    is_balanced = F.col("source_rows") == get_expected_total("source_rows")
    for name in TOTAL_SOURCE_COLUMNS:
        tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(
            get_expected_total(name)
        )
        is_balanced &= F.abs(F.col(name) - get_expected_total(name)) <= tolerance
    return totals_df.withColumn("balanced", is_balanced)
