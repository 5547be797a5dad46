"""Merge and change detection for incremental deliveries, which overwrite entire months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.functions.numbers import total
from cratewise.functions.periods import date_literal


def collect_months(clean_df: DataFrame) -> list[date]:
    """Collect the distinct months to the driver. The result is small, with one entry per calendar month."""
    return [month for (month,) in clean_df.select("period_date").distinct().collect()]


def in_months(months: Sequence[date]) -> Column:
    """Return a predicate matching the given months. Uses literals to enable partition pruning."""
    return F.col("period_date").isin(list(map(date_literal, months)))


def in_delivered_months(delivery_df: DataFrame) -> Column:
    """Return a predicate matching the months present in the cleaned delivery."""
    return in_months(collect_months(delivery_df))


def overwrite_months(existing_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Replace existing rows in the delivered months with the delivery, leaving other months unchanged."""
    return existing_df.filter(~in_delivered_months(delivery_df)).unionByName(
        delivery_df
    )


def detect_metric_changes(existing_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return the sales in the delivered months that are ``new``, ``removed`` or ``changed``, based on their hashdiffs.

    Both sides are unioned and aggregated, which compares the sets of hashes without collecting them or joining.
    """
    version_columns = ("sales_link_hk", "period_date", "metrics_hashdiff", "rtl_sales")
    old_df = existing_df.filter(in_delivered_months(delivery_df)).select(
        *version_columns, F.lit(False).alias("delivered")
    )
    new_df = delivery_df.select(*version_columns, F.lit(True).alias("delivered"))
    versions_df = (
        old_df.union(new_df)
        .groupBy(*version_columns)
        .agg(
            F.bool_or(~F.col("delivered")).alias("in_old"),
            F.bool_or("delivered").alias("in_new"),
        )
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_kind = (
        F.when(~F.bool_or(in_old), "new")
        .when(~F.bool_or(in_new), "removed")
        .when(F.bool_or(in_old != in_new), "changed")
    )
    sales_df = versions_df.groupBy("sales_link_hk", "period_date").agg(
        change_kind.alias("change_kind"),
        total(F.when(in_old, F.col("rtl_sales"))).alias("old_rtl_sales"),
        total(F.when(in_new, F.col("rtl_sales"))).alias("new_rtl_sales"),
    )
    return sales_df.filter(F.col("change_kind").isNotNull())
