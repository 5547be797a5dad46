"""Global ranks and running totals, without sorting the table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.runtime import materialize


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, with their 1-based rank in a leading ``place`` column.

    Each task keeps only its local top rows, so the ranking window processes at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def with_running_weight(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``weight`` within each group.

    Adds ``weight_before`` (strictly preceding rows), ``weight_tied`` (the row and its ties) and ``weight_total``
    (the whole group). Rows are range-partitioned, and each partition's running sum is offset by the totals of the
    preceding partitions, so a group of any size is distributed across the cluster. Tied rows share a partition,
    so pre-aggregate frequent values into ``weight`` to avoid skew. Group columns must not be null.
    """
    # Range boundaries are sampled. Materialize so that both passes, and any retry, see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]

    range_weights_df = partitioned_df.groupBy(*range_keys).agg(
        F.sum(weight).alias("_weight")
    )
    group_window = Window.partitionBy(
        *group_cols
    )  # One row per range, so bounded by the number of partitions
    offsets_df = range_weights_df.select(
        *range_keys,
        (
            F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
        ).alias("_offset"),
        F.sum("_weight").over(group_window).alias("weight_total"),
    )

    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    weight_tied = F.sum(weight).over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    local_sums_df = partitioned_df.withColumns(
        {"_through": F.sum(weight).over(range_window), "weight_tied": weight_tied}
    )
    weight_before = (F.col("_offset") + F.col("_through") - F.col("weight_tied")).alias(
        "weight_before"
    )
    return local_sums_df.join(offsets_df, range_keys).select(
        *df.columns, weight_before, "weight_tied", "weight_total"
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the group size, ``group_rows``. Ties are not supported."""
    cumulative_df = with_running_weight(df, order_by, F.lit(1), group_cols).drop(
        "weight_tied"
    )
    return cumulative_df.withColumnsRenamed(
        {"weight_before": "position", "weight_total": "group_rows"}
    )
