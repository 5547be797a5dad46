"""Exact quantiles, histograms and box plots of numeric columns.

Spark's exact ``percentile`` gathers every distinct value in one task. Here each column is first aggregated to
value counts, which collapses frequent values such as zero sales before the shuffle. The counts stay
distributed; only the two values bounding each requested quantile are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.functions.numbers import ZERO_TOLERANCE, clip_upper
from cratewise.operators.ordering import with_running_weight
from cratewise.runtime import create_literal_df

QUARTILES = (0.25, 0.5, 0.75)

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Quantile:
    """A quantile linearly interpolated by ``fraction`` between two adjacent sorted values."""

    below: float
    above: float
    fraction: float

    @property
    def value(self) -> float:
        return self.below + (self.above - self.below) * self.fraction

    def capped(self, cap: float) -> Quantile:
        """Return the same quantile of the capped column. Capping preserves sort order."""
        return Quantile(min(self.below, cap), min(self.above, cap), self.fraction)


def compute_iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    """Return the lower and upper outlier thresholds using the IQR rule."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def melt(
    df: DataFrame, metrics: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, with the column name in ``metric`` and its value in ``value``."""
    numeric_df = df.select(*id_cols, *(F.col(name).cast("double") for name in metrics))
    return numeric_df.unpivot(list(id_cols), list(metrics), "metric", "value")


def value_counts(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``metric`` and distinct ``value``, excluding null and NaN."""
    values_df = melt(df, metrics).dropna(subset=["value"])
    return values_df.groupBy("metric", "value").agg(F.count("*").alias("row_count"))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``feature`` and distinct ``category``, including null."""
    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    categories_df = strings_df.unpivot([], list(columns), "feature", "category")
    return categories_df.groupBy("feature", "category").agg(
        F.count("*").alias("row_count")
    )


def compute_quantiles(
    counts_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[Quantile]]:
    """Compute exact quantiles per metric from ``value_counts`` output.

    The quantile for probability p is at position p * (n - 1) of the n sorted values. Empty metrics are omitted.
    """
    cumulative_df = with_running_weight(
        counts_df, ["value"], F.col("row_count"), ["metric"]
    )
    position = F.col("share") * (F.col("weight_total") - 1)
    start = F.col("weight_before")
    end_exclusive = F.col("weight_before") + F.col("row_count")
    bounds_df = (
        cumulative_df.select(
            "*", F.explode(F.lit([float(p) for p in probabilities])).alias("share")
        )
        .filter((F.ceil(position) >= start) & (F.floor(position) < end_exclusive))
        .groupBy("metric", "share")
        .agg(F.min("value"), F.max("value"), F.max(position % 1))
    )
    quantiles = {
        (metric, p): Quantile(*fields) for metric, p, *fields in bounds_df.collect()
    }
    return {
        metric: [quantiles[metric, p] for p in probabilities] for metric, _ in quantiles
    }


def lookup_by_metric(values_by_metric: Mapping[str, float]) -> Column:
    """Look up the value for each row's ``metric``, returning null if there is none."""
    lookup = F.map_from_arrays(
        F.lit(list(values_by_metric)), F.lit(list(values_by_metric.values()))
    )
    return F.try_element_at(lookup.cast("map<string,double>"), "metric")


def cap_values(long_df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Clip each ``value`` to its metric's cap."""
    return long_df.withColumn(
        "value", clip_upper(F.col("value"), lookup_by_metric(caps))
    )


def compute_histogram(counts_df: DataFrame, bins: int) -> DataFrame:
    """Compute an equal-width histogram over the range of one metric's ``value_counts``, including empty bins.

    A value on an inner edge goes in the upper bin, and the maximum goes in the last bin. If all values are equal,
    they go in the first bin. Empty input produces no bins.
    """
    spark = counts_df.sparkSession
    schema = "bin int, bin_low double, bin_high double, row_count bigint"
    low, high = counts_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_literal_df(spark, [], schema)

    edges = [low + (high - low) * i / bins for i in range(bins)] + [high]
    inner_edges = F.lit(edges[1:-1] if high > low else []).cast("array<double>")
    bin_index = F.size(
        F.filter(inner_edges, lambda edge: F.col("value") >= edge - ZERO_TOLERANCE)
    )
    empty_bins_df = create_literal_df(
        spark, [(i + 1, *edges[i : i + 2], 0) for i in range(bins)], schema
    )
    return (
        empty_bins_df.unionByName(
            counts_df.select((bin_index + 1).alias("bin"), "row_count"),
            allowMissingColumns=True,
        )
        .groupBy("bin")
        .agg(
            *(F.max(edge).alias(edge) for edge in ("bin_low", "bin_high")),
            F.sum("row_count").alias("row_count"),
        )
    )


def compute_box_plot_stats(
    counts_df: DataFrame, quartiles: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return the given quartiles, the whiskers and the low and high outlier counts per metric of ``value_counts``."""
    fences_df = create_literal_df(
        counts_df.sparkSession,
        [
            (metric, q1, median, q3, *compute_iqr_fences(q1, q3))
            for metric, (q1, median, q3) in quartiles.items()
        ],
        "metric string, q1 double, median double, q3 double, lower_fence double, upper_fence double",
    )
    value = F.col("value")
    row_count = F.col("row_count")
    is_below = value < F.col("lower_fence") - ZERO_TOLERANCE
    is_above = value > F.col("upper_fence") + ZERO_TOLERANCE
    inlier_value = F.when(~is_below & ~is_above, value)
    return (
        counts_df.join(F.broadcast(fences_df), "metric")
        .groupBy("metric")
        .agg(
            F.sum(row_count).alias("row_count"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(F.least(inlier_value, "q1")).alias("whisker_low"),
            F.max(F.greatest(inlier_value, "q3")).alias("whisker_high"),
            F.sum(F.when(is_below, row_count).otherwise(0)).alias("points_below"),
            F.sum(F.when(is_above, row_count).otherwise(0)).alias("points_above"),
        )
    )
