"""Approximate aggregates from bounded-size sketches, for when exact results do not justify the shuffle cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.columns import AMOUNT_COLUMNS
from cratewise.functions.periods import month_label
from cratewise.operators.distributions import melt

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / 2,000.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 99)


def build_monthly_sketches(sales_df: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of suppliers and item codes. Duplicate rows do not affect them."""
    return sales_df.groupBy("period_date").agg(
        F.hll_sketch_agg("supplier", SKETCH_BITS).alias("suppliers"),
        F.hll_sketch_agg("item_code", SKETCH_BITS).alias("products"),
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct suppliers and products per month, per year and overall by merging monthly sketches."""
    grains = {
        "month": month_label("period_date"),
        "year": F.format_string("%04d", F.year("period_date")),
        "all": F.lit("all"),
    }
    sketch_cols = ["suppliers", "products"]
    long_df = sketches_df.withColumns(grains).unpivot(
        sketch_cols, list(grains), "grain", "label"
    )
    return long_df.groupBy("grain", "label").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
            for name in sketch_cols
        )
    )


def estimate_quantiles(
    clean: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each amount per item type and overall. Overall rows have an empty ``item_type``."""
    amounts_df = melt(clean, AMOUNT_COLUMNS, ["item_type"]).withColumn(
        "item_type", F.explode(F.array("item_type", F.lit("")))
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    estimates_df = amounts_df.groupBy("item_type", "metric").agg(
        F.count("*").alias("row_count"), estimates.alias("estimates")
    )
    explode_expr = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percent", "estimate")
    return estimates_df.select("*", explode_expr).select(
        "item_type", "metric", "percent", "row_count", "estimate"
    )
