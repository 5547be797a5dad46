"""Supplier feature engineering and segment labelling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.numbers import channel_shares, log_volume, safe_ratio, total
from cratewise.functions.text import slugify
from cratewise.operators.marts import supplier_rank_order, summarize_sales
from cratewise.operators.ordering import with_position

# Features whose unweighted means are included in each segment profile.
PROFILE_MEAN_COLUMNS = (
    "products_count",
    "active_months",
    "warehouse_share",
    "transfer_share",
    "negative_sales_share",
    "avg_retail_sales_per_month",
)

# Maps each segment name to its business recommendation.
RECOMMENDATIONS = {
    "large_multi_category": "prioritise in stock planning",
    "warehouse_channel": "watch warehouse load",
    "niche": "review the range item by item",
    "stable_mid": "monitor as usual",
}
SEGMENT_COLUMNS = ("segment_name", "segment_label", "business_recommendation")


class TypeShareFeature(NamedTuple):
    """An item type and the name of the feature column that holds its share of a supplier's sales."""

    item_type: str
    feature: str


def get_top_item_types(clean: DataFrame, limit: int) -> list[TypeShareFeature]:
    """Return the top item types by absolute net retail sales, in descending order.

    If feature names collide, the first item type in code point order keeps the name and the rest get numeric suffixes.
    """
    totals_df = clean.groupBy("item_type").agg(F.abs(total("rtl_sales")).alias("size"))
    top_df = totals_df.orderBy(F.desc("size"), "item_type").limit(limit)
    feature_names = dict(
        top_df.select(
            "item_type", F.concat(F.lit("share_"), slugify(F.col("item_type")))
        ).collect()
    )

    seen_names: set[str] = set()
    for item_type, name in sorted(feature_names.items()):
        if name in seen_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            feature_names[item_type] = next(
                candidate
                for candidate in candidates
                if candidate not in feature_names.values()
            )
        seen_names.add(name)
    return [TypeShareFeature(*pair) for pair in feature_names.items()]


def build_supplier_features(
    clean: DataFrame, type_features: Sequence[TypeShareFeature] = ()
) -> DataFrame:
    """Build per-supplier features: volume, product range, activity, channel mix, returns and sales share by item type.

    Each share is a signed sum divided by the supplier's absolute net sales, so it can be negative or above 1.
    Shares use conditional sums within the same aggregation to avoid a pivot and a join.
    """
    retail = F.col("rtl_sales")
    totals_df = summarize_sales(
        clean,
        ("supplier",),
        F.count_if(retail < 0).alias("negative_rows"),
        *(
            total(F.when(F.col("item_type") == item_type, retail)).alias(feature)
            for item_type, feature in type_features
        ),
        counts=("products_count", "active_months"),
    )
    sales = F.col("retail_sales")
    warehouse = F.col("warehouse_sales")
    transfers = F.col("retail_transfers")
    warehouse_share, transfer_share = channel_shares(sales, warehouse, transfers)
    feature_exprs = {
        "warehouse_share": warehouse_share,
        "transfer_share": transfer_share,
        "negative_sales_share": F.col("negative_rows") / F.col("source_rows"),
        "avg_retail_sales_per_month": sales / F.col("active_months"),
        "product_variety": F.col("products_count") / F.col("source_rows"),
        **{
            feature: safe_ratio(F.col(feature), F.abs(sales))
            for _, feature in type_features
        },
        "log_retail_sales": log_volume(sales),
        "log_warehouse_sales": log_volume(warehouse),
        "log_retail_transfers": log_volume(transfers),
    }
    passthrough_cols = (name for name in totals_df.columns if name not in feature_exprs)
    return totals_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in feature_exprs.items())
    )


def unpivot_type_shares(
    features_df: DataFrame, type_features: Sequence[TypeShareFeature]
) -> DataFrame:
    """Unpivot the share columns from ``build_supplier_features`` to one row per supplier and item type."""
    share_schema = "struct<item_type:string,type_place:int,feature:string,share:double>"
    share_structs = (
        F.struct(F.lit(item_type), F.lit(rank), F.lit(feature), feature).cast(
            share_schema
        )
        for rank, (item_type, feature) in enumerate(type_features, start=1)
    )
    return features_df.select(
        "supplier", F.inline(F.array(*share_structs).cast(f"array<{share_schema}>"))
    )


def with_sales_tier(features_df: DataFrame, num_tiers: int) -> DataFrame:
    """Add ``cluster_id`` by bucketing suppliers into equal-sized retail sales tiers, with 0 for the top sellers."""
    ranked_df = with_position(features_df, supplier_rank_order())
    return ranked_df.select(
        *features_df.columns,
        F.expr(f"int({num_tiers:d} * position div group_rows)").alias("cluster_id"),
    )


def _is_at_least_median(name: str) -> Column:
    return F.col(name) >= F.percentile(name, 0.5).over(
        Window.partitionBy()
    )  # Only one row per cluster


def build_segment_profiles(clustered_df: DataFrame) -> DataFrame:
    """Profile each ``cluster_id`` and name it by comparison with the medians across clusters. Names can repeat."""
    profiles_df = clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("supplier_count"),
        *(
            total(name).alias(name)
            for name in ("retail_sales", "warehouse_sales", "retail_transfers")
        ),
        F.sum("source_rows").alias("source_rows"),
        *(F.avg(name).alias(f"{name}_mean") for name in PROFILE_MEAN_COLUMNS),
    )
    has_many_products = _is_at_least_median("products_count_mean")
    segment_name = (
        F.when(
            _is_at_least_median("retail_sales") & has_many_products,
            "large_multi_category",
        )
        .when(_is_at_least_median("warehouse_share_mean"), "warehouse_channel")
        .when(~has_many_products, "niche")
        .otherwise("stable_mid")
    )
    recommendation_map = F.map_from_arrays(
        F.lit(list(RECOMMENDATIONS)), F.lit(list(RECOMMENDATIONS.values()))
    )
    return profiles_df.withColumn("segment_name", segment_name).withColumns(
        {
            "segment_label": F.format_string(
                "Segment %d: %s", "cluster_id", "segment_name"
            ),
            "business_recommendation": recommendation_map[F.col("segment_name")],
        }
    )


def with_segments(clustered_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Join each supplier to its cluster's segment name, label and recommendation."""
    labels_df = F.broadcast(
        profiles_df.select("cluster_id", *SEGMENT_COLUMNS)
    )  # Only one row per cluster
    return clustered_df.join(labels_df, "cluster_id", "left").select(
        *clustered_df.columns, *SEGMENT_COLUMNS
    )
