"""Supplier feature and segmentation queries.

Sales are materialized with each supplier's rows co-located. Otherwise, each task would hold and shuffle sums, items
and months for nearly every supplier, and map-side aggregation would become less effective as the supplier count grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.learning import segments
from cratewise.learning.segments import Segmentation, SupplierSpace
from cratewise.operators import suppliers
from cratewise.operators.cleaning import ITEM_KEYS
from cratewise.operators.deliveries import overwrite_months
from cratewise.plans import segmentation
from cratewise.queries import inputs
from cratewise.settings import DEFAULTS
from cratewise.sources.lake import Lake


def supplier_base_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each supplier's volume, product range, activity, channel mix and returns."""
    return suppliers.build_supplier_features(inputs.load_clean_sales(spark, folder))


def item_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each supplier's sales in each of the top item types."""
    facts_df = inputs.materialize_facts(spark, folder, ITEM_KEYS)
    top_item_types = suppliers.get_top_item_types(
        facts_df, DEFAULTS.cluster_top_item_types
    )
    return suppliers.unpivot_type_shares(
        suppliers.build_supplier_features(facts_df, top_item_types), top_item_types
    )


def supplier_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per supplier with its base features and a share column for each top item type."""
    facts_df = inputs.materialize_facts(spark, folder, ITEM_KEYS)
    return suppliers.build_supplier_features(
        facts_df,
        suppliers.get_top_item_types(facts_df, DEFAULTS.cluster_top_item_types),
    )


def supplier_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the supplier clustering features, both unscaled and standardized."""
    feature_space, vectors_df = SupplierSpace.learn(
        inputs.materialize_facts(spark, folder, ITEM_KEYS)
    )
    return feature_space.long_form(vectors_df)


def segment_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the suppliers, publish the segments, and return each supplier with its segment."""
    members_df = segmentation.segment_suppliers(
        Lake.scratch(spark), inputs.materialize_facts(spark, folder, ITEM_KEYS)
    )
    output_columns = (
        "supplier",
        "retail_sales",
        "log_retail_sales",
        "warehouse_share",
        "products_count",
        "cluster_id",
    )
    return members_df.select(*output_columns, *suppliers.SEGMENT_COLUMNS)


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each supplier cluster's profile, name and recommendation."""
    _, members_df = Segmentation.fit(inputs.materialize_facts(spark, folder, ITEM_KEYS))
    return suppliers.build_segment_profiles(members_df)


def _build_labelled_members(spark: SparkSession, folder: str) -> DataFrame:
    _, members_df = Segmentation.fit(inputs.materialize_facts(spark, folder, ITEM_KEYS))
    return suppliers.with_segments(
        members_df, suppliers.build_segment_profiles(members_df)
    )


def segment_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top suppliers overall with their segments."""
    return segments.segment_leaders(_build_labelled_members(spark, folder))


def segment_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for plotting segments by size and channel mix."""
    return segments.segment_map(_build_labelled_members(spark, folder))


def sales_tier_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile equal-sized sales tiers as a model-free alternative to clustering."""
    tiers_df = suppliers.with_sales_tier(
        supplier_base_features(spark, folder), DEFAULTS.cluster_count
    )
    return suppliers.build_segment_profiles(tiers_df)


def segments_from_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Build deterministic segments by initializing k-means from the sales tiers and running it to convergence."""
    return segments.segments_from_tiers(
        inputs.materialize_facts(spark, folder, ITEM_KEYS)
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Report which suppliers enter, leave or change segment after the incremental delivery, without refitting."""
    facts_df, delivery_df = inputs.materialize_base_and_delivery_facts(
        spark, folder, ITEM_KEYS
    )
    model, members_df = Segmentation.fit(facts_df)
    return segments.migration(
        members_df, model.place(overwrite_months(facts_df, delivery_df))
    )
