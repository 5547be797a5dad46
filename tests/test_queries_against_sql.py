"""Check that every Spark query with a SQL equivalent matches its DuckDB reference result."""

import pytest

from cratewise.queries import (
    exploration,
    exploration_sql,
    forecasting,
    forecasting_sql,
    ingestion,
    ingestion_sql,
    ranking,
    ranking_sql,
    segments,
    segments_sql,
    series,
    series_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import answers, assert_same_table, run_sql

REFERENCE_SQL_BY_QUERY = {
    ingestion.extract_column_metadata: ingestion_sql.COLUMN_METADATA,
    ingestion.extract_sales: ingestion_sql.EXTRACTED_SALES,
    ingestion.reply_audit: ingestion_sql.REPLY_AUDIT,
    ingestion.replies_to_marts: ingestion_sql.MART_FROM_REPLIES,
    ingestion.period_coverage: ingestion_sql.PERIOD_COVERAGE,
    ingestion.period_sample: ingestion_sql.PERIOD_SAMPLE,
    warehouse.hub_period: warehouse_sql.HUB_PERIOD,
    warehouse.hub_supplier: warehouse_sql.HUB_SUPPLIER,
    warehouse.hub_product: warehouse_sql.HUB_PRODUCT,
    warehouse.link_sales: warehouse_sql.LINK_SALES,
    warehouse.sat_product: warehouse_sql.SAT_PRODUCT,
    warehouse.sat_sales_metrics: warehouse_sql.SAT_SALES_METRICS,
    warehouse.vault_key_conflicts: warehouse_sql.VAULT_KEY_CONFLICTS,
    warehouse.mart_from_vault: warehouse_sql.MART_FROM_VAULT,
    warehouse.load_warehouse: warehouse_sql.WAREHOUSE_ROW_COUNTS,
    warehouse.dm_monthly_sales: warehouse_sql.DM_MONTHLY_SALES,
    warehouse.dm_item_type_sales: warehouse_sql.DM_ITEM_TYPE_SALES,
    warehouse.dm_supplier_sales: warehouse_sql.DM_SUPPLIER_SALES,
    warehouse.dm_ml_sales: warehouse_sql.DM_ML_SALES,
    warehouse.build_marts: warehouse_sql.MART_ROW_COUNTS,
    warehouse.reconcile_marts: warehouse_sql.MART_RECONCILIATION,
    warehouse.publish_marts_to_database: warehouse_sql.PUBLISHED_MART_TOTALS,
    exploration.eda_summary: exploration_sql.EDA_SUMMARY,
    exploration.negative_rows: exploration_sql.NEGATIVE_ROWS,
    exploration.iqr_outliers: exploration_sql.IQR_OUTLIERS,
    exploration.capped_measures: exploration_sql.CAPPED_MEASURES,
    exploration.sales_histogram: exploration_sql.SALES_HISTOGRAM,
    exploration.measure_box_stats: exploration_sql.MEASURE_BOX_STATS,
    exploration.eda_sales_tables: exploration_sql.EDA_SALES_TABLES,
    exploration.top_suppliers: exploration_sql.TOP_SUPPLIERS,
    series.supplier_groups: series_sql.SUPPLIER_GROUPS,
    series.monthly_panel: series_sql.MONTHLY_PANEL,
    series.lag_features: series_sql.LAG_FEATURES,
    series.feature_table: series_sql.TOP_SUPPLIER_FEATURES,
    series.feature_rows_by_type: series_sql.FEATURE_ROWS_BY_TYPE,
    series.next_month_features: series_sql.NEXT_MONTH_FEATURES,
    series.feature_correlations: series_sql.FEATURE_CORRELATIONS,
    series.supplier_series_features: series_sql.SUPPLIER_SERIES_FEATURES,
    series.item_series_features: series_sql.ITEM_SERIES_FEATURES,
    forecasting.feature_screening: forecasting_sql.FEATURE_SCREENING,
    forecasting.temporal_split: forecasting_sql.TEMPORAL_SPLIT,
    forecasting.impute_missing: forecasting_sql.IMPUTED_LINES,
    forecasting.encoded_features: forecasting_sql.ENCODED_FEATURES,
    forecasting.baseline_metrics: forecasting_sql.BASELINE_METRICS,
    ranking.pearson_scores: ranking_sql.PEARSON_SCORES,
    ranking.spearman_scores: ranking_sql.SPEARMAN_SCORES,
    ranking.f_regression_scores: ranking_sql.F_REGRESSION_SCORES,
    ranking.binned_mutual_info_scores: ranking_sql.BINNED_MUTUAL_INFO_SCORES,
    ranking.supplier_series_ranking: ranking_sql.SUPPLIER_SERIES_RANKING,
    segments.supplier_base_features: segments_sql.SUPPLIER_BASE_FEATURES,
    segments.item_type_shares: segments_sql.ITEM_TYPE_SHARES,
    segments.supplier_feature_matrix: segments_sql.SUPPLIER_FEATURE_MATRIX,
    segments.sales_tier_profiles: segments_sql.SALES_TIER_PROFILES,
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def answer(spark, folder, request):
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    )
    with answers(
        spark, folder, [params["query"] for params in selected_params]
    ) as get_result:
        yield get_result


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_sql(answer, folder, query):
    expected = run_sql(folder, REFERENCE_SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_table(answer(query), expected)
