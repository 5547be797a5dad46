"""Definitions of all tables and other outputs in the lake, by layer.

``landing`` holds unmodified source files and ``stage`` holds the cleaned rows of the current load. ``raw``, ``dv``,
``mart`` and ``ml`` make up the warehouse. ``report`` holds chart data, ``export`` holds user-facing files and
``model`` holds fitted models.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from cratewise.columns import (
    AMOUNT_COLUMNS,
    AUDIT_COLUMNS,
    CLEAN_COLUMNS,
    HASH_KEYS,
    LABEL_COLUMNS,
    PERIOD_COLUMNS,
    PERIOD_FIELDS,
    SALE_KEY_COLUMNS,
    SERIES_KEYS,
    SOURCE_FIELDS,
    SUBTOTAL_COLUMNS,
    TOTAL_SOURCE_COLUMNS,
)
from cratewise.functions.numbers import SUBTOTAL_PARTS
from cratewise.operators.cleaning import gathered_by_month
from cratewise.operators.series import (
    FEATURE_TABLE_COLUMNS,
    HISTORY_COLUMNS,
    SALES_LAG_COLUMNS,
)
from cratewise.operators.vault import VAULT_TABLE_COLUMNS, SALE_GRAIN_TABLES
from cratewise.sources.lake import Table, as_they_come

_COLUMNS_BY_TYPE = {
    "string": (*LABEL_COLUMNS, *HASH_KEYS, "record_source", "supplier_group"),
    "int": (*PERIOD_FIELDS, "quarter", "place"),
    "bigint": (
        *(
            "row_id",
            "batch_id",
            "source_rows",
            "suppliers_count",
            "products_count",
            "months_seen",
        ),
        *("raw_rows", "invalid_period_rows", "late_rows", "bucket"),
    ),
    "double": (
        *AMOUNT_COLUMNS,
        *TOTAL_SOURCE_COLUMNS,
        *HISTORY_COLUMNS,
        "month_sin",
        "month_cos",
        "forecast_retail_sales",
    ),
    "boolean": ("is_outlier", "is_negative"),
    "date": ("period_date", "next_period", "oldest_period", "received_day"),
    "timestamp_ntz": ("load_dttm",),
    "array<date>": ("months",),
    f"struct<{', '.join(f'{part} double' for part in SUBTOTAL_PARTS)}>": tuple(
        SUBTOTAL_COLUMNS.values()
    ),
}
_COLUMN_TYPES = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE.items() for name in names
}


def build_schema(*columns: str) -> str:
    """Build a DDL schema string for the given columns. A column has the same type in every table."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)


SOURCE_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in SOURCE_FIELDS)

LANDED_METADATA = "landing.source_columns"
LANDED_SALES = "landing.sales"
LANDED_SALES_SCHEMA = f"request_id bigint, record_no int, {SOURCE_FIELDS_SCHEMA}"
_REQUEST_SCHEMA = "request_id bigint, request_year int, request_month int, expected_records bigint, url string"
_RESPONSE_SCHEMA = (
    "request_id bigint, fetched_at timestamp_ntz, http_status int, body_text string, "
    "outcome string, record_count int, served boolean, run_no int"
)
FETCH_REQUESTS = Table("landing.requests", _REQUEST_SCHEMA, release="fetch")
FETCH_RESPONSES = Table(
    "landing.answers",
    _RESPONSE_SCHEMA,
    ("run_no",),
    release="fetch",
    layout=as_they_come,
)
UNFULFILLED_REQUESTS = Table("report.unserved_requests")
EXTRACT_ROWS_BY_MONTH = Table("report.extract_rows_by_month")
REJECTED_FILES = Table("report.refused_files")

STAGE_SALES = Table("stage.sales_clean", build_schema(*CLEAN_COLUMNS))
STAGE_DELIVERY = Table("stage.delivery_clean", build_schema(*CLEAN_COLUMNS))
CLEANING_SUMMARY = Table("report.cleaning_summary")
MEASURE_BOX_STATS = Table("report.measure_box_stats")

# Large tables are partitioned by month, so that an incremental load rewrites only the affected months.
_MONTH_PARTITION_COLUMNS = ("period_date",)

WAREHOUSE_LAYERS = ("raw", "dv", "mart", "ml")
SALES = Table(
    "raw.sales_raw",
    build_schema(*CLEAN_COLUMNS),
    _MONTH_PARTITION_COLUMNS,
    layout=gathered_by_month,
)
# The same table, for writing rows that the cleaning step has already partitioned by month.
PREPARTITIONED_SALES = replace(SALES, layout=as_they_come)
SOURCE_COLUMNS = Table(
    "raw.source_columns",
    "name string, field_name string, data_type string, description string, position int",
)


def _sort_for_compression(rows: DataFrame) -> DataFrame:
    """Sort vault rows within partitions to improve compression. They were shuffled upstream, so skip repartitioning."""
    sort_columns = (
        name for name in ("supplier_hk", "metrics_hashdiff") if name in rows.columns
    )
    return rows.sortWithinPartitions(*_MONTH_PARTITION_COLUMNS, *sort_columns)


_HIDDEN_MONTH_PARTITIONING = {
    "partition_by": _MONTH_PARTITION_COLUMNS,
    "hidden": build_schema(*_MONTH_PARTITION_COLUMNS),
    "layout": _sort_for_compression,
}
VAULT_TABLES = tuple(
    Table(
        name,
        build_schema(*columns, *AUDIT_COLUMNS),
        **(_HIDDEN_MONTH_PARTITIONING if name in SALE_GRAIN_TABLES else {}),
    )
    for name, columns in VAULT_TABLE_COLUMNS.items()
)
HUB_PERIOD, HUB_SUPPLIER, HUB_PRODUCT, LINK_SALES, SAT_PRODUCT, SAT_SALES_METRICS = (
    VAULT_TABLES
)

_SUM_COLUMNS = (*TOTAL_SOURCE_COLUMNS, "source_rows")
_MONTHLY_COUNT_COLUMNS = ("source_rows", "suppliers_count", "products_count")
_mart_table = partial(Table, release="marts")
MONTHLY_MART = _mart_table(
    "mart.dm_monthly_sales",
    build_schema(*PERIOD_COLUMNS, *TOTAL_SOURCE_COLUMNS, *_MONTHLY_COUNT_COLUMNS),
)
ITEM_TYPE_MART = _mart_table(
    "mart.dm_item_type_sales", build_schema(*PERIOD_COLUMNS, "item_type", *_SUM_COLUMNS)
)
SUPPLIER_MART = _mart_table(
    "mart.dm_supplier_sales", build_schema("supplier", *_SUM_COLUMNS, "products_count")
)
SUPPLIER_TYPE_MART = _mart_table(
    "mart.dm_ml_sales",
    build_schema(*PERIOD_COLUMNS, "supplier", "item_type", *_SUM_COLUMNS),
    _MONTH_PARTITION_COLUMNS,
)
MARTS = (MONTHLY_MART, ITEM_TYPE_MART, SUPPLIER_MART, SUPPLIER_TYPE_MART)
# Staging tables needed to update the supplier mart incrementally.
SUPPLIER_STAGE_TABLES = (
    _mart_table(
        "stage.supplier_months",
        build_schema(
            "supplier", "period_date", *SUBTOTAL_COLUMNS.values(), "source_rows"
        ),
        _MONTH_PARTITION_COLUMNS,
    ),
    _mart_table(
        "stage.supplier_items", build_schema("supplier", "item_code", "months")
    ),
)
MONTHLY_SKETCHES = Table(
    "mart.monthly_sketches", "period_date date, suppliers binary, products binary"
)

EDA_SUMMARY = Table("report.eda_summary")
NULL_COUNTS = Table("report.null_counts")
SALES_HISTOGRAM = Table("report.sales_histogram")
SALES_TABLES = Table("report.sales_tables")
TOP_SUPPLIERS = Table("report.top_suppliers")

NAMED_SUPPLIERS = Table(
    "stage.named_suppliers", build_schema("place", "supplier", "retail_sales")
)
FEATURES = Table("stage.features", build_schema(*FEATURE_TABLE_COLUMNS))
FEATURE_ROWS_BY_TYPE = Table("report.feature_rows_by_type")
FEATURE_CORRELATIONS = Table("report.feature_correlations")

FORECAST_MODEL = "model.sales_forecast"
MODEL_METRICS = Table("ml.model_metrics")
FORECAST = Table(
    "ml.sales_forecast",
    build_schema(*PERIOD_COLUMNS, *SERIES_KEYS, "forecast_retail_sales"),
)
REMOVED_FEATURES = Table("report.removed_features")
TEST_RESIDUALS = Table("report.test_residuals")
RESIDUAL_HISTOGRAM = Table("report.residual_histogram")
LEARNING_CURVE = Table("report.learning_curve")
FORECAST_BY_TYPE = Table("report.forecast_by_type")
METRICS_EXPORT = "export.model_metrics"
RANKING_EXPORT = "export.feature_ranking"
FORECAST_EXPORT = "export.forecast_next_month"

SEGMENT_MODEL = "model.supplier_segments"
SEGMENT_MEMBERS = Table("ml.supplier_cluster_members")
SEGMENT_PROFILES = Table("ml.supplier_cluster_profiles")
SEGMENT_LEADERS = Table("report.segment_leaders")
SEGMENT_MAP = Table("report.segment_map")
SEGMENT_SUMMARY = Table("report.segment_summary")

# Append-only streaming sinks have one partition per micro-batch, so that replaying a batch is idempotent.
_BATCH_PARTITION_COLUMNS = ("batch_id",)
STREAMED_SALES = Table(
    "stage.sales_stream",
    build_schema(*CLEAN_COLUMNS, "batch_id"),
    _BATCH_PARTITION_COLUMNS,
    layout=as_they_come,
)
STAGE_VAULT_BATCH = Table("stage.vault_batch", build_schema(*CLEAN_COLUMNS))
MONTH_SUMS = _mart_table(
    "stage.month_sums",
    build_schema("period_date", *SUBTOTAL_COLUMNS.values(), *_MONTHLY_COUNT_COLUMNS),
)
_bucketed_table = partial(Table, partition_by=("bucket",), release="series_lags")
SERIES_SUMS = _bucketed_table(
    "stage.series_sums",
    build_schema(
        "item_type",
        "supplier",
        "period_date",
        "retail_sales_subtotal",
        "months_seen",
        "bucket",
    ),
)
SERIES_LAGS = _bucketed_table(
    "mart.series_lags",
    build_schema(
        "item_type",
        "supplier",
        "months_seen",
        "next_period",
        *SALES_LAG_COLUMNS,
        "sales_rolling_mean_3",
    ),
    hidden=build_schema("bucket"),
)
INTAKE = Table(
    "report.intake",
    build_schema(
        "received_day", "raw_rows", "invalid_period_rows", "late_rows", "oldest_period"
    ),
)
ALERTS = Table(
    "report.alerts",
    build_schema("row_id", *SALE_KEY_COLUMNS, "is_outlier", "is_negative", "batch_id"),
    _BATCH_PARTITION_COLUMNS,
)
ALERT_THRESHOLD = "model.alert_fence"

ML_TABLES = (MODEL_METRICS, FORECAST, SEGMENT_MEMBERS, SEGMENT_PROFILES)
WAREHOUSE_TABLES = (SALES, SOURCE_COLUMNS, *VAULT_TABLES, *MARTS, *ML_TABLES)


def get_export_name(table: Table) -> str:
    """Return the name of a table's CSV export."""
    return f"export.{table.name.partition('.')[2]}"
