"""Write the feature table, train the model, publish the forecast, and run inference with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise import tables
from cratewise.columns import PERIOD_COLUMNS, SERIES_KEYS
from cratewise.learning import evaluation
from cratewise.learning.correlation import correlation_matrix
from cratewise.learning.dataset import Dataset
from cratewise.learning.forecast import (
    FORECAST_COLUMNS,
    Forecaster,
    forecast_by_type,
    upcoming_rows,
    with_forecast,
)
from cratewise.learning.forest import ForestModel
from cratewise.learning.ranking import feature_ranking
from cratewise.learning.screening import screen_features
from cratewise.operators.marts import top_suppliers
from cratewise.operators.series import (
    build_feature_table,
    build_monthly_panel,
    build_next_month_features,
    count_rows_by_item_type,
)
from cratewise.runtime import run_concurrently, materialize
from cratewise.settings import DEFAULTS, Settings
from cratewise.sources.lake import Lake

FEATURE_OUTPUTS = (
    tables.NAMED_SUPPLIERS,
    tables.FEATURES,
    tables.FEATURE_ROWS_BY_TYPE,
    tables.FEATURE_CORRELATIONS,
)
TRAINING_OUTPUTS = (
    tables.FORECAST_MODEL,
    tables.MODEL_METRICS,
    tables.FORECAST,
    tables.METRICS_EXPORT,
    tables.RANKING_EXPORT,
    tables.FORECAST_EXPORT,
    tables.FORECAST_BY_TYPE,
    tables.REMOVED_FEATURES,
    tables.TEST_RESIDUALS,
    tables.RESIDUAL_HISTOGRAM,
    tables.LEARNING_CURVE,
)


def write_features(
    lake: Lake, clean: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the feature table and the list of top suppliers that have their own series."""
    top_suppliers_df = lake.store(
        tables.NAMED_SUPPLIERS, top_suppliers(clean, settings.top_suppliers)
    )
    return lake.store(
        tables.FEATURES,
        build_feature_table(build_monthly_panel(clean, top_suppliers_df)),
    )


def build_features(
    lake: Lake, clean: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the feature table and its row count and correlation reports."""
    features_df = write_features(lake, clean, settings)
    lake.write_all(
        {
            tables.FEATURE_ROWS_BY_TYPE: lambda: count_rows_by_item_type(features_df),
            tables.FEATURE_CORRELATIONS: lambda: correlation_matrix(features_df),
        }
    )
    return features_df


def save_model(lake: Lake, model: ForestModel, metrics_df: DataFrame) -> None:
    """Save a model fitted on the stored feature table, with that table's supplier list and the model's metrics row."""
    suppliers = [
        row.supplier for row in sorted(lake.read(tables.NAMED_SUPPLIERS).collect())
    ]
    Forecaster(model, suppliers, metrics_df.first().asDict()).save(
        lake, tables.FORECAST_MODEL
    )


def train_and_publish(lake: Lake, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a forest model on the stored features' training months and publish it with its forecast and diagnostics.

    Returns the metrics row. The model is not refitted on the test months, so the metrics describe the same
    model that produced the forecast.
    """
    features_df = lake.read(tables.FEATURES)
    next_month_df = upcoming_rows(features_df)
    dataset = Dataset.prepare(features_df, settings)
    model = dataset.fit()
    predictions_df = materialize(evaluation.predictions(model, dataset))

    def publish_model() -> None:
        metrics_df = lake.store(
            tables.MODEL_METRICS, evaluation.model_metrics(predictions_df)
        )
        lake.export_json(tables.METRICS_EXPORT, metrics_df)
        save_model(lake, model, metrics_df)

    def publish_forecast() -> None:
        forecast_df = lake.store(
            tables.FORECAST,
            with_forecast(model, next_month_df).select(*FORECAST_COLUMNS),
        )
        lake.export(tables.FORECAST_EXPORT, forecast_df.orderBy(*SERIES_KEYS))
        lake.write(tables.FORECAST_BY_TYPE, forecast_by_type(forecast_df))

    def publish_ranking() -> None:
        lake.export(
            tables.RANKING_EXPORT, feature_ranking(model, dataset).orderBy("place")
        )

    def publish_diagnostics() -> None:
        lake.write_all(
            {
                tables.REMOVED_FEATURES: lambda: screen_features(features_df, settings)
                .filter(~F.col("kept"))
                .drop("kept"),
                tables.TEST_RESIDUALS: lambda: evaluation.actual_vs_predicted(
                    predictions_df
                ),
                tables.RESIDUAL_HISTOGRAM: lambda: evaluation.residual_histogram(
                    predictions_df
                ),
                tables.LEARNING_CURVE: lambda: evaluation.learning_curve(
                    dataset, model
                ),
            }
        )

    run_concurrently(
        lake.spark,
        [publish_model, publish_forecast, publish_ranking, publish_diagnostics],
    )
    metrics_df = lake.read(tables.MODEL_METRICS)
    forecast_rows = F.lit(next_month_df.count()).cast("long").alias("forecast_rows")
    return metrics_df.select(
        *metrics_df.drop("model_type").columns, forecast_rows, "model_type"
    )


def read_published_forecast(lake: Lake) -> DataFrame:
    """Read the stored forecast, joined with each series' latest sales and three-month rolling mean."""
    history_cols = ("sales_lag_1", "sales_rolling_mean_3")
    next_month_df = build_next_month_features(lake.read(tables.FEATURES)).select(
        *SERIES_KEYS, *history_cols
    )
    forecast_df = lake.read(tables.FORECAST).join(next_month_df, list(SERIES_KEYS))
    return forecast_df.select(
        *PERIOD_COLUMNS, *SERIES_KEYS, *history_cols, "forecast_retail_sales"
    )


def forecast_with_saved_model(lake: Lake, clean: DataFrame) -> DataFrame:
    """Build next month's feature rows from the clean sales and score them with the saved model."""
    return Forecaster.load(lake, tables.FORECAST_MODEL).forecast(clean)
