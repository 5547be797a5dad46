"""Queries for feature preparation, random forest training, forecasting and forecast evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise import tables
from cratewise.columns import (
    AMOUNT_COLUMNS,
    PERIOD_COLUMNS,
    SERIES_KEYS,
    SERIES_ROW_KEYS,
    TARGET_COLUMN,
)
from cratewise.learning import evaluation, forecast
from cratewise.learning.dataset import Dataset
from cratewise.learning.imputation import impute
from cratewise.learning.screening import screen_features
from cratewise.learning.splitting import with_split
from cratewise.operators.cleaning import parse_lines
from cratewise.operators.deliveries import overwrite_months
from cratewise.plans import forecasting
from cratewise.queries import inputs
from cratewise.runtime import materialize, union_all
from cratewise.settings import DEFAULTS
from cratewise.sources.inbox import ROW_ORDER_COLUMNS, Inbox
from cratewise.sources.lake import Lake


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the columns of both feature tables and the clean table for training, with a reason for each exclusion."""
    clean_df = inputs.load_clean_sales(spark, folder)
    candidates = {
        "feature_table": inputs.build_top_supplier_features(clean_df),
        "supplier_series_features": inputs.build_all_supplier_features(clean_df),
        "clean_sales": clean_df,
    }
    return union_all(
        screen_features(df).select(F.lit(name).alias("input_name"), "*")
        for name, df in candidates.items()
    )


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feature rows chronologically, holding out the last observed months for testing."""
    df = inputs.build_top_supplier_features(
        inputs.load_clean_sales(spark, folder)
    ).select(*SERIES_ROW_KEYS, TARGET_COLUMN)
    return with_split(materialize(df), DEFAULTS.test_months)


def impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return parsed rows with missing amounts and item types imputed from the training months, not from defaults."""
    columns = ("item_type", *AMOUNT_COLUMNS)
    parsed_df = inputs.stored(
        parse_lines(Inbox(spark, folder).sales()).select(
            "row_id", "period_date", *columns
        )
    )
    imputed_df = impute(
        with_split(parsed_df, DEFAULTS.test_months, ROW_ORDER_COLUMNS), columns
    )
    return imputed_df.select("row_id", "split", *columns, "missing_count")


def encoded_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded feature values in long format, each with its source column."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return dataset.encoding().sparse_rows(dataset.rows, [*SERIES_ROW_KEYS, "split"])


def baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the three-month rolling mean baseline on the top-supplier and all-supplier series."""
    clean_df = inputs.load_clean_sales(spark, folder)
    series_sets = {
        "top20": inputs.build_top_supplier_features(clean_df),
        "all": inputs.build_all_supplier_features(clean_df),
    }
    baseline_df = materialize(
        union_all(
            features_df.select(
                F.lit(name).alias("series_set"),
                *SERIES_ROW_KEYS,
                TARGET_COLUMN,
                evaluation.BASELINE,
            )
            for name, features_df in series_sets.items()
        )
    )

    def compute_metrics(name: str) -> DataFrame:
        split_df = with_split(
            baseline_df.filter(F.col("series_set") == name), DEFAULTS.test_months
        )
        return evaluation.metrics_by_split(split_df, evaluation.BASELINE).select(
            F.lit(name).alias("series_set"), "*"
        )

    return union_all(map(compute_metrics, series_sets))


def forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one random forest across all series and return train and test actuals, predictions and residuals."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return evaluation.predictions(dataset.fit(), dataset)


def generalization_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the random forest's train and test metrics, in the same format as the baseline's for comparison."""
    return evaluation.metrics_by_split(forest_predictions(spark, folder))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Return test set actuals, predictions and residuals, with the axis range for plotting."""
    return evaluation.actual_vs_predicted(
        materialize(forest_predictions(spark, folder))
    )


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the random forest's test residuals."""
    return evaluation.residual_histogram(materialize(forest_predictions(spark, folder)))


def forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next month's retail sales for every series with enough history."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    next_month_df = forecast.upcoming_rows(dataset.rows)
    return forecast.with_forecast(dataset.fit(), next_month_df).select(
        *forecast.FORECAST_COLUMNS
    )


def forecast_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate next month's forecast by item type."""
    return forecast.forecast_by_type(forecast_next_month(spark, folder))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the random forest's train and test error for increasing training set sizes."""
    return evaluation.learning_curve(inputs.build_top_supplier_dataset(spark, folder))


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest monthly retraining, comparing the errors in each held-out month against two baselines."""
    return evaluation.rolling_backtest(inputs.build_top_supplier_dataset(spark, folder))


def supplier_series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return test predictions and next month's forecast for every supplier and item type."""
    dataset = inputs.build_all_supplier_dataset(spark, folder)
    return forecast.held_out_and_upcoming(dataset.fit(), dataset)


def train_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and publish the forecast with its feature ranking and diagnostics, and return the metrics."""
    lake = Lake.scratch(spark)
    forecasting.write_features(lake, inputs.materialize_facts(spark, folder))
    return forecasting.train_and_publish(lake)


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model trained on the base sales, reload it, and forecast with the incremental delivery applied."""
    lake, (facts_df, delivery_df) = Lake.scratch(
        spark
    ), inputs.materialize_base_and_delivery_facts(spark, folder)
    dataset = Dataset.prepare(forecasting.write_features(lake, facts_df))
    model = dataset.fit()
    forecasting.save_model(
        lake, model, evaluation.model_metrics(evaluation.predictions(model, dataset))
    )
    scored_df = forecasting.forecast_with_saved_model(
        lake, overwrite_months(facts_df, delivery_df)
    )
    return scored_df.select(
        *PERIOD_COLUMNS, *SERIES_KEYS, "sales_lag_1", "forecast_retail_sales"
    )


def forecast_vs_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the forecast with the incremental delivery's actual sales for the same month."""
    lake, (facts_df, delivery_df) = Lake.scratch(
        spark
    ), inputs.materialize_base_and_delivery_facts(spark, folder)
    features_df = forecasting.write_features(lake, facts_df)
    next_month_df = forecast.upcoming_rows(features_df)
    forecast_df = forecast.with_forecast(
        Dataset.prepare(features_df).fit(), next_month_df
    )
    return forecast.compare_with_actuals(
        forecast_df, delivery_df, lake.read(tables.NAMED_SUPPLIERS)
    )
