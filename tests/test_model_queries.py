"""Test model-dependent queries on the sample inbox for holdout accuracy and consistency with each other."""

import numpy as np
import pandas as pd
import pytest

from cratewise.columns import SERIES_KEYS, SERIES_ROW_KEYS
from cratewise.operators.series import HISTORY_COLUMNS
from cratewise.queries import (
    forecasting,
    forecasting_sql,
    ranking,
    ranking_sql,
    series_sql,
)
from cratewise.queries.cleaning_sql import CLEAN_DELIVERY
from tests import sample_inbox
from tests.support import answers, month, run_sql

QUERIES = (
    forecasting.forest_predictions,
    forecasting.generalization_gap,
    forecasting.actual_vs_predicted,
    forecasting.residual_histogram,
    forecasting.forecast_next_month,
    forecasting.forecast_by_type,
    forecasting.forecast_vs_actuals,
    forecasting.score_saved_model,
    forecasting.supplier_series_forecast,
    forecasting.learning_curve,
    forecasting.rolling_backtest,
    forecasting.train_forecast_model,
    ranking.mutual_info_scores,
    ranking.forest_importance,
    ranking.permutation_importance,
    ranking.feature_ranking,
)


@pytest.fixture(scope="module")
def result(spark, inbox):
    with answers(spark, inbox.root, QUERIES) as get_result:
        yield lambda query: get_result(query).to_pandas()


@pytest.fixture(scope="module")
def stated(inbox):
    return lambda sql: run_sql(inbox.root, sql).to_pandas()


@pytest.fixture(scope="module")
def errors(result):
    """Compute regression metrics per split from the random forest's predictions."""

    def compute_metrics(split_df):
        mse = (split_df.residual**2).mean()
        r2 = 1 - mse / split_df.retail_sales.var(ddof=0)
        return {
            "row_count": len(split_df),
            "mae": split_df.residual.abs().mean(),
            "rmse": mse**0.5,
            "r2": r2,
        }

    return {
        split: compute_metrics(split_df)
        for split, split_df in result(forecasting.forest_predictions).groupby("split")
    }


def index_by(df, key_columns):
    return df.set_index(list(key_columns), verify_integrity=True).sort_index()


def test_forest_predicts_holdout_months(result, stated, errors):
    predictions_df = index_by(result(forecasting.forest_predictions), SERIES_ROW_KEYS)
    expected_df = index_by(stated(forecasting_sql.TEMPORAL_SPLIT), SERIES_ROW_KEYS)
    pd.testing.assert_frame_equal(predictions_df[expected_df.columns], expected_df)
    assert predictions_df.residual.equals(
        predictions_df.retail_sales - predictions_df.prediction
    )
    assert predictions_df.prediction.between(
        *predictions_df[predictions_df.split == "train"].retail_sales.agg(
            ["min", "max"]
        )
    ).all()
    assert errors["test"]["r2"] > 0.85


def test_reported_metrics_match_recomputed_metrics(result, errors):
    r2_gap = errors["train"]["r2"] - errors["test"]["r2"]
    long_metrics_df = result(forecasting.generalization_gap).set_index("split")
    training_summary = result(forecasting.train_forecast_model).squeeze()
    for split, expected in errors.items():
        assert long_metrics_df.loc[split].to_dict() == pytest.approx(
            expected | {"r2_gap": r2_gap, "overfit": False}
        )
        wide_metrics = [
            training_summary[f"{split}_{name}"]
            for name in ("rows", "mae", "rmse", "r2")
        ]
        assert wide_metrics == pytest.approx([*expected.values()])
    assert (training_summary.mae, training_summary.r2_gap) == pytest.approx(
        (errors["test"]["mae"], r2_gap)
    )
    assert training_summary.forecast_rows == len(
        result(forecasting.forecast_next_month)
    )


def test_residual_histogram_bins_test_residuals(result):
    test_df = result(forecasting.forest_predictions).query("split == 'test'")
    histogram_df = result(forecasting.residual_histogram).sort_values("bin")
    counts, edges = np.histogram(test_df.residual, 40)
    assert histogram_df.row_count.tolist() == counts.tolist()
    assert [*histogram_df.bin_low, histogram_df.bin_high.iloc[-1]] == pytest.approx(
        edges
    )
    axis_values = test_df[["retail_sales", "prediction"]].to_numpy()
    scatter_df = result(forecasting.actual_vs_predicted)
    for chart_df in (histogram_df, scatter_df):
        assert set(zip(chart_df.axis_min, chart_df.axis_max)) == {
            (axis_values.min(), axis_values.max())
        }
    assert index_by(scatter_df, SERIES_ROW_KEYS).residual.equals(
        index_by(test_df, SERIES_ROW_KEYS).residual
    )


def test_series_with_enough_history_are_forecast_and_aggregated_by_type(result, stated):
    forecast_df = result(forecasting.forecast_next_month)
    assert index_by(forecast_df, SERIES_ROW_KEYS).index.equals(
        index_by(stated(series_sql.NEXT_MONTH_FEATURES), SERIES_ROW_KEYS).index
    )
    expected_df = forecast_df.groupby("item_type").agg(
        series_count=("item_type", "size"),
        first_period=("period_date", "min"),
        last_period=("period_date", "max"),
        forecast_retail_sales=("forecast_retail_sales", "sum"),
    )
    pd.testing.assert_frame_equal(
        index_by(result(forecasting.forecast_by_type), ["item_type"]), expected_df
    )


def test_forecast_is_close_to_actuals_from_incremental_batch(result, stated):
    comparison_df = index_by(result(forecasting.forecast_vs_actuals), SERIES_KEYS)
    forecast_df = index_by(result(forecasting.forecast_next_month), SERIES_KEYS)
    assert comparison_df.forecast_retail_sales.equals(forecast_df.forecast_retail_sales)

    next_month_df = stated(CLEAN_DELIVERY).loc[
        lambda df: df.period_date == month(sample_inbox.NUM_MONTHS + 1)
    ]
    supplier_groups = next_month_df.supplier.where(
        next_month_df.supplier.isin(comparison_df.index.levels[1]), "OTHER"
    )
    actual_sales = (
        next_month_df.groupby(["item_type", supplier_groups])
        .rtl_sales.sum()
        .reindex(comparison_df.index, fill_value=0)
    )
    assert comparison_df.actual_retail_sales.tolist() == pytest.approx(
        actual_sales.tolist()
    )
    assert comparison_df.forecast_error.tolist() == pytest.approx(
        (actual_sales - comparison_df.forecast_retail_sales).tolist()
    )
    baseline = index_by(
        stated(series_sql.NEXT_MONTH_FEATURES), SERIES_KEYS
    ).sales_rolling_mean_3.clip(lower=0)
    assert comparison_df.baseline_retail_sales.tolist() == pytest.approx(
        baseline.tolist()
    )
    assert comparison_df.forecast_error.abs().sum() < 0.2 * actual_sales.sum()


def test_saved_model_forecasts_month_after_incremental_batch(result):
    forecast_df = index_by(result(forecasting.score_saved_model), SERIES_KEYS)
    assert set(forecast_df.period_date) == {month(sample_inbox.NUM_MONTHS + 2)}
    assert forecast_df.sales_lag_1.equals(
        index_by(
            result(forecasting.forecast_vs_actuals), SERIES_KEYS
        ).actual_retail_sales
    )
    assert forecast_df.forecast_retail_sales.corr(forecast_df.sales_lag_1) > 0.9


def test_every_supplier_series_is_evaluated_and_forecast(result):
    predictions_by_kind = dict(
        list(result(forecasting.supplier_series_forecast).groupby("kind"))
    )
    assert (
        predictions_by_kind["next"].supplier_group.nunique()
        == sample_inbox.NUM_SUPPLIERS
    )
    assert (
        predictions_by_kind["next"].retail_sales.isna().all()
        and (predictions_by_kind["next"].prediction >= 0).all()
    )
    test_df = predictions_by_kind["test"]
    assert len(test_df) == 4 * len(predictions_by_kind["next"])
    assert (
        test_df.retail_sales - test_df.prediction
    ).abs().sum() < 0.2 * test_df.retail_sales.sum()


def test_learning_curve_last_point_matches_full_model(result, errors):
    curve_df = result(forecasting.learning_curve).pivot(
        index="train_rows", columns="sample", values="mae"
    )
    assert curve_df.index.tolist() == [
        errors["train"]["row_count"] * percent // 100
        for percent in (35, 48, 61, 74, 87, 100)
    ]
    assert curve_df.iloc[-1].to_dict() == pytest.approx(
        {split: errors[split]["mae"] for split in errors}
    )
    assert curve_df.test.iloc[-1] < curve_df.test.iloc[0]


def test_backtest_fits_on_earlier_months_only(result, stated):
    features_df = stated(series_sql.TOP_SUPPLIER_FEATURES)
    backtest_df = result(forecasting.rolling_backtest).sort_values("period_date")
    assert backtest_df.period_date.tolist() == sorted(set(features_df.period_date))[-4:]
    for fold in backtest_df.itertuples():
        train_df = features_df[features_df.period_date < fold.period_date]
        test_df = features_df[features_df.period_date == fold.period_date]
        assert (fold.train_rows, fold.test_rows) == (len(train_df), len(test_df))
        assert fold.baseline_mae == pytest.approx(
            (test_df.retail_sales - test_df.sales_rolling_mean_3).abs().mean()
        )
        assert (
            fold.mae
            < fold.mean_mae
            == pytest.approx(
                (test_df.retail_sales - train_df.retail_sales.mean()).abs().mean()
            )
        )

    predictions_df = result(forecasting.forest_predictions)
    first_fold = backtest_df.iloc[0]
    assert first_fold.mae == pytest.approx(
        predictions_df[predictions_df.period_date == first_fold.period_date]
        .residual.abs()
        .mean()
    )


def test_history_features_dominate_feature_importance(result, errors):
    importance_df = result(ranking.forest_importance)
    assert importance_df.importance.sum() == pytest.approx(1)
    assert (
        importance_df[importance_df.feature.isin(HISTORY_COLUMNS)].importance.sum()
        > 0.9
    )
    permutation_df = result(ranking.permutation_importance).set_index("feature")
    assert permutation_df.importance.idxmax() in HISTORY_COLUMNS
    assert permutation_df.base_r2.unique() == pytest.approx([errors["test"]["r2"]])


def test_feature_ranking_combines_all_six_methods(result, stated):
    scores_by_method = {
        "f_regression": stated(ranking_sql.F_REGRESSION_SCORES),
        "mutual_info": result(ranking.mutual_info_scores),
        "pearson": stated(ranking_sql.PEARSON_SCORES),
        "permutation": result(ranking.permutation_importance),
        "random_forest": result(ranking.forest_importance),
        "spearman": stated(ranking_sql.SPEARMAN_SCORES),
    }
    abs_scores = {
        method: scores.set_index("feature").iloc[:, -1].abs()
        for method, scores in scores_by_method.items()
    }
    max_scores_df = pd.DataFrame(
        {
            method: slot_scores.groupby("feature").max()
            for method, slot_scores in abs_scores.items()
        }
    )
    expected_df = (
        (max_scores_df / max_scores_df.max())
        .fillna(0)
        .assign(total_score=lambda scores: scores.mean(axis=1))
    )
    ranking_df = index_by(result(ranking.feature_ranking), ["feature"])
    pd.testing.assert_frame_equal(ranking_df[expected_df.columns], expected_df)
    assert (
        ranking_df.place.tolist()
        == ranking_df.total_score.rank(method="first", ascending=False).tolist()
    )
    assert ranking_df.is_top.equals(ranking_df.place <= 15)
    assert ranking_df.place.idxmin().startswith("sales_")
