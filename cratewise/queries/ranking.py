"""Feature importance queries for the forecast: six scoring methods and their combined ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.learning import correlation, mutual_information, permutation, ranking
from cratewise.queries import inputs
from cratewise.settings import DEFAULTS


def pearson_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric feature's Pearson correlation with sales on the training set."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return correlation.pearson_scores(dataset.train, dataset.inputs)


def spearman_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric feature's Spearman rank correlation with sales on the training set."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return correlation.spearman_scores(dataset.train, dataset.inputs, dataset.gapped)


def f_regression_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature slot's F-statistic in a univariate regression with sales as the target."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return correlation.f_regression_scores(dataset.train, dataset.encoding())


def mutual_info_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature slot's mutual information with sales."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return mutual_information.mutual_info_scores(
        dataset.train, dataset.encoding(), DEFAULTS.random_state
    )


def binned_mutual_info_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature slot's mutual information with sales by quantile binning, which scales to all suppliers."""
    dataset = inputs.build_all_supplier_dataset(spark, folder)
    return mutual_information.binned_mutual_info_scores(
        dataset.train, dataset.encoding()
    )


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the random forest's impurity-based importance for each feature slot."""
    return inputs.build_top_supplier_dataset(spark, folder).fit().importances(spark)


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drop in the random forest's test score when each feature is permuted."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return permutation.permutation_importance(dataset.fit(), dataset.test)


def feature_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their mean score across all six methods."""
    dataset = inputs.build_top_supplier_dataset(spark, folder)
    return ranking.feature_ranking(dataset.fit(), dataset)


def supplier_series_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features of the all-supplier series using the three model-free methods."""
    return ranking.model_free_ranking(inputs.build_all_supplier_dataset(spark, folder))
