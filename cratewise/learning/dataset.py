"""Dataset preparation: feature screening and a time-based train/test split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cratewise.learning.encoding import FeatureEncoder
from cratewise.learning.forest import ForestModel
from cratewise.learning.screening import select_features
from cratewise.learning.splitting import get_test_rows, train_rows, with_split
from cratewise.runtime import run_concurrently
from cratewise.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class Dataset:
    """Feature rows with a ``split`` column, the selected features (``inputs``) and those with missing values (``gapped``)."""

    rows: DataFrame
    inputs: list[str]
    gapped: list[str]
    settings: Settings

    @classmethod
    def prepare(cls, features_df: DataFrame, settings: Settings = DEFAULTS) -> Dataset:
        """Screen and split a feature table. It is scanned repeatedly, so it should be stored or materialized."""
        tasks = [
            lambda: with_split(features_df, settings.test_months),
            lambda: select_features(features_df, settings),
        ]
        split_df, missing_counts = run_concurrently(features_df.sparkSession, tasks)
        return cls(
            split_df,
            list(missing_counts),
            [name for name, count in missing_counts.items() if count],
            settings,
        )

    @property
    def train(self) -> DataFrame:
        return train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        return get_test_rows(self.rows)

    def encoding(self) -> FeatureEncoder:
        """Fit an encoder on the training set for this dataset only; it imputes just the columns with missing values."""
        return FeatureEncoder.learn(self.train, self.inputs, self.settings, self.gapped)

    def fit(self) -> ForestModel:
        """Fit a random forest on the training set, with fill values for every input so it can score new data."""
        return ForestModel.fit(
            self.train,
            FeatureEncoder.learn(self.train, self.inputs, self.settings),
            self.settings,
        )

    def refit(self, sample_df: DataFrame) -> ForestModel:
        """Fit a new random forest on a subset of rows, for scoring other rows of this dataset."""
        return ForestModel.fit(
            sample_df,
            FeatureEncoder.learn(sample_df, self.inputs, self.settings, self.gapped),
            self.settings,
        )
