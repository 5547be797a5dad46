"""Encode input columns as numeric feature vectors, tracking the source column of each slot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.errors import ConfigurationError
from cratewise.learning.imputation import fill_missing, compute_fill_values
from cratewise.learning.screening import categorical_columns
from cratewise.operators.distributions import category_counts
from cratewise.runtime import run_concurrently
from cratewise.settings import DEFAULTS, Settings


class FeatureSlot(NamedTuple):
    """One element of the feature vector: a numeric column or a one-hot encoded category."""

    name: str
    feature: str


def _learn_categories(
    train_df: DataFrame, columns: Sequence[str], max_cardinality: int
) -> dict[str, list[str]]:
    if not columns:
        return {}
    max_categories = max_cardinality * len(columns)
    rows = (
        category_counts(train_df, columns)
        .dropna()
        .orderBy("feature", "category")
        .limit(max_categories + 1)
        .collect()
    )
    if len(rows) > max_categories:
        raise ConfigurationError(
            f"{', '.join(columns)} have too many categories to encode; screen the columns first"
        )
    return {
        name: [row.category for row in rows if row.feature == name] for name in columns
    }


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputes and one-hot encodes features using fill values and categories learned from the training set."""

    inputs: list[str]
    fill_values: dict[str, float | str]
    categories: dict[str, list[str]]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        inputs: Sequence[str],
        settings: Settings = DEFAULTS,
        fill_columns: Sequence[str] | None = None,
    ) -> FeatureEncoder:
        """Fit an encoder for the input columns, computing fill values for ``fill_columns`` (default: all inputs)."""
        categorical = categorical_columns(train_df, inputs)
        tasks = [
            lambda: compute_fill_values(
                train_df, inputs if fill_columns is None else fill_columns
            ),
            lambda: _learn_categories(
                train_df, categorical, settings.max_category_cardinality
            ),
        ]
        return cls(list(inputs), *run_concurrently(train_df.sparkSession, tasks))

    @property
    def slots(self) -> list[FeatureSlot]:
        """The slots in feature vector order. Slots from the same column are contiguous."""
        return [
            FeatureSlot(name, feature)
            for feature in self.inputs
            for name in self._slot_names(feature)
        ]

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Impute missing inputs and add the encoded feature array as ``slots``.

        Unseen categories are encoded as zeros, as are missing values in columns that had no values in the training set.
        """
        zero_defaults = {
            name: 0.0 for name in self.inputs if name not in self.categories
        }
        slots = F.concat(
            F.array().cast("array<double>"), *map(self._slot_values, self.inputs)
        )
        return fill_missing(df, zero_defaults | self.fill_values).withColumn(
            "slots", slots
        )

    def one_row_per_slot(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Explode the feature array into rows of ``keep_columns``, ``slot_no`` and ``value``, including zeros."""
        return self.with_slots(df).select(
            *keep_columns, F.posexplode("slots").alias("slot_no", "value")
        )

    def slot_labels(self) -> list[Column]:
        """Return expressions that look up the ``slot`` and ``feature`` names by ``slot_no``."""
        labels = {
            "slot": [slot.name for slot in self.slots],
            "feature": [slot.feature for slot in self.slots],
        }
        return [
            F.get(F.lit(values).cast("array<string>"), "slot_no").alias(name)
            for name, values in labels.items()
        ]

    def sparse_rows(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return the encoded features in long format, with all numeric slots and only the non-zero one-hot slots."""
        labelled_df = self.one_row_per_slot(df, keep_columns).select(
            *keep_columns, *self.slot_labels(), "value"
        )
        return labelled_df.filter(
            ~F.col("feature").isin(list(self.categories)) | (F.col("value") == 1)
        )

    def _slot_names(self, feature: str) -> list[str]:
        if feature in self.categories:
            return [f"{feature}={category}" for category in self.categories[feature]]
        return [feature]

    def _slot_values(self, feature: str) -> Column:
        if feature in self.categories:
            categories = F.lit(self.categories[feature]).cast("array<string>")
            value = F.col(feature).cast("string")
            return F.transform(
                categories, lambda category: category.eqNullSafe(value).cast("double")
            )
        return F.array(feature)
