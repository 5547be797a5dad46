"""Spark ML random forest model for forecasting retail sales."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.columns import SERIES_ROW_KEYS, TARGET_COLUMN
from cratewise.errors import NotEnoughDataError
from cratewise.learning.encoding import FeatureEncoder
from cratewise.runtime import create_literal_df, materialize
from cratewise.settings import DEFAULTS, Settings

MODEL_TYPE = "RandomForestRegressor"

# Each partition stores and shuffles split statistics for all active nodes, so the overhead of many small partitions
# outweighs the parallelism. Partition size therefore scales with the square root of the row count, between these bounds.
SMALL_PARTITION_ROWS = 40_000
LARGE_PARTITION_ROWS = 2_000_000
MIN_PARTITIONS = 4

# Spark does not track the memory used by split statistics, so limit the number of concurrent fits.
SPLIT_STATISTICS_MB = 64
_fit_semaphore = threading.BoundedSemaphore(6)


def _get_num_partitions(row_count: int) -> int:
    """Return the training partition count. It is independent of the cluster, which keeps the model reproducible."""
    target_partitions = max(
        MIN_PARTITIONS,
        math.sqrt(row_count / SMALL_PARTITION_ROWS),
        row_count / LARGE_PARTITION_ROWS,
    )
    return 2 ** math.ceil(math.log2(target_partitions))


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest and its feature encoder."""

    encoding: FeatureEncoder
    trees: RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        encoding: FeatureEncoder,
        settings: Settings = DEFAULTS,
        row_key: Sequence[str] = SERIES_ROW_KEYS,
    ) -> ForestModel:
        """Encode the training set and fit one model with these settings, regardless of size. ``row_key`` must be unique."""
        row_count = train_df.count()
        if not row_count or not encoding.slots:
            raise NotEnoughDataError(
                "a forest needs at least one train row and one usable input column"
            )

        # Bootstrap sampling depends on row order, so sort deterministically to make the fit reproducible.
        sorted_df = encoding.with_slots(
            train_df.repartition(
                _get_num_partitions(row_count), *row_key
            ).sortWithinPartitions(*row_key)
        )
        examples_df = materialize(
            sorted_df.select(
                array_to_vector("slots").alias("features"),
                F.col(TARGET_COLUMN).alias("label"),
            )
        )
        regressor = RandomForestRegressor(
            numTrees=settings.estimators,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            featureSubsetStrategy="all",
            seed=settings.random_state,
            maxMemoryInMB=SPLIT_STATISTICS_MB,
        )
        with _fit_semaphore:
            return cls(encoding, regressor.fit(examples_df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean over all trees. Imputed values are used for scoring only and are not returned."""
        encoded_df = self.encoding.with_slots(
            df.withColumn("_row", F.struct(*df.columns))
        )
        return self.predict_encoded(encoded_df.select("_row", "slots")).select(
            "_row.*", "prediction"
        )

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame that already has a ``slots`` column."""
        return self.trees.transform(
            encoded_df.withColumn("features", array_to_vector("slots"))
        ).drop("features")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each slot's feature importance (share of squared error reduction), or all zeros if no tree splits."""
        scores = self.trees.featureImportances.toArray().tolist()
        rows = [
            (*slot, score)
            for slot, score in zip(self.encoding.slots, scores, strict=True)
        ]
        return create_literal_df(
            spark, rows, "slot string, feature string, importance double"
        )
