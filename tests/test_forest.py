import numpy as np
import pandas as pd
import pytest
from cratewise.learning import forest as forest_module
from cratewise.learning.encoding import FeatureEncoder
from cratewise.learning.forest import ForestModel
from cratewise.operators.series import build_feature_table, build_monthly_panel
from cratewise.runtime import create_literal_df
from cratewise.settings import Settings
from tests.support import make_facts_df, collect_by_key

SMALL_FOREST_SETTINGS = Settings(estimators=11)


def fit(train):
    return ForestModel.fit(
        train,
        FeatureEncoder.learn(train, ["size", "kind"]),
        SMALL_FOREST_SETTINGS,
        ["id"],
    )


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(6)
    size = rng.uniform(-10, 30, 400)
    kind = rng.choice(["a", "a", "b"], 400)
    target = size + 20 * (kind == "b") + rng.normal(size=400)
    return spark.createDataFrame(
        pd.DataFrame(
            {"id": range(400), "size": size, "kind": kind, "retail_sales": target}
        )
    )


@pytest.fixture(scope="module")
def probes(spark):
    scoring_rows = [
        (1, 20.0, "a"),
        (2, 20.0, "b"),
        (3, -8.0, "a"),
        (4, None, None),
        (5, 1e9, "unseen"),
    ]
    return create_literal_df(spark, scoring_rows, "id int, size double, kind string")


@pytest.fixture(scope="module")
def forest(train):
    return fit(train)


def predicted(model, df):
    return collect_by_key(model.predict(df), "id", "prediction")


def test_forest_learns_signal_and_handles_nulls_and_unseen_categories(forest, probes):
    predictions = predicted(forest, probes)
    median_size = forest.encoding.fill_values["size"]
    assert [predictions[row_id] for row_id in (1, 2, 3, 4)] == pytest.approx(
        [20, 40, -8, median_size], abs=1.5
    )
    assert 25 < predictions[5] < 55
    assert forest.trees.getNumTrees == SMALL_FOREST_SETTINGS.estimators
    assert collect_by_key(forest.predict(probes), "id")[4].size is None


def test_fit_is_independent_of_partitioning(forest, train, probes):
    assert predicted(fit(train.repartition(5, "size")), probes) == predicted(
        forest, probes
    )


def test_large_multi_partition_input_uses_same_hyperparameters(
    spark, forest, train, probes, monkeypatch
):
    monkeypatch.setattr(forest_module, "LARGE_PARTITION_ROWS", 2_000)
    large_input_model = fit(
        train.selectExpr(
            "explode(sequence(30 * id, 30 * id + 29)) AS id",
            "size",
            "kind",
            "retail_sales",
        )
    )
    for trees in (forest.trees, large_input_model.trees):
        assert (trees.getNumTrees, trees.getMaxBins(), trees.getSeed()) == (
            SMALL_FOREST_SETTINGS.estimators,
            SMALL_FOREST_SETTINGS.max_bins,
            42,
        )
    assert predicted(large_input_model, probes)[2] == pytest.approx(40, abs=1.5)


def test_constant_target_gives_zero_feature_importances(spark, train):
    model = fit(train.selectExpr("id", "size", "kind", "5d AS retail_sales"))
    assert collect_by_key(model.importances(spark), "slot", "importance") == {
        "size": 0,
        "kind=a": 0,
        "kind=b": 0,
    }
