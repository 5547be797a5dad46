import math

import pytest

from cratewise.errors import ConfigurationError, NotEnoughDataError
from cratewise.learning.encoding import FeatureEncoder
from cratewise.learning.imputation import impute
from cratewise.learning.screening import select_features, screen_features
from cratewise.learning.splitting import with_split
from cratewise.runtime import create_literal_df
from cratewise.settings import Settings
from tests.support import collect_by_key, month, rows

SAMPLE_COLUMNS = {
    "period_date date": [month(number) for number in range(1, 6)],
    "retail_sales bigint": [1, 2, 3, 4, 5],
    "retail_transfers bigint": [1] * 5,
    "supplier string": "AABBB",
    "technical_HK string": "abcde",
    "mostly_null double": [None, math.nan, None, 1.0, 2.0],
    "constant double": [None, 0.1, 0.1, 0.1, 0.1],
    "one_label string": [None, *"AAAA"],
    "category string": "AaBbB",
    "useful_numeric bigint": [1, 3, 5, 7, 9],
    "useful_category string": "AABBC",
    "just_enough double": [None, None, 1.0, 2.0, 2.0],
    "flag boolean": [True, False, True, True, True],
}


def test_screening_reports_first_exclusion_reason_per_column(spark):
    df = create_literal_df(
        spark, zip(*SAMPLE_COLUMNS.values()), ", ".join(SAMPLE_COLUMNS)
    )
    settings = Settings(max_category_cardinality=3)
    assert collect_by_key(
        screen_features(df, settings).filter("NOT kept"), "feature", "reason"
    ) == {
        "period_date": "date",
        "retail_sales": "leakage",
        "retail_transfers": "leakage",
        "supplier": "raw_text",
        "technical_HK": "technical",
        "mostly_null": "missing",
        "constant": "constant",
        "one_label": "constant",
        "category": "high_cardinality",
    }
    assert select_features(df, settings) == {
        "useful_numeric": 0,
        "useful_category": 0,
        "just_enough": 2,
        "flag": 0,
    }
    assert screen_features(df.limit(0)).filter("NOT kept").count() == len(
        SAMPLE_COLUMNS
    )


def make_months_df(spark, month_numbers):
    return create_literal_df(
        spark, enumerate(map(month, month_numbers)), "id int, period_date date"
    )


@pytest.mark.parametrize(
    ("observed", "train"),
    [
        ([1, 2], [1]),
        ([1, 2, 3], [1]),
        ([1, 2, 3, 4], [1, 2]),
        ([1, 2, 3, 4, 5], [1]),
        ([1, 2, 3, 9, 20, 21, 21], [1, 2]),
    ],
)
def test_split_holds_out_latest_months_or_half_of_short_history(spark, observed, train):
    split_df = with_split(make_months_df(spark, observed), test_months=4)
    assert rows(split_df, "period_date", "split") == [
        (month(n), "train" if n in train else "test") for n in observed
    ]


@pytest.mark.parametrize("observed", [[], [3, 3]])
def test_split_requires_two_distinct_months(spark, observed):
    with pytest.raises(NotEnoughDataError, match="at least two observed months"):
        with_split(make_months_df(spark, observed), test_months=4)


def test_split_holds_out_last_20_percent_of_rows_when_test_months_is_zero(spark):
    split_df = with_split(
        make_months_df(spark, [2, 1] * 6), test_months=0, row_order=["id"]
    )
    assert rows(split_df.filter("split = 'test'"), "id") == [(9,), (10,), (11,)]


ROWS_WITH_NULLS = [
    (1, "train", 1, "b", None),
    (2, "train", 2, "B", None),
    (3, "train", 3, "b", None),
    (4, "train", 10, "B", None),
    (5, "train", None, None, None),
    (6, "test", 1000, "unseen", 7.0),
    (7, "test", None, "b", math.nan),
]
ROWS_WITH_NULLS_SCHEMA = "id int, split string, size int, label string, never double"


def test_imputation_values_come_from_training_rows_only(spark):
    imputed_rows = collect_by_key(
        impute(
            create_literal_df(spark, ROWS_WITH_NULLS, ROWS_WITH_NULLS_SCHEMA),
            ["size", "label", "never"],
        ),
        "id",
    )
    assert imputed_rows[5][2:] == (2.5, "B", None, 3)
    assert imputed_rows[6][2:] == (1000, "unseen", 7, 0)
    assert (imputed_rows[7].size, imputed_rows[7].missing_count) == (2.5, 2)


def test_encoder_imputes_missing_values_and_ignores_unseen_categories(spark):
    df = create_literal_df(spark, ROWS_WITH_NULLS, ROWS_WITH_NULLS_SCHEMA)
    encoder = FeatureEncoder.learn(
        df.filter("split = 'train'"), ["label", "size", "never"]
    )
    assert encoder.slots == [
        ("label=B", "label"),
        ("label=b", "label"),
        ("size", "size"),
        ("never", "never"),
    ]
    vectors = collect_by_key(encoder.with_slots(df), "id", "slots")
    assert (vectors[5], vectors[6], vectors[7]) == (
        [1, 0, 2.5, 0],
        [0, 0, 1000, 7],
        [0, 1, 2.5, 0],
    )
    unseen_df = encoder.sparse_rows(df.filter("id = 6"), [])
    assert rows(unseen_df) == [("never", "never", 7), ("size", "size", 1000)]


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ConfigurationError, match="too many categories"):
        FeatureEncoder.learn(
            create_literal_df(spark, ROWS_WITH_NULLS, ROWS_WITH_NULLS_SCHEMA),
            ["label"],
            Settings(max_category_cardinality=2),
        )
