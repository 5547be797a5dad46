"""Time-based train/test splitting, so that models are evaluated on unseen months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.columns import SERIES_KEYS
from cratewise.errors import NotEnoughDataError
from cratewise.functions.periods import date_literal
from cratewise.operators.ordering import with_position

SERIES_ORDER = (*SERIES_KEYS, "period_date")

# Fraction of rows used for training when no months are held out.
TRAIN_ROW_FRACTION = 0.8


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test").alias("split")


def with_split(
    df: DataFrame, test_months: int, row_order: Sequence[str] = SERIES_ORDER
) -> DataFrame:
    """Add a ``split`` column: ``test`` for the last ``test_months`` observed months and ``train`` for earlier ones.

    If that would leave no training months, the months are split in half. If ``test_months`` is 0, the last 20% of
    rows in ``row_order`` are held out instead.
    """
    if test_months == 0:
        is_train = F.col("position") < F.floor(F.col("group_rows") * TRAIN_ROW_FRACTION)
        return with_position(df, row_order).select(*df.columns, _split_label(is_train))

    latest_months_df = (
        df.select("period_date")
        .distinct()
        .orderBy(F.desc("period_date"))
        .limit(test_months + 1)
    )
    months = sorted(month for (month,) in latest_months_df.collect())
    if len(months) < 2:
        raise NotEnoughDataError(
            f"a split in time needs at least two observed months, but there are {len(months)}"
        )
    first_test_month = (
        months[1] if len(months) > test_months else months[len(months) // 2]
    )
    return df.select(
        "*", _split_label(F.col("period_date") < date_literal(first_test_month))
    )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == "train")


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == "test")
