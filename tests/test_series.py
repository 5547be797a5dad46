import math
from datetime import date

import pytest

from cratewise.operators import series
from cratewise.operators.marts import top_suppliers
from tests.support import make_facts_df, month, rows, make_sale_row

RISING_SALES = [
    make_sale_row(
        month_num,
        10 * month_num,
        item_code=f"10{month_num}",
        transfers=month_num,
        warehouse=2 * month_num,
    )
    for month_num in range(1, 7)
]


def make_monthly_panel(spark, sales):
    return series.build_monthly_panel(make_facts_df(spark, sales), named=None)


def test_six_months_give_three_feature_rows(spark):
    features_df = series.build_feature_table(make_monthly_panel(spark, RISING_SALES))
    assert tuple(features_df.columns) == series.FEATURE_TABLE_COLUMNS
    april, may, june = rows(features_df, "cal_month_num", *series.HISTORY_COLUMNS)
    assert april == pytest.approx(
        (4, 30, 20, 10, 20, 10, 1 / 2, 6, 3, 1, 1, 6 / 40, 3 / 40)
    )
    assert may == pytest.approx(
        (5, 40, 30, 20, 30, 10, 1 / 3, 8, 4, 1, 1, 8 / 53, 4 / 53)
    )
    assert june == pytest.approx(
        (6, 50, 40, 30, 40, 10, 1 / 4, 10, 5, 1, 1, 10 / 66, 5 / 66)
    )


def test_next_month_features_extend_the_series(spark):
    (july,) = series.build_next_month_features(
        series.build_feature_table(make_monthly_panel(spark, RISING_SALES))
    ).collect()
    assert july[:10] == (date(2020, 7, 1), 2020, 7, "WINE", "A", None, None, None, 1, 1)
    assert july[10:13] == pytest.approx((3, -0.5, -math.sqrt(3) / 2))
    assert july[13:] == pytest.approx(
        (60, 50, 40, 50, 10, 1 / 5, 12, 6, 1, 1, 12 / 79, 6 / 79)
    )


def test_forecast_row_requires_six_months_and_follows_last_month_of_each_series(spark):
    months_by_supplier = {
        "five": range(8, 13),
        "to december": range(7, 13),
        "ended early": range(1, 7),
    }
    sales = [
        make_sale_row(month_num, 1, supplier)
        for supplier, months in months_by_supplier.items()
        for month_num in months
    ]
    next_month_df = series.build_next_month_features(
        series.build_feature_table(make_monthly_panel(spark, sales))
    )
    assert rows(next_month_df, "supplier_group", "period_date") == [
        ("ended early", month(7)),
        ("to december", month(13)),
    ]


def test_lags_skip_missing_months_and_pct_change_uses_signed_denominator(spark):
    sparse_panel_df = make_monthly_panel(
        spark,
        [
            make_sale_row(1, -4),
            make_sale_row(2, 0.1),
            make_sale_row(2, 0.2),
            make_sale_row(2, -0.3),
            make_sale_row(7, 6),
            make_sale_row(9, 1),
        ],
    )
    columns = (
        "cal_month_num",
        "sales_lag_1",
        "sales_pct_change_1",
        "sales_rolling_mean_3",
    )
    history = rows(series.with_history_features(sparse_panel_df), *columns)
    assert history == [
        (1, None, None, None),
        (2, -4, None, None),
        (7, 0, -1, None),
        (9, 6, None, pytest.approx(2 / 3)),
    ]
    assert rows(
        series.build_feature_table(sparse_panel_df),
        "cal_month_num",
        "sales_pct_change_1",
        "month_cos",
    ) == [(9, 0, 0)]


def test_history_features_do_not_leak_current_month(spark):
    def collect_history_features(sales):
        return rows(
            series.build_feature_table(make_monthly_panel(spark, sales)),
            "period_date",
            *series.HISTORY_COLUMNS,
        )

    assert collect_history_features(RISING_SALES) == collect_history_features(
        [*RISING_SALES, make_sale_row(6, 999, transfers=9, warehouse=9)]
    )


def test_non_top_suppliers_are_grouped_with_supplier_named_other(spark):
    sales_by_supplier = {"OTHER": 50, "b": 30, "B": 30, "returns": -900}
    sales_df = make_facts_df(
        spark,
        [
            make_sale_row(1, amount, supplier)
            for supplier, amount in sales_by_supplier.items()
        ],
    )
    panel_df = series.build_monthly_panel(sales_df, top_suppliers(sales_df, 2))
    columns = ("supplier_group", "retail_sales", "source_rows", "products_count")
    assert rows(panel_df, *columns) == [("B", 30, 1, 1), ("OTHER", -820, 3, 1)]


def test_item_series_spans_suppliers_and_preserves_leading_zeros(spark):
    sales = [
        make_sale_row(month_num, month_num, f"supplier {month_num}", item_code="07")
        for month_num in range(1, 5)
    ]
    features_df = series.build_item_features(
        make_facts_df(spark, [*sales, make_sale_row(3, 9, item_code="7")])
    )
    assert rows(features_df, "item_code", "period_date", "sales_lag_1") == [
        ("07", month(4), 3)
    ]
