import numpy as np
import pytest

from cratewise.operators import sketches
from cratewise.queries import cleaning_sql, exploration
from tests.support import make_facts_df, collect_by_key, rows, run_sql, make_sale_row


def test_distinct_estimates_count_each_value_once_per_period(spark, inbox):
    clean_sales = run_sql(inbox.root, cleaning_sql.CLEAN_SALES).to_pandas(
        date_as_object=False
    )
    sales_by_period = {"all": clean_sales}
    for date_format in ("%Y", "%Y-%m"):
        sales_by_period |= dict(
            list(clean_sales.groupby(clean_sales.period_date.dt.strftime(date_format)))
        )

    estimates = collect_by_key(
        exploration.approx_distinct_counts(spark, inbox.root), "label"
    )
    assert estimates.keys() == sales_by_period.keys()
    for label, period_sales in sales_by_period.items():
        assert estimates[label][2:] == pytest.approx(
            (period_sales.supplier.nunique(), period_sales.item_code.nunique()), abs=2
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = make_facts_df(
        spark,
        [make_sale_row(1 + i % 2, 1, item_code=str(i % 30_001)) for i in range(60_000)],
    )
    sketches_df = sketches.build_monthly_sketches(sales_df)
    assert max(len(row.products) for row in sketches_df.collect()) < 17_000
    assert collect_by_key(sketches.estimate_distinct_counts(sketches_df), "label")[
        "all"
    ][2:] == pytest.approx((1, 30_001), rel=0.05)


def assert_within_rank_error(values, estimate):
    quantile = estimate.percent / 100
    count = len(values)
    assert estimate.row_count == count
    assert estimate.estimate in values
    assert (values < estimate.estimate).sum() <= (quantile + 0.001) * count + 1
    assert (values <= estimate.estimate).sum() >= (quantile - 0.001) * count - 1


def test_quantiles_are_estimated_per_item_type_and_overall(spark, inbox):
    clean_sales = run_sql(inbox.root, cleaning_sql.CLEAN_SALES).to_pandas()
    estimates = exploration.approx_measure_quantiles(spark, inbox.root).collect()
    assert len(estimates) == (clean_sales.item_type.nunique() + 1) * 3 * 4
    for estimate in estimates:
        group = (
            clean_sales[clean_sales.item_type == estimate.item_type]
            if estimate.item_type
            else clean_sales
        )
        assert_within_rank_error(group[estimate.metric].to_numpy(), estimate)


def test_quantile_estimates_stay_within_rank_error_after_summary_compression(spark):
    values = np.random.default_rng(5).lognormal(size=50_000)
    estimates_df = sketches.estimate_quantiles(
        make_facts_df(spark, [make_sale_row(1, value) for value in values])
    )
    for estimate in estimates_df.where("metric = 'rtl_sales'").collect():
        assert_within_rank_error(values, estimate)


def test_empty_input_returns_no_estimates(spark):
    empty_df = make_facts_df(spark, [])
    assert (
        rows(
            sketches.estimate_distinct_counts(sketches.build_monthly_sketches(empty_df))
        )
        == []
    )
    assert rows(sketches.estimate_quantiles(empty_df)) == []
