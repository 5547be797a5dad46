import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratewise.operators import profiling
from cratewise.operators.distributions import (
    compute_histogram,
    compute_quantiles,
    value_counts,
)
from cratewise.operators.ordering import get_top_n, with_position, with_running_weight
from cratewise.runtime import create_literal_df
from tests.support import make_facts_df, collect_by_key, rows, make_sale_row

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_long_tailed_values(count):
    """Generate long-tailed amounts where a third are zero and some are negative (sales returns)."""
    rng = random.Random(count)
    return [
        0.0 if index % 3 == 0 else round(rng.paretovariate(1.2) - 1.5, 2)
        for index in range(count)
    ]


def compute_value_counts(spark, values):
    return value_counts(
        create_literal_df(spark, [(value,) for value in values], "x double"), ["x"]
    )


def test_positions_are_consecutive_per_group_across_range_partitions(spark):
    data = [("hot" if i % 3 else f"g{i % 7}", (i * 37) % 500) for i in range(500)]
    ranked_df = with_position(
        create_literal_df(spark, data, "g string, n int"), [F.desc("n")], ["g"]
    )
    group_sizes = Counter(group for group, _ in data)
    expected = [
        (
            g,
            n,
            sum(g == other_g and other_n > n for other_g, other_n in data),
            group_sizes[g],
        )
        for g, n in data
    ]
    assert rows(ranked_df) == sorted(expected)


def test_tied_rows_have_same_running_weight(spark):
    data = [(i // 3, i % 5) for i in range(90)]
    cumulative_df = with_running_weight(
        create_literal_df(spark, data, "key int, weight int"), ["key"], F.col("weight")
    )
    expected = [
        (
            key,
            weight,
            sum(w for k, w in data if k < key),
            sum(w for k, w in data if k == key),
            180,
        )
        for key, weight in data
    ]
    assert rows(cumulative_df) == sorted(expected)


def test_top_n_assigns_unique_ranks(spark):
    df = create_literal_df(
        spark, [("b", 5), ("a", 5), ("Z", 5), ("c", 9)], "name string, size int"
    )
    assert rows(get_top_n(df, [F.desc("size"), F.asc("name")], 3)) == [
        (1, "c", 9),
        (2, "Z", 5),
        (3, "a", 5),
    ]


@pytest.mark.parametrize(
    "values",
    [[4.0], [1.0, 2.0, 3.0, 10.0], [2.0] * 9, make_long_tailed_values(1001)],
    ids=len,
)
def test_quantiles_are_exact_and_ignore_missing_values(spark, values):
    probabilities = [0, 0.25, 0.5, 0.75, 0.99, 1]
    quantiles = compute_quantiles(
        compute_value_counts(spark, [*values, None, math.nan]), probabilities
    )["x"]
    assert [quantile.value for quantile in quantiles] == pytest.approx(
        np.quantile(values, probabilities), abs=1e-12
    )


def test_column_without_values_has_no_quantiles_or_bins(spark):
    assert compute_quantiles(compute_value_counts(spark, [None]), [0.5]) == {}
    assert rows(compute_histogram(compute_value_counts(spark, []), 4)) == []


def test_histogram_assigns_edges_to_upper_bin_and_maximum_to_last_bin(spark):
    histogram_df = compute_histogram(
        compute_value_counts(spark, [0.0, 0.0, 1 - 1e-6, 1 - 1e-10, 1.0, 4.0]), 4
    )
    assert rows(histogram_df) == [
        (1, 0, 1, 3),
        (2, 1, 2, 2),
        (3, 2, 3, 0),
        (4, 3, 4, 1),
    ]


def test_histogram_assigns_constant_values_to_first_bin(spark):
    assert rows(compute_histogram(compute_value_counts(spark, [7.0, 7.0]), 2)) == [
        (1, 7, 7, 2),
        (2, 7, 7, 0),
    ]


@pytest.mark.parametrize(
    "values", [[1.0, 100.0], make_long_tailed_values(400) + [-50.0] * 2], ids=len
)
def test_box_plot_stats_use_capped_values(spark, values):
    box_stats = collect_by_key(
        profiling.amount_box_plots(
            make_facts_df(spark, [make_sale_row(1, value) for value in values])
        ),
        "metric",
    )["rtl_sales"]
    capped = np.minimum(values, np.quantile(values, 0.99))
    q1, median, q3 = np.quantile(capped, [0.25, 0.5, 0.75])
    is_low_outlier = capped < q1 - 1.5 * (q3 - q1)
    is_high_outlier = capped > q3 + 1.5 * (q3 - q1)
    inliers = capped[~is_low_outlier & ~is_high_outlier]
    assert box_stats[1:] == pytest.approx(
        (
            len(values),
            q1,
            median,
            q3,
            inliers.min(),
            inliers.max(),
            is_low_outlier.sum(),
            is_high_outlier.sum(),
        )
    )


def test_outliers_include_only_values_strictly_above_upper_fence(spark):
    sales_df = make_facts_df(
        spark, [make_sale_row(1, value) for value in (-500, 0, 0, 1, 2, 3, 4, 10, 10.5)]
    )
    assert rows(profiling.outliers(sales_df), "rtl_sales", "upper_fence") == [
        (10.5, 10)
    ]


def test_eda_summary_counts_duplicates_and_rows_with_any_negative_amount(spark):
    sales_df = make_facts_df(
        spark,
        [make_sale_row(1, 1)] * 3
        + [make_sale_row(2, 1, warehouse=-1), make_sale_row(3, 90, transfers=-1)],
    )
    assert rows(profiling.build_eda_summary(sales_df)) == [(5, 7, 2, 2, 1)]


def test_reports_handle_empty_input(spark):
    empty_df = make_facts_df(spark, [])
    assert rows(profiling.build_eda_summary(empty_df)) == [(0, 7, 0, 0, 0)]
    reports = (
        profiling.outliers,
        profiling.sales_histogram,
        profiling.amount_box_plots,
        profiling.report_sales_tables,
    )
    for report in reports:
        assert rows(report(empty_df)) == []
