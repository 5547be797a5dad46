"""Data quality metrics and tables for the exploratory data analysis (EDA) report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.columns import (
    AMOUNT_COLUMNS,
    HASH_KEYS,
    LABEL_COLUMNS,
    PERIOD_FIELDS,
    SOURCE_FIELDS,
)
from cratewise.functions.hashing import KEY_LENGTH
from cratewise.functions.numbers import ZERO_TOLERANCE, total
from cratewise.functions.periods import month_label
from cratewise.functions.text import empty_to_null
from cratewise.operators.cleaning import with_period
from cratewise.operators.distributions import (
    QUARTILES,
    compute_box_plot_stats,
    cap_values,
    compute_iqr_fences,
    compute_histogram,
    melt,
    compute_quantiles,
    value_counts,
)
from cratewise.operators.ordering import with_position
from cratewise.runtime import bounded_tasks, materialize, releasing_shuffles, union_all

# Amounts have a long tail, so charts cap them at this quantile.
CAP_QUANTILE = 0.99
HISTOGRAM_BINS = 40

# Row limits for each section of the EDA report.
REPORT_MONTHS = 12
REPORT_ITEM_TYPES = 20
REPORT_SUPPLIERS = 15


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def build_cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return one row that breaks the raw row count down into clean rows, invalid periods and removed duplicates.

    ``raw_duplicates`` and ``null_period_rows`` use the raw string values, treating empty strings as null.
    """
    fields = {name: empty_to_null(F.col(name).cast("string")) for name in SOURCE_FIELDS}
    # Length-prefixing makes the row encoding unambiguous, so digests can be shuffled instead of full rows.
    encoded_fields = (
        F.concat_ws(":", F.octet_length(fields[name]), fields[name])
        for name in (*LABEL_COLUMNS, *AMOUNT_COLUMNS)
    )
    digest = F.unhex(
        F.substring(F.sha2(F.concat_ws(",", *encoded_fields), 256), 1, KEY_LENGTH)
    ).alias("digest")
    grouped = raw.groupBy(*(fields[name].alias(name) for name in PERIOD_FIELDS), digest)
    occurrences = F.col("copies")
    has_null_period = F.isnull("calendar_year") | F.isnull("cal_month_num")
    raw_counts_df = with_period(grouped.agg(F.count("*").alias("copies"))).agg(
        _sum_or_zero(occurrences).alias("raw_rows"),
        _sum_or_zero(occurrences - 1).alias("raw_duplicates"),
        _sum_or_zero(F.when(has_null_period, occurrences)).alias("null_period_rows"),
        _sum_or_zero(F.when(F.isnull("period_date"), occurrences)).alias(
            "invalid_period_rows"
        ),
    )
    count_cols = (
        "raw_rows",
        "clean_rows",
        "raw_duplicates",
        "null_period_rows",
        "invalid_period_rows",
    )
    counts_df = union_all([raw_counts_df, clean.agg(F.count("*").alias("clean_rows"))])
    removed_duplicates = (
        F.col("raw_rows") - F.col("invalid_period_rows") - F.col("clean_rows")
    )
    return counts_df.agg(*(F.max(name).alias(name) for name in count_cols)).withColumn(
        "removed_repeats", removed_duplicates
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls and empty strings per column in a single pass."""
    null_count_exprs = (
        F.count_if(
            F.isnull(empty_to_null(F.col(name)) if dtype == "string" else name)
        ).alias(name)
        for name, dtype in df.dtypes
    )
    counts_df = df.agg(F.count("*").alias("_rows"), *null_count_exprs).unpivot(
        "_rows", None, "column_name", "null_count"
    )
    return counts_df.select(
        "column_name", F.col("_rows").alias("row_count"), "null_count"
    )


def is_negative() -> Column:
    """Check whether any amount in a parsed row is negative, indicating a return, refund or reversal."""
    return F.least(*AMOUNT_COLUMNS) < 0


def compute_outlier_threshold(clean: DataFrame) -> float | None:
    """Return the upper IQR fence for retail sales, or None for an empty table."""
    quartiles = compute_quantiles(value_counts(clean, ["rtl_sales"]), (0.25, 0.75)).get(
        "rtl_sales"
    )
    return (
        compute_iqr_fences(*(quartile.value for quartile in quartiles))[1]
        if quartiles
        else None
    )


def is_outlier(threshold: float | None) -> Column:
    """Check whether a parsed row's retail sales exceed ``threshold``. Always false if it is None."""
    return (
        F.lit(False)
        if threshold is None
        else F.col("rtl_sales") - threshold > ZERO_TOLERANCE
    )


def outliers(clean: DataFrame) -> DataFrame:
    """Return the rows whose retail sales exceed the outlier threshold, which is added as ``upper_fence``."""
    threshold = compute_outlier_threshold(clean)
    return clean.filter(is_outlier(threshold)).withColumn(
        "upper_fence", F.lit(threshold).cast("double")
    )


def _count_duplicate_rows(df: DataFrame) -> int:
    """Count duplicates, excluding first occurrences. Full rows are shuffled and compared only if any hashes match."""

    def count_duplicates_by(*keys: Column | str) -> int:
        counts_df = df.groupBy(*keys).agg(F.count("*").alias("copies"))
        return counts_df.agg(_sum_or_zero(F.col("copies") - 1)).first()[0]

    with releasing_shuffles(df.sparkSession), bounded_tasks(df):
        return (
            count_duplicates_by(*df.columns)
            if count_duplicates_by(F.xxhash64(*df.columns))
            else 0
        )


def build_eda_summary(clean: DataFrame) -> DataFrame:
    """Return one row with the clean table's shape and its duplicate, negative and outlier row counts."""
    # Hash keys are derived from the other columns, so they do not affect the duplicate count and need not be read.
    duplicate_count = _count_duplicate_rows(clean.drop(*HASH_KEYS))
    return clean.agg(
        F.count("*").alias("row_count"),
        F.lit(len(clean.columns)).alias("column_count"),
        F.lit(duplicate_count).cast("long").alias("duplicate_rows"),
        F.count_if(is_negative()).alias("negative_rows"),
        F.count_if(is_outlier(compute_outlier_threshold(clean))).alias("outlier_rows"),
    )


def _compute_caps(counts_df: DataFrame) -> dict[str, float]:
    return {
        metric: cap.value
        for metric, (cap,) in compute_quantiles(counts_df, [CAP_QUANTILE]).items()
    }


def cap_amounts(clean: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the three amounts, retaining ``id_cols``, and cap each at its own 99th percentile."""
    return cap_values(
        melt(clean, AMOUNT_COLUMNS, id_cols),
        _compute_caps(value_counts(clean, AMOUNT_COLUMNS)),
    )


def sales_histogram(clean: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a histogram of capped retail sales."""
    counts_df = materialize(value_counts(clean, ["rtl_sales"]))
    return compute_histogram(cap_values(counts_df, _compute_caps(counts_df)), bins)


def amount_box_plots(clean: DataFrame) -> DataFrame:
    """Compute box plot statistics for the three capped amounts in a single table scan."""
    counts_df = materialize(value_counts(clean, AMOUNT_COLUMNS))
    quantiles = compute_quantiles(counts_df, (*QUARTILES, CAP_QUANTILE))
    caps = {
        metric: metric_quantiles[-1].value
        for metric, metric_quantiles in quantiles.items()
    }
    quartiles = {
        metric: [q.capped(caps[metric]).value for q in quantiles[metric][:-1]]
        for metric in quantiles
    }
    return compute_box_plot_stats(cap_values(counts_df, caps), quartiles)


def report_sales_tables(clean: DataFrame) -> DataFrame:
    """Return retail sales in two ranked sections: by month (earliest first) and by item type (highest first)."""
    totals_df = clean.groupBy("period_date", "item_type").agg(
        F.sum("rtl_sales").alias("rtl_sales")
    )
    sections_df = (
        totals_df.withColumn("month", month_label("period_date"))
        .unpivot("rtl_sales", ["month", "item_type"], "section", "label")
        .groupBy("section", "label")
        .agg(total("rtl_sales").alias("rtl_sales"))
    )
    is_month = F.col("section") == "month"
    ranked_df = with_position(
        sections_df,
        [F.when(~is_month, F.col("rtl_sales")).desc(), "label"],
        ["section"],
    )
    rank = (F.col("position") + 1).cast("int")
    in_report = rank <= F.when(is_month, REPORT_MONTHS).otherwise(REPORT_ITEM_TYPES)
    return ranked_df.select(
        *sections_df.columns, rank.alias("place"), in_report.alias("in_report")
    )
