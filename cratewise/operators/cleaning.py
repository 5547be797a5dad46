"""Build the clean sales table from raw rows: parse types, deduplicate and add hash keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.columns import (
    AMOUNT_COLUMNS,
    CLEAN_COLUMNS,
    HASH_KEYS,
    LABEL_COLUMNS,
    PERIOD_FIELDS,
    SALE_KEY_COLUMNS,
    SOURCE_FIELDS,
)
from cratewise.errors import MissingColumnsError
from cratewise.functions.hashing import hash_key
from cratewise.functions.numbers import format_decimal, parse_number
from cratewise.functions.periods import month_start, year_month_columns
from cratewise.functions.text import empty_to_null, strip
from cratewise.settings import Audit

# Default values for null or blank labels.
UNKNOWN_LABELS = {
    "supplier": "UNKNOWN_SUPPLIER",
    "item_code": "UNKNOWN_ITEM",
    "item_description": "UNKNOWN_DESCRIPTION",
    "item_type": "UNKNOWN_TYPE",
}

# Maps each Data Vault hash key to its prefix and source columns.
BUSINESS_KEYS = {
    "period_hk": ("PERIOD", PERIOD_FIELDS),
    "supplier_hk": ("SUPPLIER", ("supplier",)),
    "product_hk": ("PRODUCT", ("item_code", "item_description")),
    "sales_link_hk": ("SALE", (*PERIOD_FIELDS, "supplier", "item_code", "item_type")),
}

# The sale key columns, labels first. Rows sorted this way compress well in files and shuffles.
DEDUP_KEYS = tuple(sorted(SALE_KEY_COLUMNS, key=lambda name: name not in LABEL_COLUMNS))
# Clustering by item keeps its months adjacent, so its repeated labels and supplier and product keys compress away.
ITEM_KEYS = ("supplier", "item_code")
MONTH_ITEM_KEYS = ("period_date", *ITEM_KEYS)


def require_columns(
    df: DataFrame, required: Iterable[str] = SOURCE_FIELDS
) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing all missing required columns."""
    missing = sorted(name for name in required if name not in df.columns)
    if missing:
        raise MissingColumnsError(f"required columns are missing: {', '.join(missing)}")
    return df


# Building an expression costs one JVM call per operator, about half a second for those below. They are
# independent of the data and session, so they are cached.
@cache
def _period_parsers() -> tuple[dict[str, Column], Column]:
    year, month = (parse_number(F.col(name).cast("string")) for name in PERIOD_FIELDS)
    return {"_year": year, "_month": month}, month_start(
        F.col("_year"), F.col("_month")
    )


@cache
def _field_parsers() -> dict[str, Column]:
    labels = {
        name: empty_to_null(strip(F.col(name).cast("string"))) for name in LABEL_COLUMNS
    }
    amounts = {
        name: parse_number(F.col(name).cast("string")) + 0.0 for name in AMOUNT_COLUMNS
    }  # normalize -0.0 to 0.0
    return year_month_columns() | labels | amounts


@cache
def _business_keys() -> dict[str, Column]:
    keys = {
        name: hash_key(F.lit(prefix), *columns)
        for name, (prefix, columns) in BUSINESS_KEYS.items()
    }
    return keys | {
        "metrics_hashdiff": hash_key(
            *(format_decimal(F.col(name)) for name in AMOUNT_COLUMNS)
        )
    }


def with_period(raw_df: DataFrame) -> DataFrame:
    """Add ``period_date`` to raw rows, null where the year and month are not a valid period."""
    parsed_columns, period = _period_parsers()
    return (
        raw_df.withColumns(parsed_columns)
        .withColumn("period_date", period)
        .drop(*parsed_columns)
    )


def filter_valid_periods(raw_df: DataFrame) -> DataFrame:
    """Add ``period_date`` and keep only rows with a valid period.

    Invalid rows are dropped by exploding a null. A ``where`` would be pushed below the projection with the
    parser inlined at every reference, parsing each year and month several times.
    """
    period = F.col("period_date")
    return with_period(raw_df).withColumn(
        "period_date", F.explode(F.when(period.isNotNull(), F.array(period)))
    )


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the nine source fields of rows with a valid period. Malformed amounts and blank labels become null."""
    return filter_valid_periods(require_columns(raw_df)).withColumns(_field_parsers())


def parse_and_fill_lines(raw_df: DataFrame) -> DataFrame:
    """Parse rows, filling null amounts with 0 and null labels with UNKNOWN defaults. Other columns pass through."""
    defaults = UNKNOWN_LABELS | dict.fromkeys(AMOUNT_COLUMNS, 0.0)
    return parse_lines(raw_df).withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def deduplicate_sales(
    parsed_df: DataFrame, order_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sale, keeping the first description by ``order_by``, or the minimum if no order is given.

    This uses an aggregate rather than a window, so partial aggregation removes duplicates before the shuffle and a
    row repeated billions of times cannot overload a task.

    If ``cluster_by`` (a subset of the sale key) is given, rows are range-partitioned instead, so similar rows are
    shuffled and stored together. That costs a sampling pass, and duplicates are removed only after the shuffle.
    The remaining key columns break ties, so a skewed supplier or month is still split across partitions.
    """
    group_keys = list(dict.fromkeys([*cluster_by, *DEDUP_KEYS]))
    if cluster_by:
        parsed_df = parsed_df.repartitionByRange(*group_keys)
    description = (
        F.min_by("item_description", F.struct(*order_by))
        if order_by
        else F.min("item_description")
    )
    sales_df = parsed_df.groupBy(*group_keys).agg(description.alias("item_description"))
    return sales_df.select(*SALE_KEY_COLUMNS, "item_description").withColumns(
        year_month_columns()
    )


def with_business_keys(
    sales_df: DataFrame, keys: Sequence[str] = HASH_KEYS
) -> DataFrame:
    """Add the requested hash columns, by default the four Data Vault keys and the hashdiff of the amounts."""
    return sales_df.withColumns({name: _business_keys()[name] for name in keys})


def gathered_by_month(clean: DataFrame) -> DataFrame:
    """Rebalance clean rows by month and sort each partition by month, supplier and item.

    Hash keys make up most of a row and do not compress, so they are recomputed after the shuffle and sort.
    """
    rebalanced_df = clean.drop(*HASH_KEYS).hint("rebalance", "period_date")
    sorted_df = rebalanced_df.sortWithinPartitions(*MONTH_ITEM_KEYS)
    return with_business_keys(sorted_df).select(*clean.columns)


def with_audit_columns(df: DataFrame, audit: Audit) -> DataFrame:
    """Add the load timestamp and record source to every row."""
    load_timestamp = F.lit(audit.load_dttm.isoformat()).cast("timestamp_ntz")
    return df.withColumns(
        {"load_dttm": load_timestamp, "record_source": F.lit(audit.record_source)}
    )


def build_clean_sales(
    raw_df: DataFrame,
    audit: Audit | None = None,
    order_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Build the typed, deduplicated sales table with hash keys and audit columns, in a single shuffle.

    Keys are hashed after the shuffle, so they never cross the network and are pruned when unused.
    ``order_by`` names the columns that define the delivery order, and ``cluster_by`` those to cluster the output by.
    """
    sales_df = deduplicate_sales(parse_and_fill_lines(raw_df), order_by, cluster_by)
    return with_audit_columns(with_business_keys(sales_df), audit or Audit()).select(
        *CLEAN_COLUMNS
    )
