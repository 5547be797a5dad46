"""Queries that ingest sales from source API responses and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise import tables
from cratewise.operators.sampling import balanced_extract, month_coverage
from cratewise.plans import extraction, staging, warehouse
from cratewise.settings import DEFAULTS, Audit
from cratewise.sources import csv_batches, replies
from cratewise.sources.inbox import Inbox
from cratewise.sources.lake import Lake


def extract_column_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Land the source's latest valid column metadata as JSON and return it flattened."""
    return extraction.land_column_metadata(
        Lake.scratch(spark), Inbox(spark, folder).metadata_replies()
    )


def extract_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Land sales in the raw zone from the latest valid response to each request."""
    return extraction.land_sales(
        Lake.scratch(spark), Inbox(spark, folder).sales_replies()
    )


def reply_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the outcome of each saved response and whether its request still needs a retry."""
    return replies.audit_replies(Inbox(spark, folder).sales_replies())


def replies_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load saved responses through the raw, staging, vault and mart layers, and return the finest-grained mart."""
    inbox = Inbox(spark, folder)
    lake = Lake.scratch(spark)
    extraction.land_column_metadata(lake, inbox.metadata_replies())
    staging.stage_lines(
        lake,
        extraction.land_sales(lake, inbox.sales_replies()),
        Audit(),
        replies.REPLY_ORDER,
    )
    warehouse.load_warehouse(lake)
    warehouse.build_marts(lake, export=False)
    return lake.read(tables.SUPPLIER_TYPE_MART)


def import_csv_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all delivered CSV files into one raw table, matching columns by name."""
    return csv_batches.read_records(Inbox(spark, folder).csv_files())


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the required columns missing from each delivered CSV file."""
    return csv_batches.check_headers(Inbox(spark, folder).table("csv_batches"))


def clean_csv_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging table from the delivered CSV files that have all required columns."""
    return staging.stage_csv_files(
        Lake.scratch(spark), Inbox(spark, folder).csv_files(), Audit(staging.CSV_SOURCE)
    )


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows for each available month from the start year onward."""
    return month_coverage(Inbox(spark, folder).sales(), DEFAULTS.start_year)


def period_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a balanced sample: the first N raw rows of each month in alphabetical order."""
    return balanced_extract(
        Inbox(spark, folder).sales(), DEFAULTS.start_year, DEFAULTS.rows_per_period
    )
