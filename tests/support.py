"""Helpers for building test data and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cratewise.columns import AUDIT_COLUMNS, SOURCE_FIELDS
from cratewise.queries.catalog import Query
from cratewise.runtime import create_literal_df
from cratewise.streaming.feed import FEED_SCHEMA

DEFAULT_RAW_ROW = {
    "calendar_year": "2020",
    "cal_month_num": "1",
    "supplier": "Supplier A",
    "item_code": "100",
    "item_description": "Item A",
    "item_type": "WINE",
    "rtl_sales": "10.5",
    "rtl_transfers": "2",
    "whs_sales": "5",
    "received_at": datetime(2020, 2, 3),
}

REPLY_SCHEMA = (
    "reply_id bigint, request_id bigint, request_year int, request_month int, "
    "fetched_at timestamp_ntz, http_status int, body_text string"
)

FACT_SCHEMA = (
    "period_date date, supplier string, item_code string, item_type string, "
    "rtl_sales double, rtl_transfers double, whs_sales double"
)


class SimulatedFailure(Exception):
    """Exception used for fault injection in tests."""

    @classmethod
    def strike(cls, *_) -> None:
        raise cls


def make_raw_lines(
    spark: SparkSession, overrides: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Build a raw sales DataFrame with one row per dict of overrides to ``DEFAULT_RAW_ROW``."""
    records = (
        {"row_id": row_id, **DEFAULT_RAW_ROW, **override}
        for row_id, override in enumerate(overrides, first_id)
    )
    columns = ("row_id", *SOURCE_FIELDS, "received_at")
    return create_literal_df(
        spark, [[record[name] for name in columns] for record in records], FEED_SCHEMA
    )


def month(number: int) -> date:
    """Return the first day of the given month, where month 1 is January 2020."""
    return date(2020 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_sale_row(
    month_number,
    retail,
    supplier="A",
    item_type="WINE",
    item_code="1",
    transfers=0,
    warehouse=0,
) -> tuple:
    """Build one input row for ``make_facts_df``."""
    return (
        month(month_number),
        supplier,
        item_code,
        item_type,
        float(retail),
        float(transfers),
        float(warehouse),
    )


def make_facts_df(spark: SparkSession, sales: Iterable[tuple]) -> DataFrame:
    """Build a cleaned sales DataFrame without descriptions or hash keys."""
    return create_literal_df(spark, sales, FACT_SCHEMA)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    collected = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_key(
    df: DataFrame, key_column: str, value_column: str | None = None
) -> dict:
    """Collect rows, or the values of one column, into a dict keyed by a unique column."""
    collected = df.collect()
    by_key = {
        row[key_column]: row[value_column] if value_column else row for row in collected
    }
    assert len(by_key) == len(collected), f"{key_column} is not unique"
    return by_key


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time in nanoseconds of every file under ``folder``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def answers(
    spark: SparkSession, folder: str | Path, queries: Iterable[Query]
) -> Iterator[Callable[[Query], pa.Table]]:
    """Run queries concurrently, since planning dominates on small inputs. Yield a function to get a query's result."""

    def run_query(query: Query) -> pa.Table:
        return query(spark, str(folder)).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the folder's Parquet tables."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(
    table: pa.Table, exact_columns: Sequence[str], float_columns: Sequence[str]
) -> pa.Table:
    return table.sort_by(
        [(name, "ascending") for name in (*exact_columns, *float_columns)]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance.

    Audit columns vary between runs. Those missing from the expected table are only checked for nulls.
    """
    audit_columns = [
        name
        for name in AUDIT_COLUMNS
        if name in actual.column_names and name not in expected.column_names
    ]
    assert not any(actual[name].null_count for name in audit_columns)
    actual = actual.drop_columns(audit_columns)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual, expected = _sort_table(actual, exact_columns, float_columns), _sort_table(
        expected, exact_columns, float_columns
    )
    for name in exact_columns:
        np.testing.assert_array_equal(
            actual[name].to_numpy(), expected[name].to_numpy(), err_msg=name
        )
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
