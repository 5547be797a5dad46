"""DuckDB reference SQL for the cleaning queries, run against views named after the inbox tables."""

from cratewise.columns import CLEAN_COLUMNS, SOURCE_FIELDS

SOURCE_FIELDS_SQL = ", ".join(SOURCE_FIELDS)

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from a string."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite number, yielding null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim_sql(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') AND isfinite({value}) THEN {value} + 0 END"


def _hash_key_sql(*parts: str) -> str:
    # DuckDB uppercases one character at a time, so the sharp s must be replaced with "SS" explicitly.
    return f"left(sha256(upper(replace(concat_ws('|', {', '.join(parts)}), chr(223), 'SS'))), 32)"


def parse_period_sql(relation: str) -> str:
    """Return SQL that adds ``period_date`` to raw rows, set to null if the period is invalid."""
    return f"""
    SELECT * EXCLUDE (y, m),
           CASE WHEN y BETWEEN 1 AND 9999 AND y = floor(y) AND m BETWEEN 1 AND 12 AND m = floor(m)
                THEN make_date(y::INT, m::INT, 1) END AS period_date
    FROM (SELECT *, {number("calendar_year")} AS y, {number("cal_month_num")} AS m FROM {relation})
    """


def cast_rows_sql(relation: str) -> str:
    """Return SQL that casts raw rows to the typed schema. The input must have a ``row_id`` column."""
    return f"""
    SELECT row_id, year(period_date)::INT AS calendar_year, month(period_date)::INT AS cal_month_num,
           coalesce(nullif({trim_sql("supplier")}, ''), 'UNKNOWN_SUPPLIER') AS supplier,
           coalesce(nullif({trim_sql("item_code")}, ''), 'UNKNOWN_ITEM') AS item_code,
           coalesce(nullif({trim_sql("item_description")}, ''), 'UNKNOWN_DESCRIPTION') AS item_description,
           coalesce(nullif({trim_sql("item_type")}, ''), 'UNKNOWN_TYPE') AS item_type,
           coalesce(nullif({number("rtl_sales")}, 0), 0) AS rtl_sales,
           coalesce(nullif({number("rtl_transfers")}, 0), 0) AS rtl_transfers,
           coalesce(nullif({number("whs_sales")}, 0), 0) AS whs_sales,
           period_date
    FROM ({parse_period_sql(relation)}) WHERE period_date IS NOT NULL
    """


def clean_rows_sql(relation: str) -> str:
    """Return SQL that cleans and deduplicates raw rows, omitting the audit columns, which vary between runs."""
    return f"""
    SELECT * EXCLUDE (row_id),
           {_hash_key_sql("'PERIOD'", "calendar_year", "cal_month_num")} AS period_hk,
           {_hash_key_sql("'SUPPLIER'", "supplier")} AS supplier_hk,
           {_hash_key_sql("'PRODUCT'", "item_code", "item_description")} AS product_hk,
           {_hash_key_sql("'SALE'", "calendar_year", "cal_month_num", "supplier", "item_code", "item_type")} AS sales_link_hk,
           {_hash_key_sql("rtl_sales", "rtl_transfers", "whs_sales")} AS metrics_hashdiff
    FROM ({cast_rows_sql(relation)})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY period_date, supplier, item_code, item_type, rtl_sales, rtl_transfers, whs_sales ORDER BY row_id)
    """


TYPED_SALES = cast_rows_sql("sales_raw")
CLEAN_SALES = clean_rows_sql("sales_raw")
CLEAN_DELIVERY = clean_rows_sql("sales_update")

CLEANING_SUMMARY = f"""
WITH lines AS (SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in SOURCE_FIELDS)} FROM sales_raw)
SELECT raw_rows, clean_rows, raw_rows - distinct_rows AS raw_duplicates, null_period_rows,
       raw_rows - typed_rows AS invalid_period_rows, typed_rows - clean_rows AS removed_repeats
FROM (SELECT count(*) AS raw_rows,
             count(*) FILTER (calendar_year IS NULL OR cal_month_num IS NULL) AS null_period_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM lines)) AS distinct_rows,
             (SELECT count(*) FROM ({TYPED_SALES})) AS typed_rows,
             (SELECT count(*) FROM ({CLEAN_SALES})) AS clean_rows
      FROM lines)
"""


def _null_counts_sql(stage: str, table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS row_count,
                   count(*) FILTER (coalesce({name}::VARCHAR, '') = '') AS null_count FROM {table}"""
        for name in columns
    )


NULL_PROFILE = f"""
WITH clean AS MATERIALIZED (SELECT *, 'any time' AS load_dttm, 'any source' AS record_source FROM ({CLEAN_SALES}))
{_null_counts_sql("raw", "sales_raw", SOURCE_FIELDS)} UNION ALL {_null_counts_sql("clean", "clean", CLEAN_COLUMNS)}
"""
