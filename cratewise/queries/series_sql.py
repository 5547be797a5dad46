"""DuckDB SQL queries for monthly time series and their features."""

from cratewise.learning.correlation import REPORTED_FEATURES
from cratewise.operators.series import FEATURE_TABLE_COLUMNS, HISTORY_COLUMNS
from cratewise.queries.warehouse_sql import (
    PERIOD_COLUMNS_SQL,
    PRODUCT_COUNT_SQL,
    SALES_AGGREGATES_SQL,
    with_clean_cte,
)

_SERIES_KEYS = "item_type, supplier_group"


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that replaces values of magnitude below 1e-9 with 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def pearson_sql(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, defaulting to 0 if either input is constant."""
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) ELSE 0 END"


def _panel_sql(supplier_group_expr: str) -> str:
    group_keys = (
        f"{PERIOD_COLUMNS_SQL}, item_type, {supplier_group_expr} AS supplier_group"
    )
    return with_clean_cte(
        f"SELECT {group_keys}, {SALES_AGGREGATES_SQL}, {PRODUCT_COUNT_SQL} FROM clean GROUP BY 1, 2, 3, 4, 5"
    )


def _history_features_sql(panel_query: str, series_keys: str = _SERIES_KEYS) -> str:
    share_denominator = "(abs(sales_lag_1) + abs(warehouse_sales_lag_1) + abs(retail_transfers_lag_1) + 1)"
    return f"""
    SELECT * EXCLUDE (mean, deviation),
           CASE WHEN sales_lag_3 IS NOT NULL THEN {snap_to_zero_sql("mean")} END AS sales_rolling_mean_3,
           CASE WHEN sales_lag_3 IS NOT NULL THEN {snap_to_zero_sql("deviation")} END AS sales_rolling_std_3,
           {snap_to_zero_sql("sales_lag_1 / nullif(sales_lag_2, 0) - 1")} AS sales_pct_change_1,
           {snap_to_zero_sql(f"warehouse_sales_lag_1 / {share_denominator}")} AS warehouse_share_lag_1,
           {snap_to_zero_sql(f"retail_transfers_lag_1 / {share_denominator}")} AS transfer_share_lag_1
    FROM (SELECT *, lag(retail_sales, 1) OVER w AS sales_lag_1, lag(retail_sales, 2) OVER w AS sales_lag_2,
                 lag(retail_sales, 3) OVER w AS sales_lag_3, lag(warehouse_sales) OVER w AS warehouse_sales_lag_1,
                 lag(retail_transfers) OVER w AS retail_transfers_lag_1,
                 lag(source_rows::DOUBLE) OVER w AS source_rows_lag_1,
                 lag(products_count::DOUBLE) OVER w AS products_count_lag_1,
                 avg(retail_sales) OVER earlier AS mean, stddev_samp(retail_sales) OVER earlier AS deviation
          FROM ({panel_query})
          WINDOW w AS (PARTITION BY {series_keys} ORDER BY period_date),
                 earlier AS (PARTITION BY {series_keys} ORDER BY period_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
    """


def _complete_history_sql(panel_query: str, series_keys: str = _SERIES_KEYS) -> str:
    return f"""SELECT * REPLACE (coalesce(sales_pct_change_1, 0) AS sales_pct_change_1)
               FROM ({_history_features_sql(panel_query, series_keys)}) WHERE sales_lag_3 IS NOT NULL"""


def _feature_table_sql(panel_query: str) -> str:
    return f"""
    SELECT {", ".join(FEATURE_TABLE_COLUMNS)}
    FROM (SELECT *, quarter(period_date)::INT AS quarter, {snap_to_zero_sql("sin(2 * pi() * cal_month_num / 12)")} AS month_sin,
                 {snap_to_zero_sql("cos(2 * pi() * cal_month_num / 12)")} AS month_cos
          FROM ({_complete_history_sql(panel_query)}))
    """


MONTHLY_PANEL = _panel_sql(
    """CASE WHEN supplier IN (SELECT supplier FROM clean GROUP BY 1 ORDER BY round(fsum(rtl_sales), 6) DESC, 1 LIMIT 20)
            THEN supplier ELSE 'OTHER' END"""
)
SUPPLIER_GROUPS = with_clean_cte("""
    SELECT *, if(row_number() OVER (ORDER BY retail_sales DESC, supplier) <= 20, supplier, 'OTHER') AS supplier_group
    FROM (SELECT supplier, round(fsum(rtl_sales), 6) AS retail_sales FROM clean GROUP BY 1)
    """)
LAG_FEATURES = f"SELECT period_date, {_SERIES_KEYS}, retail_sales, {', '.join(HISTORY_COLUMNS)} FROM ({_history_features_sql(MONTHLY_PANEL)})"
TOP_SUPPLIER_FEATURES = _feature_table_sql(MONTHLY_PANEL)
SUPPLIER_SERIES_FEATURES = _feature_table_sql(_panel_sql("supplier"))
FEATURE_ROWS_BY_TYPE = f"SELECT item_type, count(*) AS feature_rows FROM ({TOP_SUPPLIER_FEATURES}) GROUP BY 1"

_ITEM_PANEL = with_clean_cte(
    f"SELECT period_date, item_code, {SALES_AGGREGATES_SQL}, {PRODUCT_COUNT_SQL} FROM clean GROUP BY ALL"
)
ITEM_SERIES_FEATURES = f"""
SELECT period_date, item_code, retail_sales, retail_transfers, warehouse_sales, source_rows,
       {", ".join(name for name in HISTORY_COLUMNS if name != "products_count_lag_1")}
FROM ({_complete_history_sql(_ITEM_PANEL, "item_code")})
"""

# Append a placeholder row to every series with at least six months of data, to compute its next-month features.
_EXTENDED_PANEL = f"""
WITH panel AS MATERIALIZED ({MONTHLY_PANEL})
SELECT * FROM panel
UNION ALL BY NAME
SELECT *, year(period_date)::INT AS calendar_year, month(period_date)::INT AS cal_month_num
FROM (SELECT {_SERIES_KEYS}, arg_max(source_rows, period_date) AS source_rows,
             arg_max(products_count, period_date) AS products_count,
             (max(period_date) + INTERVAL 1 MONTH)::DATE AS period_date
      FROM panel GROUP BY {_SERIES_KEYS} HAVING count(*) >= 6)
"""
NEXT_MONTH_FEATURES = (
    f"SELECT * FROM ({_feature_table_sql(_EXTENDED_PANEL)}) WHERE retail_sales IS NULL"
)

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    UNPIVOT ({TOP_SUPPLIER_FEATURES}) ON {", ".join(REPORTED_FEATURES)} INTO NAME feature VALUE value)
SELECT a.feature AS feature_a, b.feature AS feature_b, {pearson_sql("a.value", "b.value")} AS correlation
FROM cells a JOIN cells b USING (period_date, {_SERIES_KEYS}) GROUP BY 1, 2
"""
