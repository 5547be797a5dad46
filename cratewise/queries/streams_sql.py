"""DuckDB SQL queries for the final output of streaming jobs that have no equivalent batch query."""

from cratewise.queries.cleaning_sql import parse_period_sql, cast_rows_sql
from cratewise.queries.exploration_sql import UPPER_FENCE
from cratewise.queries.series_sql import snap_to_zero_sql
from cratewise.queries.warehouse_sql import DM_ML_SALES

SERIES_LAGS = f"""
SELECT item_type, supplier, months_seen, next_period,
       sales[1] AS sales_lag_1, sales[2] AS sales_lag_2, sales[3] AS sales_lag_3,
       {snap_to_zero_sql("(sales[1] + sales[2] + sales[3]) / 3")} AS sales_rolling_mean_3
FROM (SELECT item_type, supplier, count(*) AS months_seen, (max(period_date) + INTERVAL 1 MONTH)::DATE AS next_period,
             list(retail_sales ORDER BY period_date DESC) AS sales
      FROM ({DM_ML_SALES}) GROUP BY 1, 2)
"""

DAILY_INTAKE = f"""
SELECT received_at::DATE AS received_day, count(*) AS raw_rows,
       count(*) FILTER (period_date IS NULL) AS invalid_period_rows,
       count(*) FILTER (received_at >= period_date + INTERVAL 2 MONTH) AS late_rows, min(period_date) AS oldest_period
FROM ({parse_period_sql("sales_raw")}) GROUP BY 1
"""

OUTLIER_ALERTS = f"""
SELECT * FROM (
    SELECT row_id, period_date, supplier, item_code, item_type, rtl_sales, rtl_transfers, whs_sales,
           coalesce(rtl_sales > ({UPPER_FENCE}) + 1e-9, false) AS is_outlier,
           least(rtl_sales, rtl_transfers, whs_sales) < 0 AS is_negative
    FROM ({cast_rows_sql("sales_update")}))
WHERE is_outlier OR is_negative
"""
