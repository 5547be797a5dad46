"""DuckDB reference SQL for the exploration queries."""

from cratewise.queries.warehouse_sql import with_clean_cte

_DETAIL_COLUMNS = """period_date, supplier, item_code, item_description, item_type,
             rtl_sales, rtl_transfers, whs_sales, metrics_hashdiff"""
_IS_NEGATIVE = "rtl_sales < 0 OR rtl_transfers < 0 OR whs_sales < 0"
_OUTLIER_THRESHOLD = """(SELECT q3 + 1.5 * (q3 - q1)
             FROM (SELECT quantile_cont(rtl_sales, 0.25) AS q1, quantile_cont(rtl_sales, 0.75) AS q3 FROM clean))"""

UPPER_FENCE = with_clean_cte(f"SELECT {_OUTLIER_THRESHOLD} AS upper_fence")
NEGATIVE_ROWS = with_clean_cte(
    f"SELECT {_DETAIL_COLUMNS} FROM clean WHERE {_IS_NEGATIVE}"
)
IQR_OUTLIERS = with_clean_cte(
    f"SELECT {_DETAIL_COLUMNS}, {_OUTLIER_THRESHOLD} AS upper_fence FROM clean WHERE rtl_sales > {_OUTLIER_THRESHOLD} + 1e-9"
)

EDA_SUMMARY = with_clean_cte(f"""
    SELECT count(*) AS row_count, 17 AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean)) AS duplicate_rows,
           count(*) FILTER ({_IS_NEGATIVE}) AS negative_rows,
           count(*) FILTER (rtl_sales > {_OUTLIER_THRESHOLD} + 1e-9) AS outlier_rows
    FROM clean
    """)

CAPPED_MEASURES = with_clean_cte("""
    SELECT period_date, supplier, item_code, item_type, metrics_hashdiff, metric,
           least(amount, quantile_cont(amount, 0.99) OVER (PARTITION BY metric)) AS value
    FROM (UNPIVOT clean ON rtl_sales, rtl_transfers, whs_sales INTO NAME metric VALUE amount)
    """)

SALES_HISTOGRAM = f"""
WITH sales AS MATERIALIZED (SELECT value FROM ({CAPPED_MEASURES}) WHERE metric = 'rtl_sales'),
     bins AS (SELECT bin::INT AS bin, low + (high - low) * (bin - 1) / 40 AS bin_low,
                     low + (high - low) * bin / 40 AS bin_high, low = high AS flat
              FROM (SELECT min(value) AS low, max(value) AS high, unnest(range(1, 41)) AS bin FROM sales)
              WHERE low IS NOT NULL)
SELECT bin, bin_low, bin_high,
       (SELECT count(*) FROM sales
        WHERE if(flat, bin = 1, value >= bin_low - 1e-9 AND (bin = 40 OR value < bin_high - 1e-9))) AS row_count
FROM bins
"""

MEASURE_BOX_STATS = f"""
SELECT metric, count(*) AS row_count, q1, median, q3,
       least(q1, min(value) FILTER (NOT below)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT above)) AS whisker_high,
       count(*) FILTER (below) AS points_below, count(*) FILTER (above) AS points_above
FROM (SELECT metric, value, quantile_cont(value, 0.25) OVER m AS q1, quantile_cont(value, 0.5) OVER m AS median,
             quantile_cont(value, 0.75) OVER m AS q3,
             value < q1 - 1.5 * (q3 - q1) - 1e-9 AS below, value > q3 + 1.5 * (q3 - q1) + 1e-9 AS above
      FROM ({CAPPED_MEASURES}) WINDOW m AS (PARTITION BY metric))
GROUP BY metric, q1, median, q3
"""

EDA_SALES_TABLES = with_clean_cte("""
    SELECT 'month' AS section, *, row_number() OVER (ORDER BY label)::INT AS place, place <= 12 AS in_report
    FROM (SELECT strftime(period_date, '%Y-%m') AS label, round(fsum(rtl_sales), 6) AS rtl_sales FROM clean GROUP BY 1)
    UNION ALL
    SELECT 'item_type', *, row_number() OVER (ORDER BY rtl_sales DESC, label)::INT AS place, place <= 20
    FROM (SELECT item_type AS label, round(fsum(rtl_sales), 6) AS rtl_sales FROM clean GROUP BY 1)
    """)

TOP_SUPPLIERS = with_clean_cte("""
    SELECT row_number() OVER (ORDER BY retail_sales DESC, supplier)::INT AS place, *
    FROM (SELECT supplier, round(fsum(rtl_sales), 6) AS retail_sales FROM clean GROUP BY 1) QUALIFY place <= 15
    """)
