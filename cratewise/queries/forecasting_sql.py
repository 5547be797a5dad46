"""DuckDB reference SQL for feature screening, train/test splitting, imputation, encoding and baseline metrics."""

from collections.abc import Sequence

from cratewise.columns import (
    AMOUNT_COLUMNS,
    CLEAN_COLUMNS,
    SERIES_KEYS,
    SERIES_ROW_KEYS,
)
from cratewise.operators.series import FEATURE_TABLE_COLUMNS
from cratewise.queries.cleaning_sql import (
    CLEAN_SALES,
    parse_period_sql,
    number,
    trim_sql,
)
from cratewise.queries.series_sql import SUPPLIER_SERIES_FEATURES, TOP_SUPPLIER_FEATURES


def screen_columns_sql(
    query: str, columns: Sequence[str] = FEATURE_TABLE_COLUMNS
) -> str:
    """Return SQL that reports whether each column of a query passes feature screening and, if not, why."""
    profiles_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, avg(({name} IS NULL)::INT) AS null_share, count(DISTINCT {name}) AS kinds,
                   typeof(min({name})) = 'VARCHAR' AS is_text FROM screened"""
        for name in columns
    )
    return f"""
    WITH screened AS MATERIALIZED ({query})
    SELECT feature,
           CASE WHEN feature = 'period_date' THEN 'date'
                WHEN feature IN ('retail_sales', 'rtl_sales', 'retail_sales_current', 'retail_transfers',
                                 'warehouse_sales', 'source_rows', 'products_count') THEN 'leakage'
                WHEN feature IN ('item_description', 'item_code', 'supplier') THEN 'raw_text'
                WHEN regexp_matches(lower(feature), '_hk|hash|record_source|load_dttm') THEN 'technical'
                WHEN null_share > 0.4 THEN 'missing'
                WHEN kinds <= 1 THEN 'constant'
                WHEN is_text AND kinds > 40 THEN 'high_cardinality' END AS reason,
           reason IS NULL AS kept
    FROM ({profiles_sql})
    """


def split(query: str) -> str:
    """Return SQL that adds a train/test ``split`` column to a query's rows."""
    return f"""
    SELECT * EXCLUDE (month_no),
           if(month_no <= if(max(month_no) OVER () > 4, max(month_no) OVER () - 4, max(month_no) OVER () // 2),
              'train', 'test') AS split
    FROM (SELECT *, dense_rank() OVER (ORDER BY period_date) AS month_no FROM ({query}))
    """


def slots(features_sql: str) -> str:
    """Return SQL with one row per feature row and vector slot, including zeros, with retail sales as ``target``."""
    base_columns = (
        "period_date, item_type, supplier_group, split, retail_sales AS target"
    )
    numeric_queries = [
        f"SELECT {base_columns}, '{name}' AS slot, '{name}' AS feature, {name}::DOUBLE AS value FROM features"
        for name in FEATURE_TABLE_COLUMNS
        if name not in SERIES_ROW_KEYS
    ]
    one_hot_queries = [
        f"""SELECT {base_columns}, '{name}=' || category, '{name}', ({name} = category)::DOUBLE
            FROM (SELECT *, unnest((SELECT list(DISTINCT {name}) FROM features WHERE split = 'train')) AS category
                  FROM features)"""
        for name in SERIES_KEYS
    ]
    return f"""
    WITH features AS MATERIALIZED ({split(features_sql)})
    SELECT * FROM ({" UNION ALL ".join(numeric_queries + one_hot_queries)})
    WHERE feature IN (SELECT feature FROM ({screen_columns_sql("FROM features")}) WHERE kept)
    """


_CLEAN_SALES_WITH_AUDIT = f"SELECT *, 'any time' AS load_dttm, 'any source' AS record_source FROM ({CLEAN_SALES})"
FEATURE_SCREENING = f"""
SELECT 'feature_table' AS input_name, * FROM ({screen_columns_sql(TOP_SUPPLIER_FEATURES)})
UNION ALL SELECT 'supplier_series_features', * FROM ({screen_columns_sql(SUPPLIER_SERIES_FEATURES)})
UNION ALL SELECT 'clean_sales', * FROM ({screen_columns_sql(_CLEAN_SALES_WITH_AUDIT, CLEAN_COLUMNS)})
"""

TEMPORAL_SPLIT = split(
    f"SELECT period_date, item_type, supplier_group, retail_sales FROM ({TOP_SUPPLIER_FEATURES})"
)

_ROWS_WITH_NULLS = f"""
SELECT row_id, period_date, nullif({trim_sql("item_type")}, '') AS item_type,
       {", ".join(f"{number(name)} AS {name}" for name in AMOUNT_COLUMNS)}
FROM ({parse_period_sql("sales_raw")}) WHERE period_date IS NOT NULL
"""
IMPUTED_LINES = f"""
WITH lines AS MATERIALIZED ({split(_ROWS_WITH_NULLS)}), train AS (FROM lines WHERE split = 'train')
SELECT row_id, split,
       coalesce(item_type, (SELECT item_type FROM train WHERE item_type IS NOT NULL
                            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS item_type,
       {", ".join(f"coalesce({name}, (SELECT median({name}) FROM train)) AS {name}" for name in AMOUNT_COLUMNS)},
       {" + ".join(f"(lines.{name} IS NULL)::INT" for name in ("item_type", *AMOUNT_COLUMNS))} AS missing_count
FROM lines
"""

ENCODED_FEATURES = f"SELECT * EXCLUDE (target) FROM ({slots(TOP_SUPPLIER_FEATURES)}) WHERE slot = feature OR value = 1"

BASELINE_METRICS = f"""
SELECT *, sum(if(split = 'train', r2, -r2)) OVER (PARTITION BY series_set) AS r2_gap, r2_gap > 0.15 AS overfit
FROM (SELECT series_set, split, count(*) AS row_count, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
             CASE WHEN min(retail_sales) < max(retail_sales) THEN 1 - avg(error * error) / var_pop(retail_sales)
                  ELSE (max(abs(error)) = 0)::DOUBLE END AS r2
      FROM (SELECT *, retail_sales - sales_rolling_mean_3 AS error
            FROM (SELECT 'top20' AS series_set, * FROM ({split(TOP_SUPPLIER_FEATURES)})
                  UNION ALL SELECT 'all', * FROM ({split(SUPPLIER_SERIES_FEATURES)})))
      GROUP BY series_set, split)
"""
