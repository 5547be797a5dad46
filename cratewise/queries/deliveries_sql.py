"""DuckDB reference SQL for the results of applying an incremental delivery."""

from cratewise.queries.cleaning_sql import CLEAN_DELIVERY, CLEAN_SALES
from cratewise.queries.warehouse_sql import (
    BALANCED_TOTALS,
    MART_TOTALS,
    MARTS,
    VAULT_QUERIES,
    with_clean_cte,
)

_BASE_AND_DELIVERY_CTES = f"WITH base AS MATERIALIZED ({CLEAN_SALES}), delivery AS MATERIALIZED ({CLEAN_DELIVERY})"

MERGED_SALES = f"""
{_BASE_AND_DELIVERY_CTES}
SELECT *, 'base' AS origin FROM base WHERE period_date NOT IN (SELECT period_date FROM delivery)
UNION ALL SELECT *, 'update' FROM delivery
"""

MERGED_SUPPLIER_MART = with_clean_cte(MARTS["mart.dm_supplier_sales"], MERGED_SALES)
MERGED_RECONCILIATION = with_clean_cte(BALANCED_TOTALS, MERGED_SALES)

MART_TOTALS_AROUND_A_REBUILD = f"""
SELECT 'stopped' AS moment, * FROM ({with_clean_cte(MART_TOTALS)})
UNION ALL SELECT 'finished', * FROM ({with_clean_cte(MART_TOTALS, MERGED_SALES)})
"""


def _metric_versions_sql(relation: str) -> str:
    return f"""(SELECT sales_link_hk, period_date, list_sort(list(metrics_hashdiff)) AS hashes,
                       round(fsum(rtl_sales), 6) AS sales
                FROM (SELECT DISTINCT sales_link_hk, period_date, metrics_hashdiff, rtl_sales FROM {relation})
                GROUP BY 1, 2)"""


METRIC_CHANGES = f"""
{_BASE_AND_DELIVERY_CTES}
SELECT sales_link_hk, period_date,
       CASE WHEN earlier.hashes IS NULL THEN 'new' WHEN later.hashes IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       earlier.sales AS old_rtl_sales, later.sales AS new_rtl_sales
FROM {_metric_versions_sql("base WHERE period_date IN (SELECT period_date FROM delivery)")} earlier
FULL JOIN {_metric_versions_sql("delivery")} later USING (sales_link_hk, period_date)
WHERE earlier.hashes IS DISTINCT FROM later.hashes
"""

VAULT_GROWTH = _BASE_AND_DELIVERY_CTES + " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, rows_before, rows_after - rows_before AS rows_inserted, rows_after
    FROM (SELECT (SELECT count(*) FROM ({with_clean_cte(query, "FROM base")})) AS rows_before,
                 (SELECT count(*) FROM ({with_clean_cte(query, "FROM base UNION ALL FROM delivery")})) AS rows_after)
    """ for name, query in VAULT_QUERIES.items())
