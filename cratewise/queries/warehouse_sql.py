"""DuckDB SQL queries for the Data Vault and the data marts. Vault tables omit their audit columns."""

from cratewise.queries.cleaning_sql import CLEAN_SALES

PERIOD_COLUMNS_SQL = "period_date, calendar_year, cal_month_num"
SALES_AGGREGATES_SQL = """round(fsum(rtl_sales), 6) AS retail_sales, round(fsum(rtl_transfers), 6) AS retail_transfers,
          round(fsum(whs_sales), 6) AS warehouse_sales, count(*) AS source_rows"""
PRODUCT_COUNT_SQL = "count(DISTINCT item_code) AS products_count"

# Queries keyed by table name. Each reads from a relation named ``clean``.
VAULT_QUERIES = {
    "dv.hub_period": "SELECT DISTINCT period_hk, calendar_year, cal_month_num, period_date FROM clean",
    "dv.hub_supplier": "SELECT DISTINCT supplier_hk, supplier FROM clean",
    "dv.hub_product": "SELECT DISTINCT product_hk, item_code FROM clean",
    "dv.link_sales": "SELECT DISTINCT sales_link_hk, period_hk, supplier_hk, product_hk FROM clean",
    "dv.sat_product": "SELECT DISTINCT product_hk, item_description, item_type FROM clean",
    "dv.sat_sales_metrics": (
        "SELECT DISTINCT sales_link_hk, rtl_sales, rtl_transfers, whs_sales, metrics_hashdiff FROM clean"
    ),
}
MARTS = {
    "mart.dm_monthly_sales": (
        f"SELECT {PERIOD_COLUMNS_SQL}, {SALES_AGGREGATES_SQL}, count(DISTINCT supplier) AS suppliers_count, {PRODUCT_COUNT_SQL} FROM clean GROUP BY ALL"
    ),
    "mart.dm_item_type_sales": f"SELECT {PERIOD_COLUMNS_SQL}, item_type, {SALES_AGGREGATES_SQL} FROM clean GROUP BY ALL",
    "mart.dm_supplier_sales": f"SELECT supplier, {SALES_AGGREGATES_SQL}, {PRODUCT_COUNT_SQL} FROM clean GROUP BY ALL",
    "mart.dm_ml_sales": f"SELECT {PERIOD_COLUMNS_SQL}, supplier, item_type, {SALES_AGGREGATES_SQL} FROM clean GROUP BY ALL",
}


def with_clean_cte(query: str, clean_query: str = CLEAN_SALES) -> str:
    """Wrap a query with the ``clean`` CTE that it reads from."""
    return f"WITH clean AS MATERIALIZED ({clean_query}) SELECT * FROM ({query})"


def _aggregate_per_table_sql(aggregates: str, table_queries: dict[str, str]) -> str:
    selects = (
        f"SELECT '{name}' AS table_name, {aggregates} FROM ({query})"
        for name, query in table_queries.items()
    )
    return " UNION ALL ".join(selects)


HUB_PERIOD = with_clean_cte(VAULT_QUERIES["dv.hub_period"])
HUB_SUPPLIER = with_clean_cte(VAULT_QUERIES["dv.hub_supplier"])
HUB_PRODUCT = with_clean_cte(VAULT_QUERIES["dv.hub_product"])
LINK_SALES = with_clean_cte(VAULT_QUERIES["dv.link_sales"])
SAT_PRODUCT = with_clean_cte(VAULT_QUERIES["dv.sat_product"])
SAT_SALES_METRICS = with_clean_cte(VAULT_QUERIES["dv.sat_sales_metrics"])

DM_MONTHLY_SALES = with_clean_cte(MARTS["mart.dm_monthly_sales"])
DM_ITEM_TYPE_SALES = with_clean_cte(MARTS["mart.dm_item_type_sales"])
DM_SUPPLIER_SALES = with_clean_cte(MARTS["mart.dm_supplier_sales"])
DM_ML_SALES = with_clean_cte(MARTS["mart.dm_ml_sales"])

WAREHOUSE_ROW_COUNTS = with_clean_cte(
    _aggregate_per_table_sql(
        "count(*) AS row_count", {"raw.sales_raw": "FROM clean", **VAULT_QUERIES}
    )
)
MART_ROW_COUNTS = with_clean_cte(
    _aggregate_per_table_sql("count(*) AS row_count", MARTS)
)

_PUBLISHED_AGGREGATES = "count(*) AS row_count, sum(source_rows)::BIGINT AS source_rows, fsum(retail_sales) AS retail_sales"
PUBLISHED_MART_TOTALS = with_clean_cte(
    _aggregate_per_table_sql(_PUBLISHED_AGGREGATES, MARTS)
)

_TOTAL_AGGREGATES = """sum(source_rows)::BIGINT AS source_rows, fsum(retail_sales) AS retail_sales,
             fsum(retail_transfers) AS retail_transfers, fsum(warehouse_sales) AS warehouse_sales"""
MART_TOTALS = _aggregate_per_table_sql(
    f"count(*) AS row_count, {_TOTAL_AGGREGATES}", MARTS
)
BALANCED_TOTALS = _aggregate_per_table_sql(
    f"{_TOTAL_AGGREGATES}, true AS balanced",
    {"raw.sales_raw": f"SELECT {SALES_AGGREGATES_SQL} FROM clean", **MARTS},
)
MART_RECONCILIATION = with_clean_cte(BALANCED_TOTALS)

VAULT_KEY_CONFLICTS = with_clean_cte(
    f"""SELECT table_name, hash_key, count(*) AS row_count FROM ({_aggregate_per_table_sql("#1 AS hash_key", VAULT_QUERIES)})
        GROUP BY ALL HAVING count(*) > 1"""
)

MART_FROM_VAULT = with_clean_cte(f"""
    SELECT * RENAME (source_rows AS metric_rows) FROM (
        SELECT period_date, supplier_hk, supplier, {SALES_AGGREGATES_SQL}
        FROM (SELECT DISTINCT period_date, supplier_hk, sales_link_hk FROM clean)
        JOIN ({VAULT_QUERIES["dv.sat_sales_metrics"]}) USING (sales_link_hk)
        JOIN (SELECT supplier_hk, min(supplier) AS supplier FROM clean GROUP BY ALL) USING (supplier_hk)
        GROUP BY ALL)
    """)
