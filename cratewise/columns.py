"""Column name constants shared across jobs."""

PERIOD_FIELDS = ("calendar_year", "cal_month_num")
LABEL_COLUMNS = ("supplier", "item_code", "item_description", "item_type")
AMOUNT_COLUMNS = ("rtl_sales", "rtl_transfers", "whs_sales")

# The nine source fields of a sales line, all ingested as strings.
SOURCE_FIELDS = (*PERIOD_FIELDS, *LABEL_COLUMNS, *AMOUNT_COLUMNS)

# Deduplication key for typed sales lines. The description is excluded
# because the source can relabel an item without changing the sale.
SALE_KEY_COLUMNS = (
    "period_date",
    "supplier",
    "item_code",
    "item_type",
    *AMOUNT_COLUMNS,
)

HASH_KEYS = (
    "period_hk",
    "supplier_hk",
    "product_hk",
    "sales_link_hk",
    "metrics_hashdiff",
)
AUDIT_COLUMNS = ("load_dttm", "record_source")
CLEAN_COLUMNS = (*SOURCE_FIELDS, "period_date", *HASH_KEYS, *AUDIT_COLUMNS)

PERIOD_COLUMNS = ("period_date", *PERIOD_FIELDS)

# Maps each total column to the line-level amount column it sums.
TOTAL_SOURCE_COLUMNS = {
    "retail_sales": "rtl_sales",
    "retail_transfers": "rtl_transfers",
    "warehouse_sales": "whs_sales",
}
# Partial sums for the same totals, left unrounded for further aggregation.
SUBTOTAL_COLUMNS = {name: f"{name}_subtotal" for name in TOTAL_SOURCE_COLUMNS}

SERIES_KEYS = ("item_type", "supplier_group")
SERIES_ROW_KEYS = ("period_date", *SERIES_KEYS)
TARGET_COLUMN = "retail_sales"
