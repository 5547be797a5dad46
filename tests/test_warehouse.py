import csv
from pathlib import Path

import pytest
from cratewise.operators import vault
from cratewise.operators.cleaning import build_clean_sales
from cratewise.runtime import materialize
from tests.support import collect_by_key, month, make_raw_lines, rows

# One sale, a supplier case variant, a correction with a different description, and an exact duplicate.
LINES_WITH_DUPLICATES = [
    {},
    {"supplier": "SUPPLIER A"},
    {"rtl_sales": "-0.5", "item_description": "Item A, new label"},
    {},
]


@pytest.fixture(scope="module")
def tangled_vault(spark):
    clean_df = materialize(
        build_clean_sales(make_raw_lines(spark, LINES_WITH_DUPLICATES))
    )
    return {
        table_name: vault.build_vault_rows(clean_df, table_name)
        for table_name in vault.VAULT_TABLE_COLUMNS
    }


def test_key_conflicts_report_duplicate_keys(tangled_vault):
    conflicts = collect_by_key(
        vault.find_key_conflicts(tangled_vault), "table_name", "row_count"
    )
    assert conflicts == {
        "dv.hub_supplier": 2,
        "dv.link_sales": 2,
        "dv.sat_sales_metrics": 2,
    }


def test_vault_report_does_not_double_count_amounts(tangled_vault):
    report_df = vault.aggregate_monthly_supplier_sales(tangled_vault).drop(
        "supplier_hk"
    )
    assert rows(report_df) == [(month(1), "SUPPLIER A", 10, 4, 10, 2)]
