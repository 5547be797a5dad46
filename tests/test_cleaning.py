import math
from datetime import date, datetime

import pytest
from cratewise.columns import CLEAN_COLUMNS, HASH_KEYS
from cratewise.operators.cleaning import build_clean_sales, parse_and_fill_lines
from cratewise.operators.profiling import build_cleaning_summary, count_nulls
from cratewise.settings import Audit
from tests.sample_inbox import EDGE_CASE_ROWS
from tests.support import collect_by_key, make_raw_lines, rows

AUDIT = Audit("test", datetime(2021, 3, 4, 5, 6, 7, 891011))


def make_cleaned_lines(spark, overrides):
    return build_clean_sales(make_raw_lines(spark, overrides), AUDIT, ["row_id"])


def test_removes_duplicates_and_computes_expected_hash_keys(spark):
    blank_supplier = {
        "cal_month_num": "2",
        "supplier": "",
        "item_code": "101",
        "item_description": "Item B",
    }
    amounts = {
        "item_type": "BEER",
        "rtl_sales": "7",
        "rtl_transfers": "1",
        "whs_sales": "3",
    }
    clean_df = make_cleaned_lines(spark, [{}, {}, blank_supplier | amounts])
    assert tuple(clean_df.columns) == CLEAN_COLUMNS

    january, february = clean_df.orderBy("period_date").collect()
    assert [january[name] for name in HASH_KEYS] == [
        "3c347d3c11ce5b23ef09eca432241dd6",
        "cf435b38daaa1c17ed82f93f20373897",
        "3aaf9a305857efb8883df7dba9b0506d",
        "a99e85887f356dfe85201b46505cb1f0",
        "e9fbc045c4c2b9fb433007fadc9eafc1",
    ]
    assert (february.supplier, february.rtl_sales) == ("UNKNOWN_SUPPLIER", 7.0)
    assert february.sales_link_hk == "ee41a6385ed30cbb188ca60464a0884f"
    assert (february.load_dttm, february.record_source) == (AUDIT.load_dttm, "test")


def test_period_requires_integer_year_and_month_in_range(spark):
    valid = [("2020.0", "03"), (" +2020\n", "3e0"), ("1", "1"), ("9999", "12")]
    invalid = [
        (None, "1"),
        ("", "1"),
        ("x", "1"),
        ("0", "1"),
        ("10000", "1"),
        ("2020.5", "1"),
        ("1e300", "1"),
    ]
    invalid += [
        ("2020", None),
        ("2020", "0"),
        ("2020", "13"),
        ("2020", "1.5"),
        ("2020", "-1"),
        ("2020", "NaN"),
    ]
    parsed_df = parse_and_fill_lines(
        make_raw_lines(
            spark,
            [{"calendar_year": y, "cal_month_num": m} for y, m in valid + invalid],
        )
    )
    expected = {
        1: date(2020, 3, 1),
        2: date(2020, 3, 1),
        3: date(1, 1, 1),
        4: date(9999, 12, 1),
    }
    assert collect_by_key(parsed_df, "row_id", "period_date") == expected


def test_invalid_amounts_become_positive_zero_and_negative_amounts_are_preserved(spark):
    raw_values = [None, "", "abc", "1d", "NaN", "Infinity", "-0.0", "-2.5"]
    amounts = collect_by_key(
        parse_and_fill_lines(
            make_raw_lines(spark, [{"rtl_sales": value} for value in raw_values])
        ),
        "row_id",
        "rtl_sales",
    )
    assert amounts.pop(8) == -2.5
    assert all(
        amount == 0 and math.copysign(1, amount) == 1 for amount in amounts.values()
    )


def test_labels_are_trimmed_and_filled_without_type_coercion(spark):
    blank_labels = {
        "supplier": None,
        "item_code": "",
        "item_description": "\u00a0\t",
        "item_type": " ",
    }
    edge_case_labels = {
        "supplier": "NA",
        "item_code": "007",
        "item_description": "\u3000two  Words\n",
        "item_type": "null",
    }
    assert rows(
        parse_and_fill_lines(make_raw_lines(spark, [blank_labels, edge_case_labels])),
        *blank_labels
    ) == [
        ("NA", "007", "two  Words", "null"),
        ("UNKNOWN_SUPPLIER", "UNKNOWN_ITEM", "UNKNOWN_DESCRIPTION", "UNKNOWN_TYPE"),
    ]


def test_deduplication_keeps_first_description_or_minimum_when_unordered(spark):
    raw_df = make_raw_lines(
        spark,
        [{"item_description": "Z"}, {"item_description": "A", "rtl_transfers": " 2.0"}],
    )
    assert rows(
        build_clean_sales(raw_df.orderBy(-raw_df.row_id), AUDIT, ["row_id"]),
        "item_description",
    ) == [("Z",)]
    assert rows(build_clean_sales(raw_df), "item_description") == [("A",)]


def test_corrections_and_case_variants_remain_distinct_but_share_link_key(spark):
    clean_rows = make_cleaned_lines(
        spark, [{}, {"rtl_sales": "-10.5"}, {"supplier": "SUPPLIER A"}]
    ).collect()
    assert len(clean_rows) == 3
    assert len({row.sales_link_hk for row in clean_rows}) == 1
    assert len({row.metrics_hashdiff for row in clean_rows}) == 2


def test_cleaning_is_idempotent(spark):
    clean_df = make_cleaned_lines(spark, EDGE_CASE_ROWS * 2)
    assert rows(build_clean_sales(clean_df, AUDIT)) == rows(clean_df)


def test_empty_input_gives_zero_counts(spark):
    empty_df = make_raw_lines(spark, [])
    assert rows(build_cleaning_summary(empty_df, build_clean_sales(empty_df))) == [
        (0,) * 6
    ]


def test_only_nulls_and_empty_strings_count_as_missing(spark):
    raw_df = make_raw_lines(
        spark, [{"supplier": value} for value in (None, "", " ", "NA", "NaN")]
    )
    assert rows(count_nulls(raw_df.select("row_id", "supplier"))) == [
        ("row_id", 5, 0),
        ("supplier", 5, 2),
    ]
