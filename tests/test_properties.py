"""Property-based tests on generated raw rows with frequent duplicates in month, labels and amounts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cratewise.columns import AMOUNT_COLUMNS, LABEL_COLUMNS
from cratewise.operators.cleaning import UNKNOWN_LABELS, build_clean_sales
from tests.support import month, make_raw_lines, rows

# Raw strings mapped to their expected parsed values.
MONTH_CASES = {"1": 1, "01": 1, " 1.0": 1, "2": 2, "13": None, None: None}
NUMBER_CASES = {"0.1": 0.1, "0.10": 0.1, "-0.1": -0.1, "junk": 0.0, None: 0.0}
NAME_CASES = {"a": "a", " a\t": "a", "A": "A", "": None, None: None}

RAW_LINES_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {"cal_month_num": st.sampled_from(list(MONTH_CASES))}
        | dict.fromkeys(LABEL_COLUMNS, st.sampled_from(list(NAME_CASES)))
        | dict.fromkeys(AMOUNT_COLUMNS, st.sampled_from(list(NUMBER_CASES)))
    ),
    min_size=30,
).flatmap(
    lambda records: st.permutations(
        records + [record | {"item_description": "A"} for record in records[::3]]
    )
)


def get_first_descriptions(records):
    """Map each distinct sale to its first description, as a sequential reference for deduplication."""
    descriptions = {}
    for record in records:
        supplier, item_code, description, item_type = (
            NAME_CASES[record[name]] or UNKNOWN_LABELS[name] for name in LABEL_COLUMNS
        )
        if month_number := MONTH_CASES[record["cal_month_num"]]:
            amounts = (NUMBER_CASES[record[name]] for name in AMOUNT_COLUMNS)
            descriptions.setdefault(
                (month(month_number), supplier, item_code, item_type, *amounts),
                description,
            )
    return descriptions


@given(RAW_LINES_STRATEGY, st.integers(1, 7))
def test_cleaning_respects_arrival_order_regardless_of_partitioning(
    spark, records, num_partitions
):
    clean_df = build_clean_sales(
        make_raw_lines(spark, records).repartition(num_partitions), order_by=["row_id"]
    )
    actual = rows(
        clean_df,
        "period_date",
        "supplier",
        "item_code",
        "item_type",
        *AMOUNT_COLUMNS,
        "item_description",
    )
    assert actual == sorted(
        (*sale, description)
        for sale, description in get_first_descriptions(records).items()
    )
