import hashlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cratewise.llm import exact_dedup
from cratewise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cratewise.llm.joins import staged
from cratewise.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, prose(n % 20, 12)) for n in range(30)),
    *((100 + n, "a hot text" + " " * (n % 3)) for n in range(60)),
    (200, "ahot\ntext"),
    (201, "A hot text"),
    (202, "a\u00a0hot text"),
    (None, prose(1, 12)),
]
# Values near the uint64 bounds collide in the first and last slots, forcing runs to shift and overflow the last slot.
FINGERPRINTS = st.one_of(
    st.integers(0, 9), st.integers(2**64 - 9, 2**64 - 1), st.integers(0, 2**64 - 1)
)


def group_duplicates(rows) -> list[list[tuple]]:
    """Group rows by text, ignoring ASCII whitespace, with the retained row first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups["".join(split_words(row[1]))].append(row[:2])
    return list(groups.values())


def expected_dedup_rows(rows) -> list[tuple]:
    return sort_rows(
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256("".join(split_words(text)).encode()).hexdigest(),
        )
        for group in group_duplicates(rows)
        for rank, (doc_id, text) in enumerate(group)
    )


@settings(max_examples=200)
@given(st.lists(st.lists(FINGERPRINTS, max_size=60), min_size=1, max_size=4))
def test_quotient_filters_serialize_and_merge_losslessly(partitions):
    filters = [
        QuotientFilter.from_bytes(
            QuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        )
        for partition in partitions
    ]
    values, counts = QuotientFilter.merged(filters).items()
    assert list(zip(values.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_duplicate_fingerprints_share_one_counter():
    assert len(QuotientFilter.of(np.full(100_000, 7, np.uint64)).to_bytes()) < 32


def test_duplicate_groups_match_python_implementation(spark, either_join):
    assert collect_sorted_rows(
        find_exact_duplicates(
            with_conflicting_columns(create_documents_df(spark, ROWS))
        ),
        *COLUMNS,
    ) == expected_dedup_rows(ROWS)


def test_resolves_fingerprint_collisions_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_fingerprint", lambda content: F.xxhash64(content) % 3
    )
    assert collect_sorted_rows(
        find_exact_duplicates(create_documents_df(spark, ROWS)), *COLUMNS
    ) == expected_dedup_rows(ROWS)
    deduped_df = drop_exact_duplicates(create_documents_df(spark, ROWS))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        group[0] for group in group_duplicates(ROWS)
    )


def test_keeps_one_row_per_group_with_all_columns(spark, either_join):
    input_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == sort_rows(
        (*group[0], "kept") for group in group_duplicates(ROWS)
    )


def test_unique_rows_and_duplicate_candidates_reuse_one_shuffle(
    spark, without_broadcasts
):
    plan = get_executed_plan(
        drop_exact_duplicates(staged(create_documents_df(spark, ROWS)))
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_tie_breaking_is_independent_of_input_order(spark):
    tied_rows = [
        (1, "a b", "en", "web"),
        (1, "ab ", "en", "web"),
        (1, "a b", "de", "books"),
    ]
    forward_result, reversed_result = (
        collect_sorted_rows(drop_exact_duplicates(create_documents_df(spark, rows, 1)))
        for rows in (tied_rows, tied_rows[::-1])
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
