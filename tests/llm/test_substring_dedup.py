import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratewise.errors import ConfigurationError
from cratewise.llm import substring_dedup, suffix_array
from cratewise.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from cratewise.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    prose,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, min_bytes: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for _, text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"\x01" * min_bytes
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(results)


def run_substring_dedup(
    spark, rows, dedup_settings: SubstringDedupSettings
) -> list[tuple]:
    result_rows = remove_duplicate_substrings(
        with_conflicting_columns(create_documents_df(spark, rows)), dedup_settings
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.remaining))
        for row in result_rows
    )


@settings(max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\xff", b"ab" * 40, b"a" * 90]), max_size=25
    ).map(b"".join)
)
def test_suffix_array_is_sorted_lexicographically(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "SUFFIXES_AT_A_TIME", 16)
        suffix_offsets = build_suffix_array(np.frombuffer(text, np.uint8), len(text))
    assert suffix_offsets.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_removes_only_duplicate_substrings_of_at_least_min_bytes(spark):
    passage = prose(1, 200)[:400]
    german_passage = prose(2, 300, "de")
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"<{passage}>"),
        (2, passage),
        (3, f"[{prose(3, 200)[:399]}]"),
        (4, f"({prose(3, 200)[:399]})"),
        (5, f"{german_passage} and again {german_passage}"),
        (6, f"é{prose(6, 200)}"),
        (7, f"©{prose(6, 200)}"),
        (8, "z" * 400),
        (9, "y" * 401),
        (10, "tick tock " * 9_000),
        (11, prose(905, 30_000)[65_300:66_000]),
        (12, "\x00" * 900),
    ]
    assert run_substring_dedup(
        spark, rows, SubstringDedupSettings()
    ) == reference_substring_dedup(rows, 400)


@pytest.mark.parametrize("length", [1, 13])
def test_dense_overlapping_duplicates_match_reference(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("a\x00", k=rng.randrange(90))) + chr(256 + n))
        for n in range(120)
    ]
    assert run_substring_dedup(
        spark, rows, SubstringDedupSettings(min_bytes=length)
    ) == reference_substring_dedup(rows, length)


def test_resplits_high_frequency_line_without_losing_matches(
    spark, without_broadcasts, monkeypatch
):
    split_levels = []
    original_split = substring_dedup._stretches
    monkeypatch.setattr(
        substring_dedup,
        "_stretches",
        lambda *args: split_levels.append(args[2]) or original_split(*args),
    )
    shared_line = "All rights are reserved by their owners, now and always."
    rows = [(n, f"{prose(n, 6)} {shared_line} {prose(500 + n, 6)}") for n in range(150)]
    rows += [(200, prose(7, 40))] * 20
    assert run_substring_dedup(
        spark, rows, SubstringDedupSettings(min_bytes=48, task_bytes=100)
    ) == reference_substring_dedup(rows, 48)
    assert split_levels == [36, 2, 1]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert run_substring_dedup(spark, [], SubstringDedupSettings()) == []
    with pytest.raises(ConfigurationError):
        remove_duplicate_substrings(
            create_documents_df(spark, []), SubstringDedupSettings(min_bytes=0)
        )


def test_texts_are_shuffled_once(spark, without_broadcasts, tmp_path, capsys):
    create_documents_df(
        spark, [(n, prose(n % 5, 120)) for n in range(8)]
    ).write.parquet(str(tmp_path / "texts"))
    result_df = remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "texts")))
    result_df.collect()
    result_df.explain()
    assert (
        capsys.readouterr()
        .out.partition("== Initial Plan ==")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )
