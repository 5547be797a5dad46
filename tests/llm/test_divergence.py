import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cratewise.errors import ConfigurationError
from cratewise.llm.divergence import (
    DivergenceRules,
    check_divergence,
    jensen_shannon_distance,
    build_language_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    make_low_quality_text,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)

REPEAT_MARKER = "(the same again)"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [
    (n, prose(n, 20 + 7 * n, lang), lang) for n, lang in enumerate(["en", "de"] * 30)
]


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated_positions = {
        i + j
        for i in range(len(words) - 7)
        if ngram_counts[tuple(words[i : i + 8])] > 1
        for j in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def terms_of(text: str) -> list[str]:
    terms = re.findall(r"[^\W_]+", text.lower())
    return [
        REPEAT_MARKER if term == previous else term
        for previous, term in pairwise([None, *terms])
    ]


@pytest.fixture(scope="module")
def references(spark):
    return build_language_profiles(create_documents_df(spark, CLEAN_ROWS))


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    uniform = np.array([0.5, 0.5])
    first_only = np.array([1.0, 0.0])
    second_only = np.array([0.0, 1.0])
    assert jensen_shannon_distance(uniform, uniform) == 0
    assert jensen_shannon_distance(first_only, second_only) == 1
    assert jensen_shannon_distance(first_only, uniform) == pytest.approx(
        math.sqrt(1.5 - 0.75 * math.log2(3))
    )


def test_profile_aggregates_all_documents_in_its_language(references):
    assert [profile.lang for profile in references] == ["de", "en"]
    term_counts = Counter(
        term for _, text, lang in CLEAN_ROWS if lang == "de" for term in terms_of(text)
    )
    top_terms = sorted(
        term_counts.keys() - {REPEAT_MARKER},
        key=lambda term: (-term_counts[term], term),
    )[:20]
    assert references[0].words == tuple(top_terms)
    assert references[0].word_shares[:-1] == pytest.approx(
        [
            term_counts[term] / term_counts.total()
            for term in (*top_terms, REPEAT_MARKER)
        ]
    )
    assert (
        references[0].word_shares.sum()
        == pytest.approx(1)
        == references[0].char_shares.sum()
    )


def test_base_counts_match_python_implementation(spark, references):
    ngram = "a b c d e f g h"
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{ngram} x {ngram}"),
        (2, ngram),
        (3, ngram),
        (4, "z " * 9),
        (5, "z " * 8),
        (6, "x\nx\n x\nx\r\n\n\n \n \n<#|>"),
        (7, f"{ngram} i {prose(1, 42)} {ngram} i"),
        (8, f"{ngram} i {prose(1, 41)} {ngram} i"),
    ]
    report_df = check_divergence(
        with_conflicting_columns(create_documents_df(spark, rows, partitions=1)),
        references,
    )
    assert collect_sorted_rows(report_df, *BASE_COLUMNS) == sort_rows(
        expected_base_counts(*row[:2]) for row in rows
    )
    assert report_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_rejects_only_low_quality_text_regardless_of_language_label(spark, references):
    rows = [
        (n, prose(500 + n, 20 + 9 * n, "de"), [None, "en"][n % 2]) for n in range(30)
    ]
    rows += [(100 + n, make_low_quality_text(n, 200)) for n in range(12)]
    report_by_id = {
        row.doc_id: row
        for row in check_divergence(
            create_documents_df(spark, rows), references
        ).collect()
    }
    assert {doc_id for doc_id, row in report_by_id.items() if row.kept} == set(
        range(30)
    )
    assert {report_by_id[n].reference_lang for n in range(30)} == {"de"}
    assert sum(row.base_failed for row in report_by_id.values()) == 3

    bins = (*references[0].words, REPEAT_MARKER, None)
    counts = Counter(term if term in bins else None for term in terms_of(rows[20][1]))
    doc_distribution = np.array([counts[term] for term in bins]) / counts.total()
    assert report_by_id[20].word_distance == pytest.approx(
        jensen_shannon_distance(doc_distribution, references[0].word_shares)
    )


def test_rejects_consecutive_word_repeats_that_pass_base_rules(spark, references):
    repetitive_text = " ".join(word for word in prose(1, 20).split() for _ in range(3))
    assert collect_sorted_rows(
        check_divergence(
            create_documents_df(spark, [(1, repetitive_text)]), references
        ),
        "base_failed",
        "kept",
    ) == [(0, 0)]


def test_skips_profile_comparison_for_short_text(spark, references):
    (row,) = check_divergence(
        create_documents_df(spark, [(1, " ".join("ABCDEFGHIJKLMNOPQRSTUVWX"))]),
        references,
    ).collect()
    assert (row.kept, row.char_distance, row.word_distance, row.reference_lang) == (
        True,
        None,
        None,
        None,
    )


def test_applies_only_base_rules_without_profiles(spark):
    assert build_language_profiles(create_documents_df(spark, [])) == []
    assert check_divergence(create_documents_df(spark, []), []).collect() == []
    assert collect_sorted_rows(
        check_divergence(
            create_documents_df(spark, [(1, make_low_quality_text(0, 99)), (2, "")]), []
        ),
        "kept",
    ) == [(False,), (True,)]


def test_build_profiles_handles_edge_cases_and_enforces_max_languages(spark):
    edge_case_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, prose(1, 900), None)])
    )
    assert [profile.lang for profile in build_language_profiles(edge_case_df)] == [
        "en",
        None,
    ]
    with pytest.raises(ConfigurationError, match="max_languages"):
        build_language_profiles(edge_case_df, DivergenceRules(max_languages=1))
