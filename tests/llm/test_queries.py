"""Test the production queries on the sample corpus against reference implementations and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cratewise.llm import queries, queries_sql
from tests.llm.corpus import sort_rows, collect_sorted_rows, split_words
from tests.llm.test_divergence import BASE_COLUMNS, expected_base_counts
from tests.llm.test_simhash import reference_components
from tests.llm.test_substring_dedup import reference_substring_dedup


def table(folder, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            folder / f"{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def compute_f1(pairs: list[tuple[bool, bool]]) -> float:
    return (
        2
        * sum(y_true and y_pred for y_true, y_pred in pairs)
        / sum(y_true + y_pred for y_true, y_pred in pairs)
    )


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple]:
    return sorted(table(folder, "documents", "doc_id", "text"))


def test_base_counts_match_reference(spark, folder, texts):
    report_df = queries.quality_rules(spark, str(folder))
    assert collect_sorted_rows(report_df, *BASE_COLUMNS) == sort_rows(
        expected_base_counts(*row) for row in texts
    )


def test_quality_rules_keep_good_documents_and_drop_bad_ones(spark, data_dir):
    report_rows = queries.quality_rules(spark, str(data_dir / "sf0.1")).collect()
    labels = dict(table(data_dir / "sf0.1", "labels", "doc_id", "quality"))
    label_prediction_pairs = [
        (not labels[row.doc_id], not row.kept)
        for row in report_rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert compute_f1(label_prediction_pairs) > 0.97


@pytest.mark.parametrize(
    ("query", "label", "rare", "fold", "folds", "cut"),
    [
        (queries.toxicity_scores, "toxic", 1, 0, 5, 0.5),
        (queries.quality_scores, "quality", 0, 2, 4, 0.7),
    ],
    ids=["toxicity", "quality"],
)
def test_classifiers_are_accurate_and_calibrated_on_held_out_data(
    spark, data_dir, query, label, rare, fold, folds, cut
):
    labels = dict(table(data_dir / "sf0.1", "labels", "doc_id", label))
    scored_rows = (
        query(spark, str(data_dir / "sf0.1"))
        .select("doc_id", "held_out", "score", "predicted")
        .collect()
    )
    assert len(scored_rows) == len(table(data_dir / "sf0.1", "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= cut) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        compute_f1(
            [
                (labels[row.doc_id] == rare, row.predicted == rare)
                for row in held_out_rows
            ]
        )
        > 0.9
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.02
    )


def test_source_mix_meets_targets(spark, folder, texts):
    mix_rows = queries.source_mix(spark, str(folder)).collect()
    sampled_word_counts = Counter()
    assert sorted((row.doc_id, row.size) for row in mix_rows) == [
        (doc_id, len(split_words(text))) for doc_id, text in texts
    ]
    for row in mix_rows:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        sampled_word_counts[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        1.5 * sum(row.size for row in mix_rows)
    )
    for (source, target), word_count in sampled_word_counts.items():
        assert (
            abs(word_count - target)
            <= max(row.size for row in mix_rows if row.source == source) / 2 + 1
        )


def test_exact_dedup_matches_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.EXACT_DEDUP_SQL).fetchall()
    assert collect_sorted_rows(queries.exact_copies(spark, str(folder))) == sort_rows(
        expected
    )


def test_near_duplicates_match_all_pairs_reference(spark, folder, texts):
    assert collect_sorted_rows(
        queries.near_copies(spark, str(folder)).drop("kept")
    ) == reference_components(texts)


def test_token_index_matches_tokenizer(spark, folder, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    offset = 0
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(queries.token_index(spark, str(folder))) == sort_rows(
        expected
    )


def test_packed_sequences_contain_all_words_with_little_padding(spark, folder, texts):
    chunks = queries.packed_sequences(spark, str(folder)).collect()
    total_words = sum(len(split_words(text)) for _, text in texts)
    assert (
        sum(chunk.length for chunk in chunks)
        == total_words
        > 0.98 * 2_048 * len({chunk.bin_id for chunk in chunks})
    )


def test_main_texts_match_article_content(spark, folder):
    expected = []
    for page_id, url, markup in table(folder, "pages", "page_id", "url", "html"):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.main_texts(spark, str(folder))) == sort_rows(
        expected
    )


def test_repeated_passages_match_sliding_window_reference(spark, data_dir):
    reference_rows = reference_substring_dedup(
        table(data_dir / "sf0.001", "documents", "doc_id", "text"), 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_rows
    ]
    assert collect_sorted_rows(
        queries.repeated_passages(spark, str(data_dir / "sf0.001"))
    ) == sort_rows(expected)
