"""Quality rules that measure how far a document's character and word distributions diverge from typical text.

The first pass over the corpus builds a reference profile per language: the relative frequencies of its character
classes and most common terms. The second pass compares each document with the profiles by Jensen-Shannon distance.
Only counts are shuffled.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.errors import ConfigurationError
from cratewise.llm.arrays import (
    SLICE_BYTES,
    bytes_of,
    run_start_mask,
    factorize,
    row_histograms,
    offsets_to_row_indices,
    normalize_rows,
    slice_batches,
)
from cratewise.llm.words import ASCII_WHITESPACE, Words, doc_id, sanitize_text

CHARACTER_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "letter",
    "digit",
    "punctuation",
    "other",
)
SYMBOLS = "#*$%&|<>"
# Maps a Unicode general category, or its first letter, to a character class.
CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}

REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reference_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds for the quality rules. Distances use base-2 logarithms and range from 0 to 1.

    The base rules reject a text with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of its
    words in repeated n-grams of length ``repeat_window``. The character and word distances require at least
    ``min_chars_to_compare`` characters and ``min_words_to_compare`` words, respectively. To reject a text, a distance
    must exceed both its threshold and the sampling noise for that word count at ``chance_sigmas`` standard deviations.
    A text is also rejected if its mean distance-to-threshold ratio exceeds ``max_joint_share``.

    A language needs ``min_reference_words`` words to get a profile, which lists its top ``common_words`` terms.
    Building more than ``max_languages`` profiles raises an error.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    max_word_distance: float = 0.3
    max_joint_share: float = 0.84
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 25
    chance_sigmas: float = 3.3
    common_words: int = 20
    min_reference_words: int = 500
    max_languages: int = 1_000


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character and word distributions for a language.

    ``word_shares`` has one bin for each of ``words``, then one for consecutive repeats, then one for all other terms.
    """

    lang: str | None
    char_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


def jensen_shannon_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between distributions along the last axis."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((left + right) / 2) - (entropy(left) + entropy(right)) / 2, 0, 1
        )
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    category_class = CATEGORY_CLASSES.get(category) or CATEGORY_CLASSES.get(
        category[0], "other"
    )
    class_name = (
        "space"
        if character in ASCII_WHITESPACE
        else "symbol" if character in SYMBOLS else category_class
    )
    return CHARACTER_CLASSES.index(class_name)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        str(bytes_of(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[counts > 0] = [
        _classify_character(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    row_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return row_histograms(
        row_indices, class_lookup.take(code_points), len(texts), len(CHARACTER_CLASSES)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    row_indices = offsets_to_row_indices(lines.offsets.to_numpy())[has_word]
    _, first_indices = np.unique(
        row_indices * len(has_word) + factorize(lines.flatten())[has_word],
        return_index=True,
    )
    return np.bincount(np.delete(row_indices, first_indices), minlength=len(texts))


def _apply_base_rules(
    texts: pa.Array, rules: DivergenceRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, count of words in repeated n-grams, and failure flag."""
    words = Words.of(texts)
    n_repeat_words = np.bincount(
        words.owners()[words.in_repeated_window(rules.repeat_window)],
        minlength=len(texts),
    )
    failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return words.counts, n_repeat_words, failed


def _extract_terms_with_repeat_mask(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the terms and a mask of those that repeat the previous term in the same text."""
    terms = Words.terms_of(texts)
    is_repeat = ~run_start_mask(terms.owners())
    is_repeat[1:] &= pc.equal(terms.values[1:], terms.values[:-1]).to_numpy(
        zero_copy_only=False
    )
    return terms, is_repeat


def _count_language_features(
    lang: pa.Scalar, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``lang, kind, item, count`` rows for texts in one language."""
    terms, is_repeat = _extract_terms_with_repeat_mask(texts)
    term_counts = terms.values.filter(~is_repeat).value_counts()
    char_counts = _count_character_classes(texts)
    weighted_roots = (
        np.sqrt(char_counts * char_counts.sum(axis=1, keepdims=True))
        .round()
        .astype(np.int64)
    )
    for kind, items, counts in (
        ("class", pa.array(CHARACTER_CLASSES), weighted_roots.sum(axis=0)),
        ("total", pa.array(["echoes", "others"]), np.bincount(~is_repeat, minlength=2)),
        (
            "term",
            term_counts.field("values").cast(pa.string()),
            term_counts.field("counts"),
        ),
    ):
        labels = {
            "lang": pa.repeat(lang, len(items)),
            "kind": pa.repeat(kind, len(items)),
        }
        yield pa.record_batch(labels | {"item": items, "count": counts})


def build_language_profiles(
    documents: DataFrame, rules: DivergenceRules = DivergenceRules()
) -> list[LanguageProfile]:
    """Build a reference profile for each ``lang`` from all its documents that pass the base rules.

    Character frequencies are averaged in square-root space. This gives the distribution closest to the documents,
    whereas a few symbol-heavy outliers would skew an arithmetic mean. Documents with a null ``lang`` form their own
    group. Returns no profiles if the corpus has too little text.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            valid_batch = batch.filter(~_apply_base_rules(batch["text"], rules)[2])
            languages = valid_batch["lang"].dictionary_encode(null_encoding="encode")
            for index, lang in enumerate(languages.dictionary):
                yield from _count_language_features(
                    lang, valid_batch["text"].filter(pc.equal(languages.indices, index))
                )

    counts = (
        documents.select(F.col("lang").cast("string"), sanitize_text())
        .mapInArrow(count_features, "lang string, kind string, item string, count long")
        .groupBy("lang", "kind", "item")
        .agg(F.sum("count").alias("count"))
    )
    # Spark applies the top-k limit per task before the window shuffle, so no task sees a language's whole vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("count"), "item")
    )
    top_counts = counts.withColumn("place", rank).filter(
        F.col("place") <= max(rules.common_words, len(CHARACTER_CLASSES))
    )
    languages = (
        top_counts.groupBy("lang")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "kind", "item", "count"))
            ).alias("counts"),
            F.sum(F.when(F.col("kind") == "total", F.col("count"))).alias("terms"),
        )
        .filter(F.col("terms") >= rules.min_reference_words)
        .orderBy(F.asc_nulls_last("lang"))
        .take(rules.max_languages + 1)
    )
    if len(languages) > rules.max_languages:
        raise ConfigurationError(
            f"the corpus has more than max_languages={rules.max_languages} languages"
        )

    profiles = []
    for lang, rows, _ in languages:
        counts_by_kind = defaultdict(dict)
        for _, kind, item, total in rows:
            counts_by_kind[kind][item] = total
        top_terms = dict(list(counts_by_kind["term"].items())[: rules.common_words])
        other_count = counts_by_kind["total"]["others"] - sum(top_terms.values())
        word_counts = np.array(
            [*top_terms.values(), counts_by_kind["total"]["echoes"], other_count]
        )
        weighted_roots = np.array(
            [counts_by_kind["class"][name] for name in CHARACTER_CLASSES], float
        )
        profiles.append(
            LanguageProfile(
                lang,
                normalize_rows(weighted_roots**2),
                tuple(top_terms),
                normalize_rows(word_counts),
            )
        )
    return profiles


def _compute_distances(
    texts: pa.Array, char_counts: np.ndarray, profiles: Sequence[LanguageProfile]
) -> np.ndarray:
    """Return distances indexed by kind (characters, words), profile and text."""
    terms, is_repeat = _extract_terms_with_repeat_mask(texts)
    vocabulary = pa.array(
        sorted({word for profile in profiles for word in profile.words}),
        terms.values.type,
    )
    term_ids = pc.index_in(terms.values, vocabulary).fill_null(-1).to_numpy()
    is_common = (term_ids >= 0) & ~is_repeat
    row_indices = terms.owners()
    distances = np.empty((2, len(profiles), len(texts)))
    for index, profile in enumerate(profiles):
        repeat_bin = len(profile.words)
        other_bin = len(profile.words) + 1
        bins = (
            pc.index_in(vocabulary, pa.array(profile.words, vocabulary.type))
            .fill_null(other_bin)
            .to_numpy()
        )
        counts = row_histograms(
            row_indices[is_common], bins[term_ids[is_common]], len(texts), other_bin + 1
        )
        counts[:, repeat_bin] = np.bincount(
            row_indices[is_repeat], minlength=len(texts)
        )
        counts[:, other_bin] = np.maximum(terms.counts, 1) - counts[:, :other_bin].sum(
            axis=1
        )
        distances[0, index] = jensen_shannon_distance(
            normalize_rows(char_counts), profile.char_shares
        )
        distances[1, index] = jensen_shannon_distance(
            normalize_rows(counts), profile.word_shares
        )
    return distances


def _build_report_batch(
    batch: pa.RecordBatch, profiles: Sequence[LanguageProfile], rules: DivergenceRules
) -> pa.RecordBatch:
    def adjust_threshold(
        threshold: float, num_bins: int, sample_sizes: np.ndarray
    ) -> np.ndarray:
        # A sample's squared distance follows a scaled chi-square; approximate its quantile with Wilson-Hilferty (1931).
        variance = 2 / (9 * (num_bins - 1))
        chi_square = (num_bins - 1) * (
            1 - variance + rules.chance_sigmas * np.sqrt(variance)
        ) ** 3
        return np.maximum(
            threshold,
            np.sqrt(chi_square / (8 * np.log(2) * np.maximum(sample_sizes, 1))),
        )

    texts = batch["text"]
    n_words, n_repeat_words, base_failed = _apply_base_rules(texts, rules)
    char_counts = _count_character_classes(texts)
    n_chars = char_counts.sum(axis=1)

    nearest, (char_distances, word_distances) = np.zeros(len(texts), int), np.full(
        (2, len(texts)), np.nan
    )
    if profiles:
        distances = _compute_distances(texts, char_counts, profiles)
        nearest = distances.sum(axis=0).argmin(axis=0)
        char_distances, word_distances = distances[:, nearest, np.arange(len(texts))]
    char_distances[n_chars < rules.min_chars_to_compare] = np.nan
    word_distances[n_words < rules.min_words_to_compare] = np.nan
    char_ratio = char_distances / adjust_threshold(
        rules.max_char_distance, len(CHARACTER_CLASSES), n_words
    )
    word_ratio = word_distances / adjust_threshold(
        rules.max_word_distance, rules.common_words + 2, n_words
    )
    diverges = (np.fmax(char_ratio, word_ratio) > 1) | (
        (char_ratio + word_ratio) / 2 > rules.max_joint_share
    )

    languages = pa.array([profile.lang for profile in profiles], pa.string())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "word_chars": n_chars - char_counts[:, CHARACTER_CLASSES.index("space")],
            "n_symbols": char_counts[:, CHARACTER_CLASSES.index("symbol")],
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~(base_failed | diverges),
            "reference_lang": languages.take(
                pa.array(
                    nearest, mask=np.isnan(char_distances) & np.isnan(word_distances)
                )
            ),
            "char_distance": pa.array(char_distances, mask=np.isnan(char_distances)),
            "word_distance": pa.array(word_distances, mask=np.isnan(word_distances)),
        }
    )


def check_divergence(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Return counts, distances and a ``kept`` flag for every row of ``documents``.

    Each text is compared with its nearest profile, so a missing or incorrect ``lang`` has no effect; ties go to the
    earlier profile. A distance is null, and cannot cause a rejection, if the text is too short or there are no
    profiles. Null and empty texts have no words and fail the base rules. Duplicate rows get identical results, other
    columns are ignored, and empty input produces an empty report.
    """

    def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield _build_report_batch(batch, profiles, rules)

    return documents.select(doc_id(), sanitize_text()).mapInArrow(
        build_report, REPORT_SCHEMA
    )
