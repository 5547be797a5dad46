"""A document quality classifier that uses attention over all passages to learn which ones determine the label.

Passages are split and encoded on the executors. The attention network is small: it is fitted on a bounded sample and
serialized with the scoring tasks, so scoring takes a single scan and no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    bytes_of,
    run_start_mask,
    row_histograms,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    normalize_rows,
    slice_batches,
)
from cratewise.llm.attention import GatedAttention, TrainingSettings
from cratewise.llm.examples import cached, sample_labelled_documents
from cratewise.llm.words import Words, doc_id, hash_pairs, sanitize_text

# Byte classes used in the passage features. Unlisted bytes (control characters) fall into class 0.
BYTE_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    *(char.encode() for char in string.punctuation),
)
MAX_WORD_LENGTH_BIN = 15
PHRASE_WORDS = 4

_BYTE_CLASS_IDS = {
    byte: class_id
    for class_id, members in enumerate(BYTE_CLASSES, 1)
    for byte in members
}
_BYTE_CLASS_TABLE = np.array(
    [_BYTE_CLASS_IDS.get(byte, 0) for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class QualitySettings:
    """Parameters of the classifier.

    Each text is split evenly into passages of at most ``passage_words`` words, which are hashed into ``word_buckets``
    features. Training samples whole labelled documents in a seeded order until it reaches ``max_examples`` or the next
    document would exceed ``max_passages``, which bounds memory use during fitting.
    """

    passage_words: int = 64
    word_buckets: int = 64
    max_examples: int = 8_000
    max_passages: int = 100_000
    training: TrainingSettings = TrainingSettings()


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``network`` is None if there were no usable training examples."""

    settings: QualitySettings
    network: GatedAttention | None


def encode_passages(
    texts: pa.Array, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets into it.

    The features are the distributions of byte classes, word lengths and hashed words, the repetition rates within the
    passage and across its text, and the passage length. A text without words produces a single all-zero row.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(-(-words.counts // settings.passage_words), 1)
    bag_offsets = lengths_to_offsets(passage_counts)
    text_indices = words.owners()
    word_positions = np.arange(len(text_indices)) - words.offsets[text_indices]
    passage_ids = (
        bag_offsets[text_indices]
        + word_positions * passage_counts[text_indices] // words.counts[text_indices]
    )
    passage_sizes = np.bincount(passage_ids, minlength=bag_offsets[-1])

    def encode_histogram(
        row_indices: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.sqrt(
            normalize_rows(
                row_histograms(row_indices, bins, len(passage_sizes), num_bins)
            )
        )

    def compute_word_fraction(word_selector: np.ndarray) -> np.ndarray:
        return np.bincount(
            passage_ids[word_selector], minlength=len(passage_sizes)
        ) / np.maximum(passage_sizes, 1)

    (data, offsets), hashes = bytes_of(words.values), words.hashes()
    word_lengths = np.diff(offsets)
    passage_word_hashes = hash_pairs(hashes, passage_ids.astype(np.uint64))
    sort_order = np.argsort(passage_word_hashes)
    features = [
        encode_histogram(
            np.repeat(passage_ids, word_lengths),
            _BYTE_CLASS_TABLE.take(data),
            len(BYTE_CLASSES) + 1,
        ),
        encode_histogram(
            passage_ids,
            np.minimum(word_lengths, MAX_WORD_LENGTH_BIN) - 1,
            MAX_WORD_LENGTH_BIN,
        ),
        encode_histogram(
            passage_ids,
            (hashes % np.uint64(settings.word_buckets)).astype(np.int64),
            settings.word_buckets,
        )
        ** 2,
        compute_word_fraction(
            sort_order[~run_start_mask(passage_word_hashes[sort_order])]
        ),
        compute_word_fraction(~run_start_mask(passage_word_hashes)),
        compute_word_fraction(words.in_repeated_window(PHRASE_WORDS)),
        np.log1p(passage_sizes) / np.log1p(settings.passage_words),
    ]
    return np.column_stack(features), bag_offsets


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit the classifier on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label_col``; null and conflicting labels are ignored. The
    model does not depend on input partitioning. With no training examples, it gives every text a score of 1.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            features, bag_offsets = encode_passages(batch["text"], settings)
            packed = to_binary_array(
                features.astype(np.float16).ravel(), bag_offsets * features.shape[1]
            )
            yield batch.drop_columns("text").append_column(
                "passages", np.diff(bag_offsets)
            ).append_column("features", packed)

    sample_df = sample_labelled_documents(
        documents, labels, label_col, settings.max_examples, settings.training.seed
    )
    encoded_df = sample_df.mapInArrow(
        encode_batches,
        "doc_id long, label int, draw long, passages long, features binary",
    )
    with cached(
        encoded_df.filter(F.col("passages") <= settings.max_passages)
    ) as eligible_df:
        sizes = eligible_df.select("draw", "passages").toArrow().sort_by("draw")
        if not len(sizes):
            return QualityModel(settings, None)
        num_examples = np.searchsorted(
            np.cumsum(sizes["passages"].to_numpy()), settings.max_passages, side="right"
        )
        examples = (
            eligible_df.filter(F.col("draw") <= sizes["draw"][num_examples - 1].as_py())
            .toArrow()
            .sort_by("draw")
        )
    bag_offsets = lengths_to_offsets(examples["passages"].to_numpy())
    features = (
        bytes_of(examples["features"].combine_chunks())[0]
        .view(np.float16)
        .reshape(bag_offsets[-1], -1)
    )
    return QualityModel(
        settings,
        settings.training.fit(features, bag_offsets, examples["label"].to_numpy()),
    )


def _score_texts(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    features, bag_offsets = encode_passages(texts, model.settings)
    probabilities = np.ones(len(texts))
    attention = np.ones(len(features))
    if model.network:
        *_, attention, _, probabilities = model.network.forward(features, bag_offsets)
    # Floating-point error in matrix products varies with batch shape, so round to give identical texts the same result.
    key_passage = (
        np.lexsort((-attention.round(9), offsets_to_row_indices(bag_offsets)))[
            bag_offsets[:-1]
        ]
        - bag_offsets[:-1]
    )
    predictions = {
        "score": probabilities.round(9),
        "passages": np.diff(bag_offsets),
        "key_passage": key_passage,
    }
    return pa.record_batch(predictions).to_struct_array()


def _prediction_column(model: QualityModel) -> Column:
    @F.arrow_udf("score double, passages long, key_passage long")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[rows], model)
                for rows in iter_row_slices(bytes_of(texts)[1], SLICE_BYTES)
            ]
        )

    return predict_quality(sanitize_text())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (probability of label 1), number of ``passages`` and ``key_passage``.

    ``key_passage`` is the zero-based index of the passage with the highest attention weight; ties go to the first.
    Predictions depend only on the text, so duplicate rows get the same result. A null or empty text is scored as one
    empty passage. Other columns are ignored, and empty input produces no rows.
    """
    return documents.select(
        doc_id(), _prediction_column(model).alias("judgement")
    ).select("doc_id", "judgement.*")


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    return documents.filter(_prediction_column(model)["score"] >= min_score)
