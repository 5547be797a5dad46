"""k-nearest-neighbour toxicity scoring that returns the matching labelled examples as evidence.

Texts are converted to TF-IDF vectors, and a block-max index finds their neighbours by exact cosine similarity. Platt
scaling, fitted on leave-one-out votes, converts the similarity-weighted vote into a probability.

Toxic content is often a few words in a long text, and cosine similarity over all words mostly measures language and
topic. The vocabulary is therefore restricted to terms that are significantly more frequent in toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
    reduce_sliding_windows,
    flatten_list_array,
)
from cratewise.llm.attention import sigmoid
from cratewise.llm.block_max import BlockMaxIndex, SparseVectors
from cratewise.llm.examples import cached, sample_labelled_documents
from cratewise.llm.words import Words, doc_id, hash_pairs, sanitize_text

STEM_MARKER = "*"
MINHASH_SHINGLE_WORDS = 3
# Added to every word count as smoothing, so a single term in a very short text does not inflate term density.
ASSUMED_PLAIN_WORDS = 20
SCORE_SCHEMA = (
    "doc_id long, score double, vote double, terms array<string>, "
    "neighbours array<struct<example_id long, similarity double, toxic_share double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters of the toxicity model.

    At most ``max_examples`` labelled documents are sampled using ``seed``. A text's terms are its lowercase words and
    their stems of ``stem_length`` characters. A term enters the vocabulary if it is at least ``min_lift`` times as
    likely in toxic examples as in non-toxic ones, with a G statistic of at least ``min_association`` (15 is roughly
    p = 0.0001); setting both to 0 admits every term. Terms are selected by descending association, up to ``max_terms``
    terms and ``max_postings`` index postings, which bounds the data sent to the executors.

    Each of the ``neighbours`` votes with its similarity as weight. Cosine similarity ignores term density, so the
    words per term in the text's densest window of ``passage_words``, times ``dilution``, is added as non-toxic weight.
    """

    neighbours: int = 50
    dilution: float = 0.1
    passage_words: int = 200
    stem_length: int = 6
    min_association: float = 15.0
    min_lift: float = 5.0
    max_examples: int = 50_000
    max_terms: int = 20_000
    max_postings: int = 2_000_000
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Examples with identical term counts share an index row, identified by their minimum id."""

    settings: ToxicitySettings
    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    examples: np.ndarray
    slope: float = 0.0
    intercept: float = -np.inf

    def vote(
        self,
        similarity: np.ndarray,
        toxic_share: np.ndarray,
        words_per_term: np.ndarray,
    ) -> np.ndarray:
        """Return the toxic fraction of the weighted vote for each text, from 0 to 1."""
        total_weight = similarity.sum(axis=1) + self.settings.dilution * words_per_term
        return (similarity * toxic_share).sum(axis=1) / np.where(
            total_weight > 0, total_weight, 1
        )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which near-duplicates likely share, or null if it has no shingles."""
    words = Words.terms_of(texts)
    shingles = reduce_sliding_windows(words.hashes(), MINHASH_SHINGLE_WORDS, hash_pairs)
    row_indices = words.owners()
    within_text = (
        row_indices[: len(shingles)] == row_indices[MINHASH_SHINGLE_WORDS - 1 :]
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        row_indices[: len(shingles)][within_text],
        shingles[within_text].view(np.int64),
    )
    return pa.array(min_hashes, mask=words.counts < MINHASH_SHINGLE_WORDS)


def _with_minhash(sample_df: DataFrame) -> DataFrame:
    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.append_column("family", _compute_minhash(batch["text"]))

    return sample_df.select("doc_id", "label", "text").mapInArrow(
        add_minhash, "doc_id long, label int, text string, family long"
    )


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one example per MinHash and label, so rare words in near-duplicates do not appear predictive."""
    min_ids_df = sample_df.groupBy(F.coalesce("family", "doc_id"), "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample_df.join(
        F.broadcast(min_ids_df.select("doc_id")), "doc_id", "left_semi"
    )


class _TermMatches(NamedTuple):
    """Occurrences of vocabulary terms in ``words``, ordered by word position (``places``)."""

    words: Words
    vocabulary: pa.Array
    places: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, stem_length: int, vocabulary: pa.Array | None = None
    ) -> _TermMatches:
        """Match texts against a vocabulary, which defaults to all of their words and stems."""
        words = Words.terms_of(texts)
        encoded = words.values.dictionary_encode()
        unique_words = encoded.dictionary
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, stem_length), STEM_MARKER, ""
        )
        stems = pc.if_else(
            pc.greater_equal(pc.utf8_length(unique_words), stem_length), stems, None
        )
        if vocabulary is None:
            vocabulary = pa.concat_arrays([unique_words, stems.drop_null().unique()])
        term_lookup = np.column_stack(
            [
                pc.index_in(forms, vocabulary).fill_null(-1)
                for forms in (unique_words, stems)
            ]
        )
        terms = term_lookup.take(encoded.indices.to_numpy(), axis=0).ravel()
        match_indices = np.flatnonzero(terms >= 0)
        return cls(words, vocabulary, match_indices // 2, terms[match_indices])

    def counts(self) -> SparseVectors:
        """Return the term frequencies of each text."""
        vocab_size = len(self.vocabulary)
        pairs, counts = np.unique(
            self.words.owners()[self.places] * vocab_size + self.terms,
            return_counts=True,
        )
        row_indices, terms = np.divmod(pairs, vocab_size)
        return SparseVectors(
            terms,
            counts,
            lengths_to_offsets(
                np.bincount(row_indices, minlength=len(self.words.counts))
            ),
        )

    def words_per_term(self, passage_words: int) -> np.ndarray:
        """Return the smoothed number of words per matched term in each text's densest passage."""
        row_indices = self.words.owners()[self.places]
        max_matches = np.ones_like(self.words.counts)
        passage_ends = np.minimum(
            self.places + passage_words, self.words.offsets[row_indices + 1]
        )
        np.maximum.at(
            max_matches,
            row_indices,
            np.searchsorted(self.places, passage_ends) - np.arange(len(row_indices)),
        )
        return (
            np.minimum(self.words.counts, passage_words) + ASSUMED_PLAIN_WORDS
        ) / max_matches


def _g_statistic(
    toxic_freq: Column, doc_freq: Column, num_toxic: int, num_examples: int
) -> Column:
    """Compute the G statistic for the contingency table of term presence and label."""

    def sum_n_log_n(*counts: Column | int) -> Column:
        return sum(
            F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    cells = sum_n_log_n(
        toxic_freq,
        doc_freq - toxic_freq,
        num_toxic - toxic_freq,
        num_examples - num_toxic - doc_freq + toxic_freq,
    )
    marginals = sum_n_log_n(
        doc_freq, num_examples - doc_freq, num_toxic, num_examples - num_toxic
    )
    return F.round(2 * (cells - marginals + sum_n_log_n(num_examples)), 6)


def _select_discriminative_terms(
    examples_df: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            matches = _TermMatches.of(batch["text"], settings.stem_length)
            terms, term_counts = matches.vocabulary, matches.counts()
            toxic_terms = term_counts.terms[
                batch["label"].to_numpy()[offsets_to_row_indices(term_counts.offsets)]
                == 1
            ]
            toxic_freq, doc_freq = (
                np.bincount(ids, minlength=len(terms))
                for ids in (toxic_terms, term_counts.terms)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_freq, "holders": doc_freq}
            )

    num_toxic, num_examples = examples_df.select(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    toxic_rate = F.col("toxic") / max(num_toxic, 1)
    non_toxic_rate = (F.col("holders") - F.col("toxic")) / max(
        num_examples - num_toxic, 1
    )
    top_terms = (
        examples_df.select("label", "text")
        .mapInArrow(count_doc_frequencies, "term string, toxic long, holders long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders"))
        .withColumn(
            "association",
            _g_statistic(F.col("toxic"), F.col("holders"), num_toxic, num_examples),
        )
        .filter(
            (F.col("association") >= settings.min_association)
            & (toxic_rate >= settings.min_lift * non_toxic_rate)
        )
        .orderBy(F.desc("association"), "term")
        .take(settings.max_terms)
    )
    cutoff = np.searchsorted(
        np.cumsum([row.holders for row in top_terms]),
        settings.max_postings,
        side="right",
    )
    return pa.array([row.term for row in top_terms[:cutoff]], pa.string())


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its matched vocabulary ``terms``, their ``counts`` and ``words_per_term``."""

    def count_slice(batch_slice: pa.RecordBatch) -> pa.RecordBatch:
        matches = _TermMatches.of(batch_slice["text"], settings.stem_length, vocabulary)
        term_counts = matches.counts()
        return (
            batch_slice.drop_columns("text")
            .append_column(
                "terms",
                to_list_array(term_counts.terms.astype(np.int32), term_counts.offsets),
            )
            .append_column(
                "counts",
                to_list_array(
                    term_counts.weights.astype(np.int32), term_counts.offsets
                ),
            )
            .append_column(
                "words_per_term", matches.words_per_term(settings.passage_words)
            )
        )

    for batch in filter(len, batches):
        yield pa.concat_batches(map(count_slice, slice_batches([batch], "text")))


def _with_term_counts(
    df: DataFrame, vocabulary: pa.Array, settings: ToxicitySettings
) -> DataFrame:
    count_terms = partial(_count_terms, vocabulary=vocabulary, settings=settings)
    counts_schema = "terms array<int>, counts array<int>, words_per_term double"
    return df.mapInArrow(
        count_terms, f"{df.drop('text').schema.toDDL()}, {counts_schema}"
    )


def _compute_tf_idf(
    term_counts: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> SparseVectors:
    """Build TF-IDF vectors with sublinear term frequency, L2-normalized so a dot product is cosine similarity."""
    (terms, offsets), (counts, _) = flatten_list_array(
        term_counts["terms"]
    ), flatten_list_array(term_counts["counts"])
    weights = (1 + np.log(counts)) * idf[terms]
    row_indices = offsets_to_row_indices(offsets)
    return SparseVectors(
        terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        offsets,
    )


def _compute_idf(df: DataFrame, vocab_size: int) -> np.ndarray:
    # Append a sentinel term to every document, so its document frequency gives the corpus size.
    counts = (
        df.select(F.explode(F.array_append("terms", vocab_size)).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freq = np.zeros(vocab_size + 1)
    doc_freq[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def fit_platt(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic slope and intercept to weighted votes, using the smoothed labels of Platt (1999)."""
    positive_weight = weights[labels == 1].sum()
    negative_weight = weights[labels == 0].sum()
    targets = np.where(
        labels == 1,
        (positive_weight + 1) / (positive_weight + 2),
        1 / (negative_weight + 2),
    )
    features, coefficients = np.column_stack([votes, np.ones(len(votes))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (probabilities - targets))
        )
        if np.abs(step).max() < 1e-7:
            break
        coefficients = min(
            (coefficients - step / 4**exponent for exponent in range(4)), key=log_loss
        )
    return float(coefficients[0]), float(coefficients[1])


def _calibrate_model(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on the leave-one-out vote of each example."""
    k = model.settings.neighbours

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, similarity = model.index.search(
                _compute_tf_idf(batch, model.idf), k + 1
            )
            is_self = model.example_ids[rows] == batch["example_id"].to_numpy()[:, None]
            other_counts = model.examples[rows] - is_self
            similarity = similarity * (
                (other_counts > 0) & (np.cumsum(other_counts > 0, axis=1) <= k)
            )
            toxic_share = (
                model.toxic[rows] - is_self * batch["label"].to_numpy()[:, None]
            ) / np.maximum(other_counts, 1)
            votes = model.vote(
                similarity, toxic_share, batch["words_per_term"].to_numpy()
            )
            yield pa.record_batch({"vote": votes, "label": batch["label"]})

    votes = (
        examples_df.mapInArrow(leave_one_out, "vote double, label int")
        .groupBy("vote", "label")
        .count()
        .toArrow()
    )
    votes = votes.sort_by([("vote", "ascending"), ("label", "ascending")])
    slope, intercept = fit_platt(*(column.to_numpy() for column in votes.columns))
    return replace(model, slope=slope, intercept=intercept)


def _build_indexed_model(
    examples_df: DataFrame,
    vocabulary: pa.Array,
    idf: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    distinct_df = examples_df.groupBy("terms", "counts").agg(
        F.min("doc_id").alias("example_id"),
        F.sum("label").alias("toxic"),
        F.count("*").alias("examples"),
    )
    rows = distinct_df.orderBy("terms", "counts").toArrow()
    row_metadata = (
        rows[name].to_numpy() for name in ("example_id", "toxic", "examples")
    )
    model = ToxicityModel(
        settings,
        vocabulary,
        idf,
        BlockMaxIndex.of(_compute_tf_idf(rows, idf)),
        *row_metadata,
    )
    return (
        _calibrate_model(
            model, examples_df.join(F.broadcast(distinct_df), ["terms", "counts"])
        )
        if len(rows)
        else model
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents. IDF is computed over all documents.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label_column``; null and conflicting labels are ignored.
    With no examples, the model scores every text as 0.
    """
    labelled_df = sample_labelled_documents(
        documents, labels, label_column, settings.max_examples, settings.seed
    )
    with cached(_with_minhash(labelled_df)) as sample_df:
        vocabulary = _select_discriminative_terms(
            _deduplicate_by_minhash(sample_df), settings
        )
        corpus_df = _with_term_counts(
            documents.select(doc_id(), sanitize_text()), vocabulary, settings
        )
        idf = _compute_idf(corpus_df, len(vocabulary))
        with cached(
            _with_term_counts(_deduplicate_by_minhash(sample_df), vocabulary, settings)
        ) as examples_df:
            return _build_indexed_model(examples_df, vocabulary, idf, settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's probability ``score``, uncalibrated ``vote``, matched ``terms`` and ``neighbours``.

    Scores depend only on the text, so duplicate rows score the same and no shuffle is needed. Similarity ties are
    broken by index position. A text that shares no term with any example, including null or empty text, has no
    neighbours and gets the base toxicity rate of such examples. Other columns are ignored, and empty input
    returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic_share = np.append(
            model.toxic / model.examples, 0
        )  # the extra entry is for row -1, a missing neighbour
        for batch in _count_terms(batches, model.vocabulary, model.settings):
            queries = _compute_tf_idf(batch, model.idf)
            rows, similarity = model.index.search(queries, model.settings.neighbours)
            votes = model.vote(
                similarity, toxic_share[rows], batch["words_per_term"].to_numpy()
            )
            is_match = rows >= 0
            neighbours = pa.StructArray.from_arrays(
                [
                    model.example_ids[rows[is_match]],
                    np.minimum(similarity[is_match], 1),
                    toxic_share[rows[is_match]],
                ],
                ["example_id", "similarity", "toxic_share"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(model.slope * votes + model.intercept),
                    "vote": votes,
                    "terms": to_list_array(
                        model.vocabulary.take(queries.terms), queries.offsets
                    ),
                    "neighbours": to_list_array(
                        neighbours, lengths_to_offsets(is_match.sum(axis=1))
                    ),
                }
            )

    return documents.select(doc_id(), sanitize_text()).mapInArrow(
        score_batches, SCORE_SCHEMA
    )
