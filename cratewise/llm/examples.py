"""Labelled examples for the classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.words import doc_id, sanitize_text


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``folds`` deterministic folds. Null ids match no fold."""
    return (F.crc32(doc_id().cast("string").cast("binary")) % folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` examples with ``doc_id``, ``label`` (0 or 1), ``text`` and the seeded hash ``draw``.

    Ids are sampled first and then broadcast, so only the sampled texts are shuffled. Null ids, labels other than 0
    and 1, and ids with conflicting labels are excluded. If several documents share an id, the lexicographically
    smallest text is used.
    """
    consistent_labels = (
        labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    sampled_labels = (
        consistent_labels.join(
            documents.select(doc_id()).distinct(), "doc_id", "left_semi"
        )
        .select("doc_id", "label", F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(limit)
    )
    sampled_documents = documents.select(doc_id(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_documents.groupBy("doc_id", "label", "draw").agg(
        F.min(sanitize_text()).alias("text")
    )


@contextmanager
def cached(sample: DataFrame) -> Iterator[DataFrame]:
    """Persist a bounded sample to executor disk during training. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield sample.persist(StorageLevel.DISK_ONLY)
    finally:
        sample.unpersist()
