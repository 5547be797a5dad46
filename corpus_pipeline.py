"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratewise.llm.exact_dedup import drop_exact_duplicates
from cratewise.llm.joins import staged
from cratewise.llm.mixing import mix_sources
from cratewise.llm.packing import pack
from cratewise.llm.quality import drop_low_quality
from cratewise.llm.queries import (
    MIN_QUALITY_SCORE,
    NEAR_DEDUP_SETTINGS,
    TRAINING_MIX,
    train_quality_model,
    read_documents,
)
from cratewise.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, NEAR_DEDUP_SETTINGS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each source to its target weight. Each document appears zero, one or two times."""
    return mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, assigning copies of the same document to different sequences."""
    return pack(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet in the shared directory.

    See the individual operators for edge-case handling. An empty corpus produces an empty result.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
