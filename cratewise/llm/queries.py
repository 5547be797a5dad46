"""Entry points that run each operator on a full table of a corpus folder, using the production settings.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet`` (``doc_id``,
``quality``, ``toxic``) and ``pages.parquet`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.errors import ConfigurationError
from cratewise.llm.divergence import check_divergence, build_language_profiles
from cratewise.llm.exact_dedup import find_exact_duplicates
from cratewise.llm.examples import in_fold
from cratewise.llm.mixing import MixSettings, plan_mix, cyclic_weights
from cratewise.llm.packing import pack
from cratewise.llm.quality import QualityModel, fit_quality, score_quality
from cratewise.llm.simhash import SimHashSettings, find_near_duplicates
from cratewise.llm.style_tree import extract_main_text
from cratewise.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from cratewise.llm.token_files import read_token_files, write_token_files
from cratewise.llm.toxicity import fit_toxicity, score_toxicity
from cratewise.runtime import repartition_if_needed
from cratewise.sources.files import create_scratch_dir

# These folds are held out from training so that they can be used to measure accuracy.
TOXICITY_TEST_FOLD = {"fold": 0, "folds": 5}
QUALITY_TEST_FOLD = {"fold": 2, "folds": 4}
MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.7
NEAR_DEDUP_SETTINGS = SimHashSettings(shingle_words=4, max_distance=4)
TRAINING_MIX = MixSettings(cyclic_weights(3, 1, 2), volume=1.5, max_repeats=2)
SUBSTRING_DEDUP_SETTINGS = SubstringDedupSettings(min_bytes=400)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table from a corpus folder."""
    return repartition_if_needed(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )


def _read_training_labels(
    spark: SparkSession, folder: str, is_held_out: Column
) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").filter(~is_held_out)


def _build_predictions(
    scores: DataFrame, is_held_out: Column, min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    evidence_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *evidence_cols,
    )


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's labelled documents, excluding the test fold."""
    return fit_quality(
        read_documents(spark, folder),
        _read_training_labels(spark, folder, in_fold(**QUALITY_TEST_FOLD)),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, distances from the nearest language profile and whether it is kept."""
    documents = read_documents(spark, folder)
    return check_divergence(documents, build_language_profiles(documents))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting terms and labelled examples."""
    documents = read_documents(spark, folder)
    is_held_out = in_fold(**TOXICITY_TEST_FOLD)
    model = fit_toxicity(documents, _read_training_labels(spark, folder, is_held_out))
    return _build_predictions(
        score_toxicity(documents, model), is_held_out, MIN_TOXIC_SCORE
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    mix = plan_mix(read_documents(spark, folder), TRAINING_MIX)
    sampled = mix.picks.withColumns(
        {"copies": F.size("taken_for"), "row": F.explode(F.sequence(F.lit(1), "rows"))}
    )
    with_targets = sampled.join(
        F.broadcast(mix.sources), F.col("sources")[0].eqNullSafe(F.col("source"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return with_targets.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document kept from that group."""
    return find_exact_duplicates(read_documents(spark, folder)).drop("row_key")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(
        read_documents(spark, folder), NEAR_DEDUP_SETTINGS
    ).drop("row_key")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, with its highest-weighted passage."""
    scores = score_quality(
        read_documents(spark, folder), train_quality_model(spark, folder)
    )
    return _build_predictions(scores, in_fold(**QUALITY_TEST_FOLD), MIN_QUALITY_SCORE)


def token_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    output_dir = create_scratch_dir(spark)
    write_token_files(
        read_documents(spark, folder),
        output_dir,
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-word sequences and return the sequence assigned to each document chunk."""
    return pack(read_documents(spark, folder))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    pages = repartition_if_needed(
        spark.read.parquet(f"{folder}/pages.parquet"), "page_id"
    )
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 400 bytes or more, with a hash of the rest."""
    return remove_duplicate_substrings(
        read_documents(spark, folder), SUBSTRING_DEDUP_SETTINGS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
