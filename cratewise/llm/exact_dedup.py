"""Exact deduplication: count fingerprints in quotient filters, then verify candidates byte by byte.

Each partition counts its fingerprints in small filters, one per shard of the fingerprint space, which are then merged
by shard. A text whose fingerprint occurs once is guaranteed to be unique; only the remaining texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.llm.arrays import run_start_mask
from cratewise.llm.joins import lookup_join, row_key, get_shuffle_partitions, staged
from cratewise.llm.quotient_filter import QuotientFilter
from cratewise.llm.words import doc_id, text_without_whitespace

FINGERPRINTS_PER_FLUSH = 1 << 21


def _fingerprint(content: Column) -> Column:
    return F.xxhash64(content)


def _dedup_sort_key(length: Column, row: Column) -> Column:
    """Build a key whose minimum is the row to keep: longest text, then lowest id (nulls last), then lowest ``row``."""
    negated_length = -F.coalesce(length, F.lit(0))
    return F.struct(
        negated_length.alias("shortness"),
        F.isnull(doc_id()).alias("unnamed"),
        doc_id(),
        row.alias("row"),
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, shards: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its count in ``copies``.

    Counts are pre-aggregated within each partition, so a hot fingerprint does not skew its shard.
    """

    def build_shard_filters(buffer: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(buffer).view(np.uint64)
        values = values[np.argsort(values % np.uint64(shards))]
        shard_ids = (values % np.uint64(shards)).astype(np.int64)
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        filters = [
            QuotientFilter.of(shard_values).to_bytes()
            for shard_values in np.split(values, shard_starts)[1:]
        ]
        return pa.record_batch(
            {"shard": shard_ids[shard_starts], "filter": pa.array(filters, pa.binary())}
        )

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffer)) >= FINGERPRINTS_PER_FLUSH:
                yield build_shard_filters(buffer)
                buffer = []
        if buffer:
            yield build_shard_filters(buffer)

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = QuotientFilter.of(np.zeros(0, np.uint64))
        for batch in batches:
            merged = QuotientFilter.merged(
                [merged, *map(QuotientFilter.from_bytes, batch["filter"].to_pylist())]
            )
        values, counts = merged.items()
        yield pa.record_batch(
            {
                "fingerprint": values[counts > 1].view(np.int64),
                "copies": counts[counts > 1],
            }
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long, copies long"
    )


def find_exact_duplicates(documents: DataFrame, shards: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for every input row.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts form one group;
    the digest is computed on this normalised text. The row with the longest original text is kept, with ties broken
    by lowest id (nulls last). Exactly one row per group is ``kept``, even if rows are identical. Other columns are
    ignored, and empty input produces no rows. ``shards`` defaults to the session's shuffle partition count; a shard's
    filter uses about 20 bytes per distinct text.
    """
    shards = shards or get_shuffle_partitions(documents)
    rows = documents.select(
        row_key(),
        F.length("text").alias("length"),
        text_without_whitespace().alias("content"),
    )
    rows = rows.withColumn("fingerprint", _fingerprint(F.col("content")))

    is_candidate = F.col("copies").isNotNull()
    joined = staged(
        lookup_join(
            rows,
            find_duplicate_fingerprints(rows, shards),
            ["fingerprint"],
            "left",
            load="copies",
        ).select(
            F.col("row_key.doc_id"),
            "row_key",
            "length",
            "fingerprint",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(is_candidate, F.col("content")).alias("content"),
        )
    )

    candidates = joined.filter(F.col("content").isNotNull())
    sort_key = _dedup_sort_key(F.col("length"), F.col("row"))
    groups = candidates.groupBy("fingerprint", "content").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    verified = lookup_join(
        candidates, groups, ["fingerprint", "content"], "inner", load="group_size"
    )
    unique = joined.filter(F.isnull("content")).withColumns(
        {"keeper": sort_key, "group_size": F.lit(1).cast("long")}
    )
    return unique.unionByName(verified).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame, shards: int | None = None) -> DataFrame:
    """Deduplicate documents using the rules of ``find_exact_duplicates``, preserving all columns.

    Ties on length and id are broken by a hash of the whole row. Full documents are split by fingerprint count, so no
    result has to be joined back: a unique text is shuffled at most once, and not at all when the duplicate
    fingerprints are few enough to broadcast.
    """
    rows = documents.select(
        _fingerprint(text_without_whitespace()).alias("fingerprint"),
        F.struct("*").alias("document"),
    )
    duplicate_fingerprints = find_duplicate_fingerprints(
        rows, shards or get_shuffle_partitions(documents)
    )
    joined = lookup_join(
        rows, duplicate_fingerprints, ["fingerprint"], "left", load="copies"
    )

    unique = joined.filter(F.isnull("copies")).select("document")
    candidates = joined.filter(F.col("copies").isNotNull()).select(
        "*", "document.doc_id", "document.text"
    )
    canonical = F.min_by(
        "document", _dedup_sort_key(F.length("text"), F.xxhash64(F.to_json("document")))
    )
    verified = (
        candidates.groupBy("fingerprint", text_without_whitespace())
        .agg(canonical.alias("document"))
        .select("document")
    )
    return unique.union(verified).select("document.*")
