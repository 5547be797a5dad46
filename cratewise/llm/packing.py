"""Pack documents into training sequences using best-fit bin packing with source and cluster constraints.

Documents are hash-partitioned into shards of a few thousand, without grouping by source or cluster, and each shard is
packed independently, longest first. Sharding wastes about one sequence per shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratewise.errors import ConfigurationError
from cratewise.llm.words import doc_id, document_size, text_without_whitespace
from cratewise.runtime import materialize

PLACEMENT_SCHEMA = "doc_id long, copy long, start long, length long, source string, cluster long, bin_id long, bin_offset long"
BINS_PER_SHARD = 1 << 32


@dataclass(frozen=True)
class PackingRules:
    """Per-bin constraints: at most ``capacity`` tokens and ``max_sources`` sources, and no ``rival_sources`` pair."""

    capacity: int = 2_048
    max_sources: int = 4
    rival_sources: Sequence[tuple[str | None, str | None]] = ()
    shard_documents: int = 4_096


class Item(NamedTuple):
    """A chunk to pack. ``source`` and ``cluster`` are single bits; ``rivals`` is a bitmask of conflicting sources."""

    length: int
    cluster: int
    source: int
    rivals: int


@dataclass(slots=True)
class _Bin:
    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    items: Sequence[Item], capacity: int, max_sources: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin index, offset) for each item, choosing the tightest compatible bin. Ties go to the oldest bin."""
    bins: list[_Bin] = []
    by_residual: list[tuple[int, int]] = []
    for _, cluster_items in groupby(items, key=lambda item: item.cluster):
        # Temporarily exclude bins that contain this cluster, to avoid rescanning them for every duplicate.
        excluded_bins = []
        for item in cluster_items:
            residual, bin_index = capacity, len(bins)
            position = bisect_left(by_residual, (item.length, 0))
            while position < len(by_residual):
                candidate = bins[by_residual[position][1]]
                if candidate.clusters & item.cluster:
                    excluded_bins.append(by_residual.pop(position))
                elif (
                    candidate.sources & item.rivals
                    or (candidate.sources | item.source).bit_count() > max_sources
                ):
                    position += 1
                else:
                    residual, bin_index = by_residual.pop(position)
                    break
            else:
                bins.append(_Bin())
            bins[bin_index].sources |= item.source
            bins[bin_index].clusters |= item.cluster
            if residual > item.length:
                excluded_bins.append((residual - item.length, bin_index))
            yield bin_index, capacity - residual
        for entry in excluded_bins:
            insort(by_residual, entry)


def _make_bit_allocator() -> defaultdict:
    """Return a mapping that assigns the next unused bit to each new key."""
    bits = defaultdict(lambda: 1 << len(bits))
    return bits


def _pack_shard(
    shard_id: int, documents: pa.Table, num_shards: int, rules: PackingRules
) -> list[dict]:
    sorted_documents = documents.sort_by(
        [(name, "ascending") for name in ("cluster", "doc_id", "source", "size")]
    )
    chunks = [
        document
        | {
            "copy": copy,
            "start": start,
            "length": min(rules.capacity, document["size"] - start),
        }
        for document in sorted_documents.to_pylist()
        for copy in range(document["first_copy"], document["copies"], num_shards)
        for start in range(0, max(document["size"], 1), rules.capacity)
    ]
    nonempty_chunks = sorted(
        (chunk for chunk in chunks if chunk["length"]),
        key=lambda chunk: -chunk["length"],
    )

    source_bits = _make_bit_allocator()
    cluster_bits = _make_bit_allocator()
    conflict_masks = defaultdict(int)
    for source_a, source_b in rules.rival_sources:
        conflict_masks[source_a] |= source_bits[source_b]
        conflict_masks[source_b] |= source_bits[source_a]
    items = [
        Item(
            chunk["length"],
            cluster_bits[chunk["cluster"]],
            source_bits[chunk["source"]],
            conflict_masks[chunk["source"]],
        )
        for chunk in nonempty_chunks
    ]
    for chunk, (bin_index, offset) in zip(
        nonempty_chunks, pack_best_fit(items, rules.capacity, rules.max_sources)
    ):
        chunk.update(bin_id=shard_id * BINS_PER_SHARD + bin_index, bin_offset=offset)
    return chunks


def pack(
    documents: DataFrame,
    rules: PackingRules = PackingRules(),
    size: str | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Pack ``documents`` into bins and return one row per chunk, with its ``bin_id`` and ``bin_offset``.

    ``size`` names a token count column, where null and negative values count as 0; it defaults to the word count.
    Only documents longer than a bin are split, into chunks described by ``start`` and ``length``, and no tokens are
    dropped. A document of size 0, such as a null or empty text, produces one chunk with no bin. A bin never holds two
    chunks from the same cluster. ``cluster`` names a column of cluster ids, such as near-duplicate groups; if omitted
    or null, texts that differ only in whitespace form a cluster. Duplicate rows get a zero-based ``copy`` index and go
    to different bins. Null is treated as a regular source. Ties are broken by row content, so the result does not
    depend on partitioning. Other columns are ignored, and empty input produces no rows.
    """
    if min(rules.capacity, rules.max_sources, rules.shard_documents) < 1:
        raise ConfigurationError(
            "capacity, max_sources and shard_documents must be positive"
        )
    cluster_key = F.xxhash64(text_without_whitespace())
    if cluster:
        cluster_key = F.when(F.isnull(cluster), cluster_key).otherwise(
            F.xxhash64(cluster)
        )
    metadata_df = documents.select(
        doc_id(),
        F.col("source").cast("string"),
        cluster_key.alias("cluster"),
        document_size(size),
    )
    distinct_df = materialize(
        metadata_df.groupBy(*metadata_df.columns).agg(F.count("*").alias("copies"))
    )

    num_shards = (
        distinct_df.select(F.sum("copies")).first()[0] or 0
    ) // rules.shard_documents + 1
    sharded_df = distinct_df.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(num_shards)) - 1)),
    )
    sharded_df = sharded_df.withColumn(
        "shard",
        (
            F.pmod(F.xxhash64(*metadata_df.columns), F.lit(num_shards))
            + F.col("first_copy")
        )
        % num_shards,
    )
    schema = to_arrow_schema(StructType.fromDDL(PLACEMENT_SCHEMA))

    def pack_group(key: tuple, shard: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _pack_shard(key[0].as_py(), shard, num_shards, rules), schema
        )

    return sharded_df.groupBy("shard").applyInArrow(pack_group, PLACEMENT_SCHEMA)
