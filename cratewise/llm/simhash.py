"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) indexed in sharded BK-trees.

Random 64-bit fingerprints are all about 32 bits apart, so a single tree would prune poorly. Fingerprints are therefore
bucketed first, as in Manku, Jain and Das Sarma (2007): if the bits are split into ``radius + n`` blocks, any two within
the radius match on at least ``n`` whole blocks. Each bucket has its own tree, and no matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.errors import ConfigurationError
from cratewise.llm.arrays import (
    bytes_of,
    row_histograms,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    slice_batches,
)
from cratewise.llm.bk_tree import BKForest
from cratewise.llm.components import (
    STAR_SCHEMA,
    connected_components,
    contract_to_stars,
)
from cratewise.llm.joins import (
    broadcast_if_small,
    lookup_join,
    row_key,
    filter_kept_documents,
)
from cratewise.llm.words import Words, hash_slices, sanitize_text
from cratewise.runtime import materialize

SIMHASH_BITS = 64
MAX_MATCHING_BLOCKS = 3
TREE_COLUMNS = ("buckets", "slots", "values")

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Shingles of ``shingle_words`` words are hashed with ``seed``. Two fingerprints match if their Hamming distance is
    at most ``max_distance``. The other settings only affect partitioning, never the result: buckets are sized to hold
    ``tree_size`` random fingerprints, and each task holds about ``shard_size`` tree nodes in total.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    tree_size: int = 256
    shard_size: int = 16_384


def compute_fingerprints(texts: pa.Array, settings: SimHashSettings) -> np.ndarray:
    """Compute each text's fingerprint, setting the bits that are set in more than half of its shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle is one shingle; a text with no words has fingerprint 0.
    """
    words = Words.of(pc.ascii_lower(texts.cast(pa.string())))
    data, word_starts = bytes_of(pc.binary_join_element_wise(words.values, "", " "))
    shingle_counts = np.maximum(
        words.counts - settings.shingle_words + 1, words.counts > 0
    )
    row_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = np.minimum(starts + settings.shingle_words, words.offsets[1:][row_indices])
    hashes = hash_slices(
        data, word_starts[starts], word_starts[ends] - 1, settings.seed
    )

    hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    bit_counts = np.hstack(
        [
            row_histograms(row_indices, values, len(texts), 256) @ _BYTE_TO_BITS
            for values in hash_bytes
        ]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def bucket_masks(num_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Return signed bit masks such that any two matching fingerprints are equal under at least one mask."""
    for matching_blocks in range(1, MAX_MATCHING_BLOCKS + 1):
        num_blocks = settings.max_distance + matching_blocks
        if num_fingerprints <= settings.tree_size * 2 ** (
            SIMHASH_BITS * matching_blocks / num_blocks
        ):
            break
    block_sets = combinations(range(num_blocks), matching_blocks)
    masks = [
        sum(1 << bit for bit in range(SIMHASH_BITS) if bit % num_blocks in block_set)
        for block_set in block_sets
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shards(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build one row per ``part`` of each ``shard`` of buckets, holding its BK-trees and its fingerprints as probes.

    A shard has a single part unless it is skewed by a large cluster of near duplicates in one of its buckets.
    """

    def build_forest(key: tuple, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("fingerprint")
        buckets = entries["bucket"].to_numpy()
        values = entries["fingerprint"].to_numpy()
        arrays = vars(BKForest.of(buckets, values)) | {
            "probe_buckets": buckets,
            "probes": values,
        }
        list_columns = {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
        return pa.table({"shard": [key[0]], "part": [key[1]]} | list_columns)

    num_fingerprints = fingerprints.count()
    masks = bucket_masks(num_fingerprints, settings)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    entries = entries.withColumn(
        "shard",
        F.pmod(
            "bucket", F.lit(num_fingerprints * len(masks) // settings.shard_size + 1)
        ),
    )
    skewed_shards = (
        entries.groupBy("shard")
        .agg(F.floor(F.count("*") / settings.shard_size).alias("parts"))
        .filter("parts > 1")
    )
    entries = lookup_join(entries, skewed_shards, ["shard"], "left")
    entries = entries.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    )
    array_fields = ", ".join(
        f"{name} array<long>" for name in (*TREE_COLUMNS, "probe_buckets", "probes")
    )
    return materialize(
        entries.groupBy("shard", "part").applyInArrow(
            build_forest, f"shard long, part long, {array_fields}"
        )
    )


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each ``fingerprint`` that matches another, with the id of its connected ``component``.

    The input must be a materialized table of distinct fingerprints. Trees are joined to probes by shard, and broadcast
    if small enough. Matches are contracted to star graphs locally, so a large cluster's pairs are never written out.
    """

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                *tree_arrays, buckets, probes = (cell.values.to_numpy() for cell in row)
                forest = BKForest(*tree_arrays)
                nodes, node_indices = np.unique(
                    np.concatenate([probes, forest.values]), return_inverse=True
                )
                matches = forest.within(buckets, probes, settings.max_distance)
                yield contract_to_stars(
                    nodes,
                    (
                        (node_indices[probe], node_indices[len(probes) + node])
                        for probe, node in matches
                    ),
                )

    shards = _build_shards(fingerprints, settings)
    trees = broadcast_if_small(shards.select("shard", "part", *TREE_COLUMNS))
    parts_to_probe = F.explode(F.sequence(F.lit(0), "part")).alias("part")
    probes = shards.select(
        "shard", parts_to_probe, "probe_buckets", "probes"
    ).repartition("shard", "part")
    probes_with_trees = probes.join(trees, ["shard", "part"]).select(
        *TREE_COLUMNS, "probe_buckets", "probes"
    )
    return connected_components(
        probes_with_trees.mapInArrow(probe_trees, STAR_SCHEMA)
    ).withColumnRenamed("node", "fingerprint")


def find_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for every input row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is ``kept``. Null
    ids sort last, a hash of the text breaks ties between equal ids, and duplicate rows get identical results. Texts
    with no words have fingerprint 0 and match like any other. Other columns are ignored; empty input returns no rows.
    """
    if (
        settings.shingle_words < 1
        or not 0 <= settings.max_distance <= SIMHASH_BITS // 4
    ):
        raise ConfigurationError(
            f"shingle_words must be positive and max_distance from 0 to {SIMHASH_BITS // 4}"
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": compute_fingerprints(batch["text"], settings),
                }
            )

    schema = "row_key struct<doc_id long, content long>, fingerprint long"
    doc_fingerprints = materialize(
        documents.select(row_key(), sanitize_text()).mapInArrow(
            fingerprint_batches, schema
        )
    )
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )

    components = broadcast_if_small(
        cluster_fingerprints(distinct_fingerprints, settings)
    )
    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_rows = duplicates.groupBy("component").agg(
        F.min("first")["row_key"].alias("keeper")
    )
    canonical_lookup = lookup_join(
        duplicates, canonical_rows, ["component"], "inner"
    ).select("fingerprint", "keeper", "copies")

    canonical_key = F.coalesce("keeper", "row_key")
    return lookup_join(
        doc_fingerprints, canonical_lookup, ["fingerprint"], "left", load="copies"
    ).select(
        "row_key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), SIMHASH_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``find_near_duplicates``."""
    return filter_kept_documents(documents, find_near_duplicates(documents, settings))
