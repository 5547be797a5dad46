"""Byte-exact substring deduplication using suffix arrays that each fit in a single task.

A window is a substring of the minimum length. Its anchor (minimizer) is the smallest hash of the shorter n-grams it
contains, so equal windows have equal anchors and adjacent windows usually share one. Each text is split into segments
of windows with the same anchor, and the anchors partition the corpus suffixes so that matches are always co-located:

1. Segments whose anchor occurs only once contain no duplicates. Until they are filtered out, only hashes are shuffled.
2. Identical segments are counted, and their bytes are fetched once.
3. All segments with the same anchor go into one suffix array, which identifies the repeated windows.
4. A skewed anchor with too much text for one task, such as that of a common line, is split again using longer n-grams.

Fetching segments and removing duplicates are part of one Spark query, so they share a single shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cratewise.errors import ConfigurationError
from cratewise.functions.hashing import deterministic_salt
from cratewise.llm.arrays import (
    to_binary_array,
    bytes_of,
    run_start_mask,
    factorize,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
    slice_batches,
    reduce_sliding_windows,
)
from cratewise.llm.joins import (
    broadcast_if_small,
    lookup_join,
    row_key,
    salted_join,
    get_shuffle_partitions,
    staged,
)
from cratewise.llm.suffix_array import find_repeated_windows
from cratewise.llm.words import hash_pairs
from cratewise.runtime import materialize, union_all

SCAN_BYTES = 1 << 16
# Up to this size, four bucket pointers fit in one sort key.
SUFFIX_ARRAY_BYTES = (1 << 16) - 1
NARROWING_FACTOR = 16
RUNS_SCHEMA = "array<struct<first long, count long>>"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication.

    ``min_bytes`` is the minimum duplicate length. ``task_bytes`` is the amount of text sorted per task and does not
    affect the result.
    """

    min_bytes: int = 400
    task_bytes: int = 1 << 20


def _find_anchored_segments(
    data: np.ndarray, window_flags: np.ndarray, length: int, grams: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, window counts, anchors and anchor counts of segments of at most ``grams`` windows.

    ``window_flags`` is 1 for each window of ``data`` that lies within one text, or 2 if it is that text's first window.
    Anchor counts may be too high but never too low, so a segment with an internal repeat has a count of at least two.
    """
    hashes = hash_pairs(
        reduce_sliding_windows(data.astype(np.uint64), length - grams + 1, hash_pairs),
        np.uint64(0),
    )
    anchors = reduce_sliding_windows(hashes, grams, np.minimum)
    boundaries = np.append(
        np.flatnonzero(
            run_start_mask(anchors)
            | run_start_mask(window_flags > 0)
            | (window_flags == 2)
        ),
        len(anchors),
    )
    is_valid = window_flags[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid]
    segment_counts = -((starts - ends) // grams)
    starts = np.repeat(starts, segment_counts) + grams * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    nearby_hashes = sliding_window_view(
        np.append(hashes, ~hashes[-1:].repeat(grams)), 2 * grams - 1
    )[starts]
    anchor_counts = np.count_nonzero(nearby_hashes == anchors[starts, None], axis=1)
    return (
        starts,
        np.minimum(np.repeat(ends, segment_counts) - starts, grams),
        anchors[starts].view(np.int64),
        anchor_counts,
    )


def _stretches(texts: DataFrame, length: int, grams: int) -> DataFrame:
    """Split texts into segments, returning each one's ``text_key``, position, ``anchor`` and 128-bit ``digest``."""

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes", SCAN_BYTES):
            data, offsets = bytes_of(batch["bytes"])
            window_flags = np.zeros(max(len(data) - length + 1, 0), np.uint8)
            for start, end in zip(offsets[:-1], offsets[1:]):
                if end - start >= length:
                    window_flags[start : end - length + 1], window_flags[start] = 1, 2
            for chunk_start in range(0, len(window_flags), SCAN_BYTES):
                chunk = data[chunk_start : chunk_start + SCAN_BYTES + length - 1]
                starts, window_counts, anchors, anchor_counts = _find_anchored_segments(
                    chunk,
                    window_flags[chunk_start : chunk_start + SCAN_BYTES],
                    length,
                    grams,
                )
                content, row_indices = (
                    chunk.tobytes(),
                    np.searchsorted(offsets, chunk_start + starts, side="right") - 1,
                )
                ends = (starts + window_counts + length - 1).tolist()
                digests = [
                    xxh3_128_digest(content[segment_start:end])
                    for segment_start, end in zip(starts.tolist(), ends)
                ]
                yield pa.record_batch(
                    {
                        "text_key": batch["text_key"].take(row_indices),
                        "copies": batch["copies"].take(row_indices),
                        "first": chunk_start + starts - offsets[row_indices],
                        "count": window_counts,
                        "anchor": anchors,
                        "sightings": anchor_counts,
                        "digest": pa.array(digests, pa.binary()),
                    }
                )

    segment_fields = (
        "first long, count long, anchor long, sightings long, digest binary"
    )
    return texts.mapInArrow(
        split_into_segments,
        f"{texts.select('text_key', 'copies').schema.toDDL()}, {segment_fields}",
    )


def _with_segment_bytes(
    distinct_segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each distinct segment from the text identified by its ``text_key``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        for batch in slice_batches(batches, "bytes"):
            # Duplicate rows are adjacent after the join, and only the first is needed.
            keys = [last_key, *batch["text_key"].to_pylist()]
            batch = batch.filter([key != prev_key for prev_key, key in pairwise(keys)])
            last_key = keys[-1]
            data, offsets = bytes_of(batch["bytes"])
            segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths())
                + segments["first"].to_numpy()
            )
            ends, content = (
                starts + segments["count"].to_numpy() + length - 1,
                data.tobytes(),
            )
            segment_bytes = pa.array(
                [
                    content[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
                pa.binary(),
            )
            yield segments.drop_columns(["first", "count"]).append_column(
                "bytes", segment_bytes
            )

    segment_metadata = distinct_segments.drop("text_key")
    segments_by_text = distinct_segments.groupBy("text_key").agg(
        F.collect_list(F.struct(*segment_metadata.columns)).alias("wanted")
    )
    texts_with_segments = texts.select("text_key", "bytes").join(
        segments_by_text, "text_key"
    )
    return texts_with_segments.mapInArrow(
        extract_segments,
        f"{segment_metadata.drop('first', 'count').schema.toDDL()}, bytes binary",
    )


def _find_runs_in_segments(segments: pa.Table, length: int) -> pa.Table:
    """Find the runs of repeated windows in each segment. The input must include every segment for its anchors."""
    _, distinct_indices = np.unique(
        factorize(segments["digest"].combine_chunks()), return_index=True
    )
    segments = segments.take(distinct_indices).sort_by("anchor")
    data, offsets = bytes_of(segments["bytes"].combine_chunks())
    copies = np.zeros(len(data), np.uint8)
    window_counts = np.diff(offsets) - length + 1
    copies[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(segments["copies"].to_numpy(), 2), window_counts
    )

    is_repeated = np.zeros(len(data), bool)
    anchor_offsets = np.append(
        offsets[:-1][run_start_mask(segments["anchor"].to_numpy())], len(data)
    )
    for anchor_slice in iter_row_slices(anchor_offsets, SUFFIX_ARRAY_BYTES):
        byte_slice = slice(
            anchor_offsets[anchor_slice.start], anchor_offsets[anchor_slice.stop]
        )
        is_repeated[byte_slice] = find_repeated_windows(
            data[byte_slice], copies[byte_slice], length
        )

    is_run_start = run_start_mask(is_repeated)
    is_run_start[offsets[:-1]] = True
    boundaries = np.append(np.flatnonzero(is_run_start), len(data))
    run_starts = boundaries[:-1][is_repeated[boundaries[:-1]]]
    run_lengths = np.diff(boundaries)[is_repeated[boundaries[:-1]]]
    run_offsets = np.searchsorted(run_starts, offsets)
    runs = pa.StructArray.from_arrays(
        [run_starts - offsets[offsets_to_row_indices(run_offsets)], run_lengths],
        ["first", "count"],
    )
    segment_runs = pa.table(
        {"digest": segments["digest"], "runs": to_list_array(runs, run_offsets)}
    )
    return segment_runs.filter(np.diff(run_offsets) > 0)


def _find_repeated_runs(
    texts: DataFrame, settings: SubstringDedupSettings, grams: int
) -> DataFrame:
    """Find runs of repeated windows (``text_key, first, count``), counting each text's ``bytes`` ``copies`` times."""
    length = settings.min_bytes
    segments = staged(_stretches(texts, length, grams))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("sightings") * F.col("copies")).alias("count")
    )
    repeated_anchors = materialize(anchor_counts.filter("count > 1"))
    candidates = staged(
        salted_join(
            segments.drop("sightings"),
            repeated_anchors.select("anchor"),
            ["anchor"],
            "inner",
            repeated_anchors,
        )
    )

    distinct_segments = candidates.groupBy("anchor", "digest", "count").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("text_key", "first")).alias("place"),
    )
    distinct_segments = staged(
        distinct_segments.select("anchor", "digest", "count", "copies", "place.*")
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum(F.col("count") + length - 1).alias("volume")
    )
    # An anchor that covers the whole window has one distinct segment, so recursion ends at grams == 1 at the latest.
    is_skewed = (F.col("volume") > settings.task_bytes) & F.lit(grams > 1)
    total_bytes, num_skewed_anchors = anchor_sizes.select(
        F.sum("volume"), F.count_if(is_skewed)
    ).first()

    regular_segments, runs = distinct_segments, []
    if num_skewed_anchors:
        flagged_segments = lookup_join(
            distinct_segments, anchor_sizes.filter(is_skewed), ["anchor"], "left"
        )
        regular_segments, skewed_segments = (
            flagged_segments.filter(predicate("volume")).drop("volume")
            for predicate in (F.isnull, F.isnotnull)
        )
        source_texts = texts.join(
            broadcast_if_small(skewed_segments.select("text_key").distinct()),
            "text_key",
            "left_semi",
        )
        segment_texts = staged(
            _with_segment_bytes(skewed_segments, source_texts, length)
        ).withColumnRenamed("digest", "text_key")
        skewed_runs = _find_repeated_runs(
            segment_texts, settings, max(grams // NARROWING_FACTOR, 1)
        )
        runs.append(
            staged(
                skewed_runs.groupBy("text_key").agg(
                    F.collect_list(F.struct("first", "count")).alias("runs")
                )
            )
        )

    num_shards = max(
        (total_bytes or 0) // settings.task_bytes, get_shuffle_partitions(texts)
    )
    segments_by_shard = (
        _with_segment_bytes(regular_segments, texts, length)
        .withColumn("shard", deterministic_salt("anchor", pieces=num_shards))
        .groupBy("shard")
    )
    runs.append(
        segments_by_shard.applyInArrow(
            lambda table: _find_runs_in_segments(table, length),
            f"digest binary, runs {RUNS_SCHEMA}",
        )
    )

    segment_runs = union_all(df.toDF("digest", "runs") for df in runs)
    digest_counts = distinct_segments.select("digest", "copies")
    occurrences = candidates.select("text_key", "first", "digest")
    text_runs = salted_join(
        occurrences,
        segment_runs,
        ["digest"],
        "inner",
        digest_counts.withColumnRenamed("copies", "count"),
    )
    text_runs = text_runs.withColumn("run", F.explode("runs"))
    return text_runs.select(
        "text_key", (F.col("first") + F.col("run.first")).alias("first"), "run.count"
    )


def _merge_runs_into_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge runs of repeated windows into maximal byte ``spans`` for each ``text_key``."""
    end = F.col("first") + F.col("count") + length - 1
    intervals = runs.select(
        "text_key", F.col("first").alias("start"), end.alias("end")
    ).distinct()
    window_spec = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = intervals.withColumn(
        "gap", F.col("start") > prev_max_end
    ).withColumn("span", F.count_if("gap").over(window_spec))
    spans = with_span_ids.groupBy("text_key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes"):
        data, offsets = bytes_of(batch["bytes"])
        spans = batch["spans"].flatten()
        span_offsets = lengths_to_offsets(batch["spans"].value_lengths().to_numpy())
        boundaries = (
            np.column_stack([spans.field("start"), spans.field("end")])
            + offsets[offsets_to_row_indices(span_offsets), None]
        )
        lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        remaining = to_binary_array(
            retained_bytes, offsets - lengths_to_offsets(lengths[1::2])[span_offsets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": batch["spans"],
                "remaining": remaining,
            }
        )


def remove_duplicate_substrings(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (end-exclusive) and the ``remaining`` bytes for every row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, including
    in the same text. Matches may overlap but never span texts. All occurrences are removed, so no tie-breaking is
    needed, and duplicate rows match each other. A span boundary may split a multi-byte character. Texts shorter than
    the minimum, including null and empty ones, lose no bytes. Other columns are ignored; empty input returns no rows.
    """
    if min(settings.min_bytes, settings.task_bytes) < 1:
        raise ConfigurationError("min_bytes and task_bytes must be positive")
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = documents.select(
        row_key().alias("text_key"),
        F.lit(1).cast("long").alias("copies"),
        text_bytes.alias("bytes"),
    )
    runs = _find_repeated_runs(
        texts, settings, grams=max(3 * settings.min_bytes // 4, 1)
    )
    texts_with_spans = texts.join(
        _merge_runs_into_spans(runs, settings.min_bytes), "text_key", "left"
    )
    return texts_with_spans.select(
        "text_key.doc_id", "bytes", F.coalesce("spans", F.array()).alias("spans")
    ).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, remaining binary",
    )
