"""Executor-side helpers for ragged arrays, stored as flat values plus row start offsets and a final end offset."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def factorize(strings: pa.Array) -> np.ndarray:
    """Dictionary-encode strings as zero-based integer codes."""
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def row_histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    """Return per-row bin counts as a ``(num_rows, num_bins)`` matrix."""
    return np.bincount(
        row_indices * num_bins + bin_indices, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)


def normalize_rows(counts: np.ndarray) -> np.ndarray:
    """Normalize each row of counts to sum to 1. All-zero rows remain zero."""
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window to one value by doubling the span. The subwindows passed to ``combine`` may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array. The array must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offset_dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values in total. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, so that working memory is independent of Spark's batch size."""
    for batch in batches:
        for row_slice in iter_row_slices(bytes_of(batch[column])[1], max_bytes):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
