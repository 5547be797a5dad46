"""Suffix array construction by bucket-pointer refinement, based on Schürmann and Stoye (2007).

Suffixes are first bucketed by their leading eight bytes, and each has a pointer to the start of its bucket. A bucket
whose suffixes share a ``d``-byte prefix is refined by sorting on the pointers of the suffixes ``d``, ``2d``, ...
bytes later. Pointers are updated immediately, so subsequent buckets are sorted on the refined keys.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cratewise.llm.arrays import run_start_mask

GRAM_BYTES = 8
SUFFIXES_AT_A_TIME = 1 << 14


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by at least their first ``depth`` bytes."""
    size = len(data)
    suffix_array = np.arange(size)
    pointers = np.zeros(
        size + 1, np.uint64
    )  # The last entry is a sentinel for offsets past the end and sorts first

    def refine_buckets(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort these suffix array positions by key, update the bucket pointers and return the positions still tied."""
        sort_order = np.argsort(keys)
        suffix_array[positions] = suffixes = suffix_array[positions[sort_order]]
        is_bucket_start = run_start_mask(keys[sort_order])
        pointers[suffixes] = np.maximum.accumulate((positions + 1) * is_bucket_start)
        return positions[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    prefixes = np.ndarray(
        size, ">u8", np.append(data, np.zeros(GRAM_BYTES, np.uint8)), strides=(1,)
    )
    tied = refine_buckets(np.arange(size), prefixes.astype(np.uint64))
    sorted_depth = GRAM_BYTES
    pointer_bits = max(size.bit_length(), 1)
    pointers_per_key = 64 // pointer_bits
    while len(tied) and sorted_depth < depth:
        bucket_starts = (
            pointers[suffix_array[tied[::SUFFIXES_AT_A_TIME]]].astype(np.int64) - 1
        )
        still_tied = []
        for positions in np.split(
            tied, np.searchsorted(tied, np.unique(bucket_starts))[1:]
        ):
            suffixes = suffix_array[positions]
            keys = pointers[suffixes]
            for step in range(1, pointers_per_key):
                keys = keys << np.uint64(pointer_bits) | pointers.take(
                    suffixes + step * sorted_depth, mode="clip"
                )
            still_tied.append(refine_buckets(positions, keys))
        tied = np.concatenate(still_tied)
        sorted_depth = sorted_depth * pointers_per_key
    return suffix_array


def find_repeated_windows(
    data: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the offsets whose ``length``-byte window occurs more than once.

    ``copies`` is the number of occurrences that the window at each offset represents, or 0 where no window starts.
    Equal windows are adjacent in the suffix array, so only adjacent entries are compared.
    """
    suffix_array = build_suffix_array(data, length)
    suffix_array = suffix_array[copies[suffix_array] > 0]
    windows = sliding_window_view(data, length)
    is_group_start = np.ones(len(suffix_array), bool)
    candidates = np.flatnonzero(
        windows[suffix_array[1:], -1] == windows[suffix_array[:-1], -1]
    )
    for chunk in np.split(
        candidates, range(SUFFIXES_AT_A_TIME, len(candidates), SUFFIXES_AT_A_TIME)
    ):
        is_group_start[chunk + 1] = (
            windows[suffix_array[chunk]] != windows[suffix_array[chunk + 1]]
        ).any(axis=1)
    group_ids = np.cumsum(is_group_start) - 1
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array] = (
        np.bincount(group_ids, copies[suffix_array])[group_ids] > 1
    )
    return is_repeated
