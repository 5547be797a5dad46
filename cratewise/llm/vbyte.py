"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): unsigned 32-bit integers in one to four bytes each.

A control byte stores the lengths of four values, two bits each, low bits first. The values' little-endian bytes go
in a separate stream. Each sequence is zero-padded to a multiple of four, so encoded sequences can be concatenated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cratewise.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

GROUP_SIZE = 4

# Lookup tables indexed by control byte: each value's byte length, offset within the group and bit mask.
_SHIFTS = 2 * np.arange(GROUP_SIZE, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_BYTES_IN_USE = _MASKS.view(np.uint8) > 0


def _compute_group_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence offsets, measured in groups, and a mask of the non-padding slots."""
    group_offsets = lengths_to_offsets(-(-lengths // GROUP_SIZE))
    value_mask = np.ones(group_offsets[-1] * GROUP_SIZE, bool)
    value_mask[
        concat_ranges(group_offsets[:-1] * GROUP_SIZE + lengths, -lengths % GROUP_SIZE)
    ] = False
    return group_offsets, value_mask


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each sequence as control bytes and data bytes; ``lengths`` gives the number of values per sequence."""
    group_offsets, value_mask = _compute_group_layout(lengths)
    padded = np.zeros(len(value_mask), "<u4")
    padded[value_mask] = values
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = np.bitwise_or.reduce(
        [length_codes[slot::GROUP_SIZE] << shift for slot, shift in enumerate(_SHIFTS)]
    )
    data = padded.view(np.uint8).compress(_BYTES_IN_USE.take(control, axis=0).ravel())
    return to_binary_array(control, group_offsets), to_binary_array(
        data, lengths_to_offsets(_GROUP_BYTES.take(control))[group_offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode concatenated sequences using the control byte lookup tables."""
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    uint32_windows = np.ndarray(len(data), "<u4", padded, strides=(1,))
    starts = lengths_to_offsets(_GROUP_BYTES.take(control))[:-1, None] + _STARTS.take(
        control, axis=0
    )
    return (uint32_windows.take(starts) & _MASKS.take(control, axis=0)).ravel()[
        _compute_group_layout(lengths)[1]
    ]
