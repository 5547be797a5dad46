"""Counting quotient filter with batch construction and reads, based on Pandey, Bender, Johnson and Patro (2017)."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cratewise.llm.arrays import run_start_mask, lengths_to_offsets

FINGERPRINT_BITS = 64
MAX_LOAD_FACTOR = 0.95

_HEADER_FORMAT = "<BQ"


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of 64-bit fingerprints.

    A fingerprint's leading ``quotient_bits`` select its home slot, and only the remainder is stored. Remainders with
    the same home slot form a sorted run that starts at that slot, or is shifted right past any earlier runs. The n-th
    ``occupied`` slot corresponds to the run ending at the n-th set bit of ``run_ends``. A repeated remainder is
    followed by a slot holding its count, flagged in ``counters``, so it takes two slots however often it occurs.
    """

    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> QuotientFilter:
        """Build a filter from unsigned fingerprints in any order."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merged(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size, summing counts. Growing is lossless: bits move from remainder to quotient."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        sort_order = np.argsort(
            fingerprints, kind="stable"
        )  # A stable sort merges the already sorted runs
        group_starts = np.flatnonzero(run_start_mask(fingerprints[sort_order]))
        return cls._of_sorted(
            fingerprints[sort_order][group_starts],
            np.add.reduceat(counts[sort_order], group_starts),
        )

    @classmethod
    def _of_sorted(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        has_counter = counts > 1
        offsets = lengths_to_offsets(1 + has_counter)
        quotient_bits = max(1, int(offsets[-1] / MAX_LOAD_FACTOR).bit_length())
        quotients, remainders = np.divmod(
            fingerprints, np.uint64(1 << (FINGERPRINT_BITS - quotient_bits))
        )
        quotients = quotients.astype(np.int64)
        positions = offsets[:-1] + np.maximum.accumulate(quotients - offsets[:-1])

        size = max(1 << quotient_bits, (positions + has_counter).max(initial=0) + 1)
        slots, (occupied, run_ends, counters) = np.zeros(size, np.uint64), np.zeros(
            (3, size), bool
        )
        slots[positions], slots[positions[has_counter] + 1] = (
            remainders,
            counts[has_counter],
        )
        occupied[quotients] = counters[positions[has_counter] + 1] = True
        run_ends[(positions + has_counter)[run_start_mask(quotients[::-1])[::-1]]] = (
            True
        )
        return cls(quotient_bits, slots, occupied, run_ends, counters)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        positions = np.flatnonzero(
            _used_slot_mask(self.occupied, self.run_ends) & ~self.counters
        )
        quotients = np.flatnonzero(self.occupied)[run_indices[positions]].astype(
            np.uint64
        )
        counts = np.ones(len(positions), np.int64)
        counts[np.append(self.counters, False)[positions + 1]] = self.slots[
            self.counters
        ]
        return (
            quotients << np.uint64(FINGERPRINT_BITS - self.quotient_bits)
            | self.slots[positions],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter as a header, the three bitmaps and the used slots."""
        bitmaps = np.packbits([self.occupied, self.run_ends, self.counters])
        used_slots = self.slots[_used_slot_mask(self.occupied, self.run_ends)].astype(
            "<u8"
        )
        return (
            struct.pack(_HEADER_FORMAT, self.quotient_bits, len(self.slots))
            + bitmaps.tobytes()
            + used_slots.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialize a filter written by ``to_bytes``."""
        quotient_bits, size = struct.unpack_from(_HEADER_FORMAT, data)
        bitmaps = np.frombuffer(
            data, np.uint8, -(-3 * size // 8), struct.calcsize(_HEADER_FORMAT)
        )
        occupied, run_ends, counters = (
            np.unpackbits(bitmaps, count=3 * size).view(bool).reshape(3, size)
        )
        slots = np.zeros(size, np.uint64)
        slots[_used_slot_mask(occupied, run_ends)] = np.frombuffer(
            data, "<u8", -1, struct.calcsize(_HEADER_FORMAT) + len(bitmaps)
        )
        return cls(quotient_bits, slots, occupied, run_ends, counters)


def _used_slot_mask(occupied: np.ndarray, run_ends: np.ndarray) -> np.ndarray:
    """Flag a slot as used if more runs have their home slot at or before it than have ended before it."""
    return np.cumsum(occupied) > np.cumsum(run_ends) - run_ends
