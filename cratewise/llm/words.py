"""Text normalization, word splitting and hashing for Spark columns and Arrow arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cratewise.llm.arrays import (
    to_binary_array,
    bytes_of,
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_sliding_windows,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ASCII_SEPARATORS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], "u1"
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_size(column: str | None) -> Column:
    """Return the token count in ``column`` (0 if null or negative), or the word count of ``text`` if none is given."""
    size = (
        F.greatest(F.col(column), F.lit(0))
        if column
        else F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
    )
    return size.cast("long").alias("size")


def text_without_whitespace() -> Column:
    """Return ``text`` as binary with ASCII whitespace removed."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for character in ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def hash_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each ``data[start:end]``."""
    content = data.tobytes()
    hashes = [
        xxh64_intdigest(content[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a fast, order-sensitive hash of pairs of 64-bit integers."""
    mixed = left * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        values = word_lists.flatten()
        non_empty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values if non_empty.all() else values.filter(non_empty),
            lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    @classmethod
    def terms_of(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric terms."""
        data, offsets = bytes_of(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
            )
        )
        return cls.of(
            to_binary_array(_ASCII_SEPARATORS_TO_SPACE.take(data), offsets).view(
                pa.string()
            )
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        data, offsets = bytes_of(encoded.dictionary)
        return hash_slices(data, offsets[:-1], offsets[1:])[encoded.indices.to_numpy()]

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Flag each word that belongs to an n-gram of ``width`` words repeated within the same text."""
        num_words = len(self.values)

        def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.unique(left * num_words + right, return_inverse=True)[1]

        # Word ids are scoped to their text, so a window that crosses a text boundary never matches another.
        window_ids = reduce_sliding_windows(
            factorize_pairs(self.owners(), factorize(self.values)),
            width,
            factorize_pairs,
        )
        starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
        deltas = np.bincount(starts, minlength=num_words + 1) - np.bincount(
            starts + width, minlength=num_words + 1
        )
        return np.cumsum(deltas[:-1]) > 0
