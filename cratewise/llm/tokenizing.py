"""Encode text with the ``tokenizers`` library, deduplicating words to avoid repeated work."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cratewise.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    bytes_of,
    to_list_array,
    lengths_to_offsets,
    iter_row_slices,
)

BYTES_PER_CALL = 1 << 15
PIECES_PER_LINE = 64
# Text is always split between these two characters, so no piece can contain the separator.
SEPARATOR = "q\x00"


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` where splitting UTF-8 text does not affect byte-level BPE.

    Splits fall between a visible character and whitespace, after a single newline, and between an ASCII letter and
    an ASCII character below ``A``, which covers digits and most punctuation.
    """
    is_visible = data > ord(" ")
    # Non-ASCII whitespace is a two-byte sequence starting with C2, or a three-byte one starting with E1 to E3.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | is_newline[1:]
    ) | is_letter[:-1] & (data[1:] < ord("A"))
    is_split[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_split


def _dictionary_encode_pieces(
    slices: list[pa.Array],
) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    """Split texts into dictionary-encoded pieces, also returning each text's piece offset within its slice."""
    pieces, piece_offsets = [], []
    for data, offsets in map(bytes_of, slices):
        is_split = _find_split_points(data)
        is_split[offsets] = True
        starts = np.flatnonzero(is_split)
        pieces.append(to_binary_array(data, starts).view(pa.string()))
        piece_offsets.append(np.searchsorted(starts, offsets))
    return (
        pa.chunked_array(pieces, pa.string()).dictionary_encode().combine_chunks(),
        piece_offsets,
    )


def _supports_splitting(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE whose added tokens are context-independent and contain no split points."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not model.dropout
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and not any(
            _find_split_points(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in added
        )
    )


class TokenEncoder:
    """Batch encoder that produces the same ids as tokenizing whole texts without adding special tokens.

    For byte-level BPE, texts are split into roughly word-sized pieces, and only the distinct pieces are tokenized,
    packed many per input line. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = _supports_splitting(self.tokenizer)
        if self.by_piece:
            self.tokenizer.add_special_tokens([SEPARATOR])
            self.tokenizer.model._resize_cache(
                0
            )  # distinct pieces never hit the cache, and it outlives the tokenizer

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for rows in iter_row_slices(bytes_of(texts)[1], BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = bytes_of(pc.binary_join_element_wise(pieces, "", SEPARATOR))
        lines = to_binary_array(
            data, np.append(offsets[:-1:PIECES_PER_LINE], offsets[-1])
        ).view(pa.string())
        ids, _ = self._ids(lines)
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id(SEPARATOR))
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token ids and offsets for each consecutive slice of ``texts``."""
        slices = list(iter_row_slices(bytes_of(texts)[1], SLICE_BYTES))
        if not self.by_piece:
            yield from ((rows, *self._ids(texts[rows])) for rows in slices)
            return

        pieces, piece_offsets = _dictionary_encode_pieces(
            [texts[rows] for rows in slices]
        )
        ids_by_piece = self._ids_of_pieces(pieces.dictionary)
        start = 0
        for rows, offsets in zip(slices, piece_offsets):
            ids = ids_by_piece.take(pieces.indices[start : start + offsets[-1]])
            yield rows, ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]
            start += offsets[-1]
