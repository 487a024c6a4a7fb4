"""Flat byte and word arrays for vectorized text processing within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024 * 1024

# Separator bytes for three definitions of a word. Non-ASCII bytes are treated as letters.
WHITE_SPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``i`` start at ``bounds[i]``.

    ``codes`` index into ``vocabulary``. ``starts`` and ``ends`` are byte offsets within a text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on runs of separator bytes and lowercase ASCII letters. Nulls yield no words."""
    data, offsets = flatten_to_bytes(texts)
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = binary_array(
        data.translate(None, separators).lower(), lengths_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts - text_starts,
        ends - text_starts,
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end offset."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, length: int
) -> pa.Array:
    """Group values into ``length`` lists by ``parent_indices``, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(length + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``target_bytes`` to bound memory usage.

    Texts are never split, so a slice exceeds the target by at most the size of its last text.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    _, starts = np.unique(
        lengths_to_offsets(lengths)[:-1] // target_bytes, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])
