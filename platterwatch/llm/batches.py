"""Helpers for processing a task's texts as Arrow and NumPy arrays in bounded-size chunks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

CHUNK_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` for chunks that exceed ``limit`` by at most their last element."""
    if len(sizes) and sizes.sum() < limit:
        return iter([(0, len(sizes))])
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes without splitting individual texts."""
    for start, stop in chunk_bounds(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:stop]


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the entire row of ``lookup`` at that index."""
        replaced = lookup.take(self.values)
        return Ragged(replaced.values, replaced.offsets[self.offsets])


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def dictionary_encode(lists: pa.Array) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode the non-empty strings in each list; return the codes and the dictionary.

    Most words in a text are repeated, so processing each distinct word once is relatively cheap.
    """
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    ]
    return Ragged(codes[non_empty], offsets), encoded.dictionary


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split each text on ASCII whitespace and encode the words with :func:`dictionary_encode`."""
    return dictionary_encode(pc.ascii_split_whitespace(texts))
