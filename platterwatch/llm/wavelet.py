"""Wavelet matrix (Claude, Navarro and Ordóñez 2015): a self-indexing integer sequence.

Plane 0 holds the most significant bit of every value. The values are then stably partitioned, zeros
first, and the next plane holds their next bit. The planes use no more space than the values, and
rank and select queries on them support access, count and locate without decoding the sequence.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from platterwatch.llm.batches import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_REORDER_CHUNK_SIZE = 1 << 14


class BitPlane:
    """A rank/select bit vector with a cumulative popcount per 512-bit block (12.5% overhead)."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        padded_size = (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        self._blocks = np.frombuffer(packed.ljust(padded_size, b"\0"), "<u8").reshape(
            -1, _BLOCK_WORDS
        )
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        return cls(np.packbits(bits, bitorder="little").tobytes(), len(bits))

    def bits(self) -> np.ndarray:
        packed = self._blocks.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._blocks.view(np.uint8).take(positions >> 3) >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64, ~np.uint64(0), (np.uint64(1) << (mask_widths & 63)) - 1
        )
        rank_in_block = np.bitwise_count(self._blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[block] + rank_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block])[:, None]
        is_skipped = counts.cumsum(axis=1) <= remaining
        word_index = is_skipped.sum(axis=1, keepdims=True)
        remaining = remaining - (counts * is_skipped).sum(axis=1, keepdims=True)
        word_bytes = np.take_along_axis(words, word_index, axis=1).view(np.uint8)
        bit_ranks = np.unpackbits(word_bytes, axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.uint8
        )
        return (
            block * _BLOCK_BITS
            + 64 * word_index[:, 0]
            + (bit_ranks <= remaining).sum(axis=1)
        )

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


def _iter_reorder_chunks(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Compute the stable partition by ``bits`` in chunks that fit in the CPU cache.

    Yields the chunk's start offset, source positions within the chunk, and their destination slice.
    """
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _REORDER_CHUNK_SIZE):
        chunk = bits[start : start + _REORDER_CHUNK_SIZE]
        for bit, mask in enumerate((~chunk, chunk)):
            (positions,) = mask.nonzero()
            yield start, positions, slice(
                write_offsets[bit], write_offsets[bit] + len(positions)
            )
            write_offsets[bit] += len(positions)


class WaveletMatrix:
    """A sequence of unsigned integers stored as bit planes, most significant bit first."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes

    def __len__(self) -> int:
        return self.planes[0].length

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        buffer = np.empty_like(values)
        bits = np.empty(len(values), bool)
        for shift in reversed(range(max_value.bit_length())):
            np.not_equal(np.bitwise_and(values, 1 << shift, out=buffer), 0, out=bits)
            planes.append(BitPlane.of(bits))
            if shift:
                for start, positions, target in _iter_reorder_chunks(bits):
                    # Use "wrap" to avoid a copy: ``take`` buffers ``out`` in its default mode.
                    values[start:].take(positions, out=buffer[target], mode="wrap")
                values, buffer = buffer, values
        return cls(planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each reordering. Much faster than ``access``."""
        values = (
            self.planes[-1]
            .bits()
            .astype(np.min_scalar_type((1 << len(self.planes)) - 1))
        )
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            values[plane.zeros :] |= 1 << shift
            for start, positions, source in _iter_reorder_chunks(plane.bits()):
                buffer[start:][positions] = values[source]
            values, buffer = buffer, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must lie from 0 to {len(self) - 1}")
        values = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.get(positions)
            values = values << 1 | bits
            positions = plane.follow(bits, positions)
        return values

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``value`` in the position range ``[start, stop)``."""
        return len(self._stretch(value, start, stop))

    def locate(self, value: int, occurrences: slice = slice(None)) -> np.ndarray:
        """Return the ascending positions of all occurrences of ``value``, or a slice of them."""
        value_range = self._stretch(value, 0, None)[occurrences]
        positions = np.arange(value_range.start, value_range.stop, value_range.step)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _stretch(self, value: int, start: int, stop: int | None) -> range:
        """Return the contiguous range holding the value's occurrences after the final reordering."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array(slice(start, stop).indices(len(self))[:2])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.follow(value >> shift & 1, bounds)
        return range(*bounds)
