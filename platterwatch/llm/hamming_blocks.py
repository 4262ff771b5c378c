"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet 2012).

If two fingerprints differ in at most ``radius`` bits, at least one of their four 16-bit blocks
differs in at most ``radius // 4`` bits. Each block is indexed under every value within that
distance, so four table lookups find every fingerprint within the radius.
"""

import numpy as np

from platterwatch.llm.batches import chunk_bounds, lengths_to_offsets, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_TABLE_OFFSETS = np.arange(_BLOCKS) * _BLOCK_VALUES
_CANDIDATE_BATCH_SIZE = 1 << 20


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the bucket of each block value in that block's table, with one row per block."""
    values = fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
    return np.add(values, _TABLE_OFFSETS[:, None], order="C")


class BlockIndex:
    """Index for finding all fingerprints within a Hamming radius of each query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.int32)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        buckets = (_blocks(fingerprints).ravel() ^ flip_masks[:, None]).ravel()
        counts = np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES)
        self._filed = (np.argsort(buckets) % len(fingerprints)).astype(np.int32)
        self._offsets = lengths_to_offsets(counts).astype(np.int32)
        self._occupied = counts > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and distance of each pair within the radius.

        A pair appears once per matching block.
        """
        buckets = _blocks(queries).ravel()
        probes = np.flatnonzero(self._occupied.take(buckets))
        buckets = buckets.take(probes)
        probe_query_idx = probes % len(queries)
        offsets = self._offsets.take(buckets)
        counts = self._offsets[1:].take(buckets) - offsets
        matches = [np.empty((3, 0), np.int64)]
        for start, stop in chunk_bounds(counts, _CANDIDATE_BATCH_SIZE):
            candidates = self._filed.take(
                concat_ranges(offsets[start:stop], counts[start:stop])
            )
            query_idx = probe_query_idx[start:stop].repeat(counts[start:stop])
            distance = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(candidates)
            )
            in_radius = np.flatnonzero(distance <= self._radius)
            matches.append(
                [query_idx[in_radius], candidates[in_radius], distance[in_radius]]
            )
        return tuple(np.concatenate(matches, axis=1))
