"""Keyed permutation of an integer range of any size (Black and Rogaway 2002).

A Feistel network permutes the smallest perfect-square range that contains the domain, and is
reapplied until the result falls inside the domain (cycle walking). The round function is SHAKE256
over the key, the domain name and one half of the value.
"""

import hashlib
import math

_ROUNDS = 10
# Extra digest bytes beyond the width of a half, to make the round function's modulo bias negligible.
_SPARE_BYTES = 16


class Permutation:
    """A permutation of ``range(size)`` determined by a key and a domain name."""

    def __init__(self, key: bytes, domain: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        digests = (
            hashlib.sha256(part).digest()
            for part in (key, f"{size:x} {domain}".encode())
        )
        self._keyed = hashlib.shake_256(b"".join(digests))

    def encrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_idx in range(_ROUNDS):
                left, right = right, (left + self._mix(round_idx, right)) % self._side
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self._side)
            for round_idx in reversed(range(_ROUNDS)):
                left, right = (right - self._mix(round_idx, left)) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def step(self, value: int, direction: int) -> int:
        """Return the next (1) or previous (-1) value in the keyed order, never the value itself."""
        return self.decrypt((self.encrypt(value) + direction) % self._size)

    def _mix(self, round_idx: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(bytes([round_idx]) + half.to_bytes(self._width, "big"))
        return int.from_bytes(state.digest(self._width + _SPARE_BYTES), "big")
