"""A minimal perfect hash function over 128-bit keys, using just over three bits per key.

Each level is a bit array. A key that hashes to a bit without a collision is stored at that level,
and colliding keys move on to the next. A key's slot is the rank of its bit, i.e. the number of set
bits before it (Limasset et al., 2017).
"""

import math
from collections.abc import Sequence

import numpy as np

from stillshelf.llm.ragged import lengths_to_offsets

_BITS_PER_KEY = 2


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _bit_position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    high, low = keys.astype(np.uint64).T
    return (_splitmix64(_splitmix64(high + level) ^ low) % size).astype(np.int64)


class PerfectHash:
    """Maps a fixed set of n keys, each a row of two 64-bit integers, onto slots 0 to n - 1."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes):
        self.level_sizes = level_sizes
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        sizes, levels = [], []
        while len(keys):
            size = 64 * math.ceil(_BITS_PER_KEY * len(keys) / 64)
            positions = _bit_position(keys, len(sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(sizes, b"".join(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_offset + _bit_position(keys[pending], level, size), 64
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            rank = self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots
