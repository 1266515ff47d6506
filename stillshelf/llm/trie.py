"""Binary tries over 64-bit keys, with a similarity join on Hamming distance."""

import numpy as np


def _suffix_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of all bits below the common prefix of two keys."""
    mask = (left ^ right).view(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        mask |= mask >> shift
    return mask


class Trie:
    """A path-compressed binary trie, stored as arrays in breadth-first order.

    The leaves are ``keys``, which must be distinct and ascending. If ``last_keys`` is given, each
    leaf represents the range from its key to its last key, and only that range's common prefix is
    known.
    """

    def __init__(self, keys: np.ndarray, last_keys: np.ndarray | None = None):
        levels = [np.array([[0, len(keys) - 1]])]
        while len(internal_nodes := levels[-1][levels[-1][:, 0] < levels[-1][:, 1]]):
            first, last = internal_nodes.T
            low_bits = _suffix_mask(keys[first], keys[last]) >> 1
            split = np.searchsorted(keys, keys[last] & ~low_bits.view(np.int64))
            levels.append(
                np.column_stack([first, split - 1, split, last]).reshape(-1, 2)
            )
        first, last = np.concatenate(levels).T
        self.lowest = keys[first]
        self.highest = keys[last]
        range_ends = keys if last_keys is None else last_keys
        self.open_bits = _suffix_mask(self.lowest, range_ends[last])
        self.is_leaf = first == last
        # Index of each node's first child; the second child is at the next index.
        self.child = 2 * np.cumsum(~self.is_leaf) - 1

    def join(
        self, other: "Trie", max_distance: int, exact_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each key with the larger keys in ``other`` within Hamming distance ``max_distance``.

        Both tries are traversed together, vectorized over all node pairs of a step. A pair is
        pruned when its prefixes differ in more than ``max_distance`` bits, or anywhere in the first
        ``exact_bits``.
        """
        exact_mask = np.uint64(2**64 - 2 ** (64 - exact_bits))
        left = np.zeros(1, np.int64)
        right = np.zeros(1, np.int64)
        matches = []
        while len(left):
            left_suffix = self.open_bits[left]
            right_suffix = other.open_bits[right]
            diff_bits = (self.lowest[left] ^ other.lowest[right]).view(np.uint64)
            diff_bits &= ~(left_suffix | right_suffix)
            is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
                diff_bits & exact_mask == 0
            )
            is_candidate &= self.lowest[left] < other.highest[right]

            left_is_leaf = self.is_leaf[left]
            right_is_leaf = other.is_leaf[right]
            is_match = is_candidate & left_is_leaf & right_is_leaf
            matches.append((self.lowest[left[is_match]], other.lowest[right[is_match]]))
            expand_left = (
                is_candidate
                & ~left_is_leaf
                & (right_is_leaf | (left_suffix >= right_suffix))
            )
            expand_right = is_candidate & ~is_match & ~expand_left
            left_child = self.child[left[expand_left]]
            right_child = other.child[right[expand_right]]
            left = np.concatenate(
                [left_child, left_child + 1, np.tile(left[expand_right], 2)]
            )
            right = np.concatenate(
                [np.tile(right[expand_left], 2), right_child, right_child + 1]
            )
        smaller, larger = zip(*matches)
        return np.concatenate(smaller), np.concatenate(larger)
