"""Vectorized byte-pair encoding (BPE) merges over batches of pre-tokens."""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from stillshelf.llm.ragged import Ragged, ranges, lengths_to_offsets

_NO_RANK = 2**30
# Each round shortens a sequence by one symbol, so vectorized merging is quadratic in its length.
_MAX_VECTORIZED_LENGTH = 512


class MergeTable:
    """The merge rules of a BPE vocabulary, as ``(left, right, merged, rank)`` using symbol ids."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, merged, rank = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.int32)
        # Looking up a pair with no rule returns -1, which indexes the sentinel appended here.
        self._priority = np.append(rank, _NO_RANK) << 32

    def merge(self, sequences: Ragged) -> Ragged:
        """Apply merge rules to each non-empty sequence until none match.

        The lowest-rank pair is always merged first, with ties going to the leftmost.
        """
        is_short = sequences.lengths <= _MAX_VECTORIZED_LENGTH
        merged_long = [
            self._merge_by_heap(sequences.row(i).tolist())
            for i in np.flatnonzero(~is_short)
        ]
        merged_short = self._merge_in_rounds(sequences.take(is_short))
        return Ragged.interleave(is_short, merged_short, Ragged.from_lists(merged_long))

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )

    def _merge_in_rounds(self, sequences: Ragged) -> Ragged:
        """Merge each sequence's best pair per round; finished sequences leave the working arrays."""
        symbols = sequences.values.astype(np.int32)
        lengths = sequences.lengths
        rule_ids = self._rules_for(symbols, np.roll(symbols, -1))
        rule_ids[sequences.offsets[1:] - 1] = -1
        output_starts = sequences.offsets[:-1]
        active = np.arange(len(sequences))
        output = np.empty_like(symbols)
        output_lengths = np.empty_like(lengths)

        while len(active):
            offsets = lengths_to_offsets(lengths)
            sort_keys = self._priority[rule_ids] + np.arange(len(rule_ids))
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            can_merge = min_keys < _NO_RANK << 32
            keep_mask = np.repeat(can_merge, lengths)

            finished = active[~can_merge]
            output_lengths[finished] = lengths[~can_merge]
            output[ranges(output_starts[finished], output_lengths[finished])] = symbols[
                ~keep_mask
            ]

            pos = min_keys[can_merge] & 0xFFFFFFFF
            symbols[pos] = self._merged[rule_ids[pos]]
            rule_ids[pos] = -1
            with_next = pos[pos + 2 < offsets[1:][can_merge]]
            with_prev = pos[pos > offsets[:-1][can_merge]]
            rule_ids[with_next] = self._rules_for(
                symbols[with_next], symbols[with_next + 2]
            )
            rule_ids[with_prev - 1] = self._rules_for(
                symbols[with_prev - 1], symbols[with_prev]
            )
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            rule_ids = rule_ids[keep_mask]
            lengths = lengths[can_merge] - 1
            active = active[can_merge]
        return Ragged(output[ranges(output_starts, output_lengths)], output_lengths)

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long sequence in O(n log n), in the same order as ``_merge_in_rounds``."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def pair_at(pos: int) -> int:
            is_pair = pos >= 0 and symbols[pos] >= 0 and next_pos[pos] < size
            return symbols[pos] << 32 | symbols[next_pos[pos]] if is_pair else -1

        def push_candidate(pos: int) -> None:
            if (pair := pair_at(pos)) in self._pairs:
                rule_id = self._pairs.get_loc(pair)
                heapq.heappush(heap, (int(self._priority[rule_id]), pos, pair, rule_id))

        for pos in range(size - 1):
            push_candidate(pos)
        while heap:
            _, pos, pair, rule_id = heapq.heappop(heap)
            if pair_at(pos) == pair:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rule_id]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]
