"""Ragged arrays: variable-length sequences stored in one flat NumPy array."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = np.asarray(lengths, np.int64)
        self.offsets = lengths_to_offsets(self.lengths)

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        return cls(
            np.fromiter(chain.from_iterable(rows), np.int32), [len(row) for row in rows]
        )

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> "Ragged":
        lists = lists.combine_chunks()
        return cls(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    @classmethod
    def from_utf8(cls, strings: pa.Array) -> "Ragged":
        """Build one row of UTF-8 bytes per string. ``strings`` must not contain nulls."""
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
        )

    @classmethod
    def interleave(
        cls, is_first: np.ndarray, first: "Ragged", second: "Ragged"
    ) -> "Ragged":
        """Interleave rows, taking from ``first`` where the mask is true, else from ``second``."""
        if not len(second):
            return first
        combined = cls(
            np.append(first.values, second.values),
            np.append(first.lengths, second.lengths),
        )
        row_numbers = np.where(
            is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)
        )
        return combined.take(row_numbers - 1)

    def __len__(self) -> int:
        return len(self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Return the indices into ``values`` for ``rows``, an index array or a boolean mask."""
        return ranges(self.offsets[:-1][rows], self.lengths[rows])

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged(self.values[self.positions(rows)], self.lengths[rows])

    def regroup(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive bounds into a single row."""
        return Ragged(self.values, np.diff(self.offsets[bounds]))

    def split(self, is_start: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows before each flagged value. Also return the bounds to ``regroup`` them."""
        is_boundary = np.append(is_start, True)
        is_boundary[self.offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return Ragged(self.values, np.diff(split_offsets)), np.searchsorted(
            split_offsets, self.offsets
        )

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return the raw bytes of each row as one binary value."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
