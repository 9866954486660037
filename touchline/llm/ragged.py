"""Ragged arrays: variable-length rows in one flat NumPy array, matching Arrow's string and list layout."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices of total size at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Build one row of bytes per string or binary value. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build one row per numeric list. Null lists become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def sort_rows(self) -> None:
        for row in np.split(self.values, self.offsets[1:-1]):
            row.sort()

    def take(self, indices: np.ndarray) -> Ragged:
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def substitute(self, lookup: Ragged) -> Ragged:
        """Replace each value with the entire row of `lookup` that it indexes."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def total(self, lookup: np.ndarray) -> np.ndarray:
        """For each row, sum the integers in `lookup` indexed by its values."""
        return np.diff(lengths_to_offsets(lookup[self.values])[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as one binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
