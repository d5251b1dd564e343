"""Batches of texts or token ids stored as flat NumPy arrays for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

# Tasks process about this many values at a time, regardless of Spark's batch size.
MAX_BATCH_VALUES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> Ragged:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> Ragged:
        """Build a ragged array by copying Python sequences."""
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> Ragged:
        """View an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return the bytes of each row as an Arrow ``large_binary`` array."""
        offsets_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_lists(self) -> pa.Array:
        """Return the rows as Arrow lists of 32-bit integers."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(np.int32)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop]
            for start, stop in zip(self.offsets, self.offsets[1:])
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def with_values(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and new ``values``."""
        return Ragged(values, self.offsets)

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row to a double with ``ufunc`` (sum by default). Empty rows give 0."""
        results = np.zeros(len(self))
        non_empty = self.lengths() > 0
        results[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=float
        )
        return results

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the rows at ``indices``, in that order."""
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def terminated(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Return the distinct rows and the index of each original row among them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def slabs(
        self, max_values: int = MAX_BATCH_VALUES
    ) -> Iterator[tuple[slice, Ragged]]:
        """Yield ``(row_slice, batch)`` with up to ``max_values`` values, or one oversized row."""
        start = 0
        while start < len(self):
            max_stop = (
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1
            )
            stop = max(int(max_stop), start + 1)
            offsets = self.offsets[start : stop + 1]
            values = self.values[offsets[0] : offsets[-1]]
            yield slice(start, stop), Ragged(values, offsets - offsets[0])
            start = stop


def ragged_arange(lengths: np.ndarray) -> Ragged:
    """Return a ragged array whose row ``i`` is ``arange(lengths[i])``."""
    rows = Ragged.from_lengths(np.arange(lengths.sum()), lengths)
    return rows.with_values(rows.values - np.repeat(rows.offsets[:-1], lengths))


def split_texts(texts: Ragged, separators: bytes) -> tuple[Ragged, np.ndarray]:
    """Split texts on ``separators``, returning all tokens and each text's offset into them."""
    lookup_table = bytes(byte not in separators for byte in range(256))
    in_token = np.frombuffer(texts.values.tobytes().translate(lookup_table), bool)
    before = np.concatenate(([False], in_token))
    after = np.concatenate((in_token, [False]))
    is_boundary = before != after
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    stops = np.flatnonzero(is_boundary & before)
    tokens = Ragged.from_lengths(texts.values[in_token], stops - starts)
    return tokens, np.searchsorted(starts, texts.offsets)
