"""Text batches backed by a single NumPy buffer, for vectorized processing in Spark tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from faresight.llm.columns import as_text

# Process texts in slices of about this many bytes to bound the size of temporary arrays.
SLICE_BYTES = 1 << 20


def byte_lookup_table(members: str | bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(
        np.arange(256), list(members.encode() if isinstance(members, str) else members)
    )


IS_SPACE = byte_lookup_table(string.whitespace)
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_TERM_BYTE = byte_lookup_table(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of items totaling at most ``max_size``; an oversized item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


class TextBatch:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a batch from an Arrow string or binary column, treating nulls as empty."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data = array.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def slices(self, size: int) -> Iterator[TextBatch]:
        """Yield sub-batches of about ``size`` bytes, in order and without splitting any text."""
        for start, stop in chunk_ranges(self.bounds, size):
            bounds = self.bounds[start : stop + 1]
            yield TextBatch(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` (ascending offsets into ``data``) that fall in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the ``positions`` (ascending offsets into ``data``)."""
        return np.repeat(np.arange(len(self)), self.count(positions))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal true runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def split(self, mask: np.ndarray) -> tuple[TextBatch, np.ndarray]:
        """Return the :meth:`runs` as a new batch, along with their start offsets."""
        starts, ends = self.runs(mask)
        return TextBatch(self.data[mask], offsets_from_sizes(ends - starts)), starts

    def words(self) -> tuple[TextBatch, np.ndarray]:
        """:meth:`split` on ASCII whitespace."""
        return self.split(~IS_SPACE[self.data])

    def terms(self) -> tuple[TextBatch, np.ndarray]:
        """:meth:`split` on whitespace and punctuation."""
        mask = _IS_TERM_BYTE[self.data]
        # In UTF-8, Latin-1 symbols start with C2, general and CJK punctuation with E2 80 and E3 80.
        symbol_idx = np.flatnonzero(self.data[:-1] == 0xC2)
        punct_idx = np.flatnonzero(
            (self.data[:-2] | 1 == 0xE3) & (self.data[1:-1] == 0x80)
        )
        mask[
            np.concatenate(
                [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = False
        return self.split(mask)

    def ascii_lower(self) -> TextBatch:
        return TextBatch(ASCII_LOWER[self.data], self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the texts, returning indices and distinct values in first-seen order."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def map_texts(
    func: Callable[[TextBatch], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply the vectorized ``func`` to each full text using an Arrow UDF."""

    @arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(sub_batch) for sub_batch in TextBatch.of(batch).slices(SLICE_BYTES)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return apply.asNondeterministic()(as_text(text))
