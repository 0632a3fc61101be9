"""Column-wise suffix sorting for large collections of short strings.

Implements the Bauer-Cox-Rosone (BCR) algorithm with the longest common prefix (LCP) extension by
Cox, Garofalo, Rosone and Sciortino (2016). Each pass processes one column, from last to first, and
inserts every string's suffix starting at that column. The Burrows-Wheeler transform (BWT: the
symbol preceding each sorted suffix) and the LCP values of adjacent suffixes are stored in a file.
Each pass reads that file sequentially and writes the next, keeping only one chunk and a few
integers per string in memory.
"""

from __future__ import annotations

import numpy as np
from pyarrow import fs

CHUNK_ENTRIES = 1 << 17

# Range-minimum queries of up to 2**_TABLE_LEVELS entries use the sparse table; rare longer ones scan.
_TABLE_LEVELS = 9
_LEVEL_OF_SIZE = np.array([size.bit_length() - 1 for size in range(1 << _TABLE_LEVELS)])


def sort_suffixes(
    strings: np.ndarray,
    lengths: np.ndarray,
    scratch_fs: fs.FileSystem,
    chunk_size: int = CHUNK_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array and LCP array of the strings ``strings[i, :lengths[i]]``.

    ``ranks[i, start]`` is the global rank of that suffix, and ``lcp[rank]`` is the length in bytes
    of its common prefix with the preceding suffix. Empty suffixes sort first, and matches never
    extend past the end of a string. Ties are broken by descending string length, then input order.
    """
    length_order = np.argsort(-lengths, kind="stable")
    columns = strings[length_order, : lengths.max()].T.copy()
    is_used = np.bincount(columns.ravel(), minlength=256) > 0
    # Symbol 0 is the sentinel: it precedes each full string in the BWT and sorts first.
    n_symbols = int(is_used.sum()) + 1
    dtype = np.min_scalar_type(max(n_symbols, len(columns) + 1)).newbyteorder("<")
    columns = np.cumsum(is_used).astype(dtype).take(columns)
    n_active = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    with scratch_fs.open_input_stream(
        _build_bwt(columns, n_active, n_symbols, scratch_fs, chunk_size)
    ) as source:
        bwt, lcp = np.frombuffer(source.read(), dtype).reshape(-1, 2).T.copy()
    ranks = np.zeros(strings.shape, np.int32)
    ranks[length_order, : len(columns)] = _recover_suffix_ranks(bwt, n_active).T
    return ranks, lcp


def _build_bwt(columns, n_active, n_symbols, scratch_fs, chunk_size) -> str:
    """Run all passes and return the path of the file containing the final (BWT, LCP) entries.

    The first ``n_active[start]`` strings have a (possibly empty) suffix at ``start``.
    """
    dtype = columns.dtype
    entry_dtype = np.dtype(f"<u{2 * columns.itemsize}")
    active = insert_ranks = update_ranks = lcp_values = np.empty(0, np.intp)
    bucket_sizes = np.zeros(n_symbols, np.int64)
    size = 0
    in_path = "empty"
    scratch_fs.open_output_stream(in_path).close()
    for start in reversed(range(len(n_active))):
        newly_active = np.arange(len(active), n_active[start])
        active = np.append(newly_active, active)
        insert_ranks = np.append(newly_active, insert_ranks)
        new_symbols = (
            columns[start - 1].take(active) if start else np.zeros(len(active), dtype)
        )
        bucket_sizes += np.bincount(new_symbols, minlength=n_symbols)
        bucket_sizes[0] = n_active[start - 1]
        scanner = _PassScanner(bucket_sizes, dtype)
        size = size + len(active)
        out_path = f"from-{start}"
        with scratch_fs.open_input_stream(
            in_path
        ) as source, scratch_fs.open_output_stream(out_path) as sink:
            for offset in range(0, size, chunk_size):
                merged = np.empty(min(chunk_size, size - offset), entry_dtype)
                insert_slice = slice(
                    *insert_ranks.searchsorted([offset, offset + chunk_size])
                )
                update_slice = slice(
                    *update_ranks.searchsorted([offset, offset + chunk_size])
                )
                is_new, insert_idx = (
                    np.zeros(len(merged), bool),
                    insert_ranks[insert_slice] - offset,
                )
                is_new[insert_idx], merged[insert_idx] = True, new_symbols[insert_slice]
                existing_bytes = source.read(
                    (len(merged) - len(insert_idx)) * entry_dtype.itemsize
                )
                merged[~is_new] = np.frombuffer(existing_bytes, entry_dtype)
                merged.view(dtype)[1::2][update_ranks[update_slice] - offset] = (
                    lcp_values[update_slice]
                )
                sink.write(merged)
                if start:
                    scanner.feed(
                        merged.astype(dtype), merged >> 8 * dtype.itemsize, is_new
                    )
        scratch_fs.delete_file(in_path)
        in_path = out_path
        if start:
            insert_ranks, update_ranks, lcp_values = scanner.result()
            active = active.take(np.argsort(new_symbols, kind="stable"))
    return in_path


class _PassScanner:
    """Computes the next pass's insertions and LCP updates while the current pass is written.

    By LF mapping, the k-th occurrence of a symbol in the BWT corresponds to the k-th suffix that
    starts with it. That suffix's LCP is one plus the minimum LCP since occurrence k - 1, so only
    new suffixes and their immediate successors need an LCP update.
    """

    def __init__(self, bucket_sizes: np.ndarray, dtype: np.dtype):
        self._alphabet = np.arange(len(bucket_sizes) + 1, dtype=dtype)
        self._first_rank = np.cumsum(bucket_sizes) - bucket_sizes
        self._next_rank = self._first_rank.copy()
        self._least_since = np.zeros(len(bucket_sizes), dtype)
        self._found: list[tuple[np.ndarray, ...]] = []

    def feed(self, bwt: np.ndarray, lcp: np.ndarray, is_new: np.ndarray) -> None:
        order = np.argsort(bwt, kind="stable")
        bucket_offsets = np.searchsorted(bwt, self._alphabet, sorter=order)
        symbols = np.flatnonzero(np.diff(bucket_offsets))
        is_new = is_new.take(order)
        needs_update = is_new.copy()
        needs_update[1:] |= is_new[:-1]
        # A symbol's first occurrence in this chunk may follow an insertion in an earlier chunk.
        needs_update[bucket_offsets[symbols]] = True

        update_idx = np.flatnonzero(needs_update)
        update_counts = np.diff(update_idx.searchsorted(bucket_offsets))
        first_idx = update_idx.searchsorted(bucket_offsets[symbols])
        range_starts = order.take(update_idx - 1) + 1
        range_starts[first_idx] = 0
        min_table = _RangeMinTable(lcp, bwt.dtype)
        lcp_values = min_table.between(range_starts, order.take(update_idx)) + 1
        has_predecessor = self._next_rank[symbols] > self._first_rank[symbols]
        cross_chunk_lcp = (
            np.minimum(lcp_values[first_idx] - 1, self._least_since[symbols]) + 1
        )
        lcp_values[first_idx] = np.where(has_predecessor, cross_chunk_lcp, 0)
        ranks = update_idx + np.repeat(
            self._next_rank - bucket_offsets[:-1], update_counts
        )
        self._found.append(
            (
                self._alphabet[:-1].repeat(update_counts),
                ranks,
                lcp_values,
                is_new.take(update_idx),
            )
        )

        self._next_rank += np.diff(bucket_offsets)
        self._least_since = np.minimum(self._least_since, min_table.overall)
        tail_starts = order[bucket_offsets[symbols + 1] - 1] + 1
        self._least_since[symbols] = min_table.between(
            tail_starts, np.full(len(symbols), len(lcp))
        )

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranks of new suffixes, the ranks needing an LCP update, and their LCP values."""
        symbols, *columns = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbols, kind="stable")
        ranks, lcp_values, is_new = (column.take(order) for column in columns)
        return ranks.compress(is_new), ranks, lcp_values


class _RangeMinTable:
    """Sparse table for range-minimum queries, padded at the end with maximum-value sentinels."""

    def __init__(self, values: np.ndarray, dtype: np.dtype):
        self._table = np.empty((_TABLE_LEVELS, len(values) + 2), dtype)
        self._table[0, :-2], self._table[0, -2:] = values, np.iinfo(dtype).max
        self.overall = self._table[0].min()
        for level, (prev_row, row) in enumerate(zip(self._table, self._table[1:])):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum value in each inclusive range ``[first, last]``."""
        flat_table, stop = self._table.ravel(), last + 1
        level = _LEVEL_OF_SIZE.take(stop - first, mode="clip")
        row_offset = level * self._table.shape[1]
        minima = np.minimum(
            flat_table.take(row_offset + first),
            flat_table.take(row_offset + stop - (1 << level)),
        )
        long_ranges = np.flatnonzero(stop - first > 1 << _TABLE_LEVELS)
        bounds = np.column_stack([first[long_ranges], stop[long_ranges]]).ravel()
        minima[long_ranges] = np.minimum.reduceat(self._table[0], bounds)[::2]
        return minima


def _recover_suffix_ranks(bwt: np.ndarray, n_active: np.ndarray) -> np.ndarray:
    """Recover per-column suffix ranks by following the LF mapping backward through each string."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    # The rank of a string's empty suffix equals the string's index.
    ranks = np.tile(np.arange(n_active[0], dtype=np.int32), (len(n_active), 1))
    for start in reversed(range(1, len(n_active))):
        ranks[start - 1, : n_active[start]] = lf_mapping.take(
            ranks[start, : n_active[start]]
        )
    return ranks[:-1]
