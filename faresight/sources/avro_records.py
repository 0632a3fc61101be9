"""Vectorized decoding of flat Avro records, one field at a time across the whole batch.

Spark's ``from_avro`` needs an extra JAR, takes one schema per call and ignores trailing bytes,
so it cannot reliably detect malformed messages.

This module is serialized to executors by value, so it must not import from the package.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Field name, allowed Avro types, and whether it is a union (encoded with a branch index).
Field = tuple[str, Sequence[str], bool]


class _Cursors:
    """Per-record read offsets. The ``sound`` mask is set to False for malformed records."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, payloads.offset * 8
        )
        self._bytes = np.frombuffer(data or b"", np.uint8)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.sound = np.ones(len(payloads), dtype=bool)

    def _advance(self, selected: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Advance selected cursors by ``length`` bytes and return a mask of those that succeeded."""
        self.sound &= ~selected | ((length >= 0) & (length <= self.end - self.at))
        advanced = selected & self.sound
        self.at += advanced * length
        return advanced

    def whole_numbers(self, selected: np.ndarray) -> np.ndarray:
        """Decode a zigzag varint (up to ten bytes, seven bits each) from each selected record."""
        bits = np.zeros(len(selected), dtype=np.uint64)
        for shift in range(0, 64, 7):
            if not selected.any():
                break
            selected = self._advance(selected, 1)
            byte = self._bytes[self.at[selected] - 1]
            bits[selected] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            selected[selected] = byte > (0x7F if shift < 63 else 1)
        self.sound &= ~selected
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )

    def values(self, kind: str, selected: np.ndarray) -> pa.Array:
        """Decode the next value from each selected record, returning null for the others."""
        if kind == "string":
            return self._texts(selected)
        if kind == "double":
            advanced = self._advance(selected, 8)
            numbers = np.zeros(len(selected))
            numbers[advanced] = self._bytes[
                self.at[advanced, None] + np.arange(-8, 0)
            ].view("<f8")[:, 0]
        else:
            numbers = self.whole_numbers(selected)
            if kind == "int":
                self.sound &= numbers == numbers.astype(np.int32)
        return pa.array(numbers, mask=~selected)

    def _texts(self, selected: np.ndarray) -> pa.Array:
        length = self.whole_numbers(selected)
        start = self.at.copy()
        self._advance(selected, length)
        # View the batch buffer as a zero-copy Arrow array of alternating strings and gaps.
        bounds = np.column_stack([start, self.at]).ravel()
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._bytes)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return segments.take(pa.array(np.arange(0, len(bounds), 2), mask=~selected))


def read_records(
    payloads: pa.Array, fields: Sequence[Field], schema: pa.Schema
) -> pa.StructArray:
    """Decode a non-empty batch into ``schema`` structs. Malformed or trailing bytes yield null."""
    cursors = _Cursors(payloads)
    columns = {field.name: pa.nulls(len(payloads), field.type) for field in schema}
    for name, avro_types, is_union in fields:
        branch = cursors.whole_numbers(cursors.sound & is_union)
        cursors.sound &= (branch >= 0) & (branch < len(avro_types))
        for index, kind in enumerate(avro_types):
            if kind != "null":
                values = cursors.values(kind, cursors.sound & (branch == index))
                widened = values.cast(columns[name].type, safe=False)
                columns[name] = pc.coalesce(columns[name], widened)
    is_malformed = pa.array(~cursors.sound | (cursors.at < cursors.end))
    return pa.StructArray.from_arrays(
        list(columns.values()), schema.names, mask=is_malformed
    )
