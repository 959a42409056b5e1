"""Shuffle small integer records as compressed binary payloads instead of one Spark row per record.

A corpus has about one fingerprint per word, so storing them as rows would take several times the size of the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tagpulse.llm.arrays import mix64, hash_bucket, find_runs

PAYLOAD_SCHEMA = "destination BIGINT, parcel BINARY"
# Maximum destinations for a direct shuffle. A higher fan-out would leave too few records in each payload.
MAX_FAN_OUT = 8192

_ARROW_SCHEMA = pa.schema([("destination", pa.int64()), ("parcel", pa.binary())])


def _pack(destination: np.ndarray, columns: list[np.ndarray]) -> pa.Table:
    """Pack records by destination, delta-encoded and split into byte planes so slowly varying columns compress well."""
    order = np.argsort(
        destination.astype(np.min_scalar_type(destination.max(initial=0))),
        kind="stable",
    )
    destination = destination[order]
    starts, lengths = find_runs(destination)
    deltas = np.empty((len(columns), len(order)), "<i8")
    for column_deltas, column in zip(deltas, columns):
        values = column.view(np.int64)[order]
        np.subtract(values[1:], values[:-1], out=column_deltas[1:])
        column_deltas[starts] = values[starts]
    byte_planes = deltas.view(np.uint8).reshape(*deltas.shape, 8).transpose(0, 2, 1)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(np.ascontiguousarray(byte_planes[..., start : start + size]))
        for start, size in zip(starts, lengths)
    ]
    return pa.table([destination[starts], payloads], schema=_ARROW_SCHEMA)


def unpack(payloads: pa.Table, width: int) -> np.ndarray:
    """Decode ``payloads`` into an int64 array of shape ``(width, num_records)``."""
    decompress = zstandard.ZstdDecompressor().decompress
    batches = [np.empty((width, 0), np.int64)]
    for payload in payloads["parcel"].to_pylist():
        byte_planes = np.frombuffer(decompress(payload), np.uint8).reshape(width, 8, -1)
        batches.append(
            np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
            .view("<i8")[..., 0]
            .cumsum(axis=1)
        )
    return np.concatenate(batches, axis=1)


@dataclass(frozen=True)
class ShuffleRoute:
    """Shuffles records of ``width`` 64-bit columns, directly or via a ``relays`` by ``relays`` grid of relay tasks."""

    width: int
    relays: int = 0

    @classmethod
    def to(cls, num_destinations: int, width: int) -> ShuffleRoute:
        return cls(
            width, math.isqrt(num_destinations) if num_destinations > MAX_FAN_OUT else 0
        )

    def send(
        self, sender_id: int, destination: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack records into ``PAYLOAD_SCHEMA`` rows routed to their non-negative ``destination``. Runs in a task."""
        if not self.relays:
            return _pack(destination, list(columns))
        grid_row, grid_col = (
            hash_bucket(mix64(np.array(key, np.uint64, ndmin=1)), self.relays)
            for key in (destination, sender_id)
        )
        return _pack(grid_row * self.relays + grid_col, [destination, *columns])

    def deliver(self, payload_df: DataFrame) -> GroupedData:
        """Group payloads by final destination, ready for ``unpack``."""

        def repack(payloads: pa.Table) -> pa.Table:
            destination, *columns = unpack(payloads, self.width + 1)
            return _pack(destination, columns)

        routed_df = (
            payload_df.groupBy("destination").applyInArrow(repack, PAYLOAD_SCHEMA)
            if self.relays
            else payload_df
        )
        return routed_df.groupBy("destination")
