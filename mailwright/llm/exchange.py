"""All-to-all exchange of small messages between partitions, without one shuffle row per pair.

Each partition serializes its messages into one payload per next-hop partition. When there are more
partitions than a task's fan-out limit, payloads are routed over several hops. As in a butterfly
network, each hop resolves one digit of the destination id, so the number of shuffle rows grows
linearly rather than quadratically with the number of partitions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mailwright.llm.arrays import run_offsets

PAYLOAD_SCHEMA = pa.schema({"stop": pa.int32(), "parcel": pa.binary()})


@dataclass(frozen=True)
class Exchange:
    """Routes messages, rows whose first column is the destination partition id.

    ``letters`` is the message schema and ``places`` is the number of partitions.
    """

    letters: pa.Schema
    places: int
    fan_out: int

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.places)

    def post(self, messages: pa.Table, partition_id: int, hop: int = 1) -> pa.Table:
        """Serialize a partition's messages into one payload per next-hop partition."""
        radix = bisect_left(
            range(self.fan_out), self.places, key=lambda base: base**self.hops
        )
        stride = radix ** (self.hops - hop)
        next_hops = messages[0].to_numpy() // stride * stride + partition_id % stride
        order = np.argsort(next_hops, kind="stable")
        columns = [column.take(order).combine_chunks() for column in messages.columns]
        sorted_batch = pa.record_batch(columns, schema=self.letters)
        offsets = run_offsets(next_hops[order])
        payloads = [
            sorted_batch[start:end].serialize().to_pybytes()
            for start, end in pairwise(offsets)
        ]
        return pa.table(
            [next_hops[order[offsets[:-1]]], payloads], schema=PAYLOAD_SCHEMA
        )

    def relay(self, payloads: DataFrame) -> DataFrame:
        """Forward payloads from ``post`` until ``stop`` is their destination partition."""
        for hop in range(2, self.hops + 1):
            grouped = payloads.groupBy("stop")
            payloads = grouped.applyInArrow(
                self._passing_on(hop), from_arrow_schema(PAYLOAD_SCHEMA)
            )
        return payloads

    def open(self, rows: pa.Table) -> pa.Table:
        """Deserialize the messages in the ``parcel`` column, skipping nulls."""
        payloads = (payload.as_py() for payload in rows["parcel"].drop_null())
        batches = (
            pa.ipc.read_record_batch(payload, self.letters) for payload in payloads
        )
        return pa.Table.from_batches(batches, self.letters).combine_chunks()

    def _passing_on(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda rows: self.post(self.open(rows), rows["stop"][0].as_py(), hop)
