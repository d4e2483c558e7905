"""Helpers for running NumPy code over Arrow batches of documents on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailwright.executors import ship_package_to_executors
from mailwright.llm.arrays import run_offsets
from mailwright.llm.columns import text_column
from mailwright.llm.texts import PORTION_BYTES, Texts

Columns = Mapping[str, np.ndarray | pa.Array | list]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = PORTION_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield batch slices and their texts, each with about ``batch_bytes`` bytes of text."""
    for batch in batches:
        offset = 0
        for texts in Texts.of(batch["text"]).in_portions(batch_bytes):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        last_group_start = run_offsets(*(table[key].to_numpy() for key in keys))[-2]
        pending = table.slice(last_group_start)
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending:
        yield pending


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield output columns keyed by name."""
    ship_package_to_executors(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def with_text_metrics(
    docs: DataFrame, metrics_func: Callable[[Texts], Columns], schema: pa.Schema
) -> DataFrame:
    """Add the columns that ``metrics_func`` computes per text. Only the text leaves the JVM."""
    ship_package_to_executors(docs.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def compute_metrics(column: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(metrics_func(texts), schema)
            for texts in Texts.of(column).in_portions()
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    metrics = compute_metrics(text_column(docs))
    return docs.withColumns({name: metrics[name] for name in schema.names})
