"""Small helpers between Spark's Arrow batches and Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Every row of every batch as a tuple, in order."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def write_batches(rows: Iterable[tuple], schema: pa.Schema, batch_rows: int = 2000,
                  batch_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches, each bounded in rows and in bytes of its strings and binaries."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if len(held) >= batch_rows or size >= batch_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
