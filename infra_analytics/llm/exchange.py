"""Moving many small hashed items between documents and the tasks that compare them.

One row per item would spend far more on row handling than on the items. Here a row carries all
items that one slice of documents sends to one shard, packed in binary columns. A shard is chosen
by the item's hash, so equal items always meet in one task, and the number of shards follows
``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from infra_analytics.llm import text

PACKED = "shard int, settled boolean, doc_ids binary, sizes binary, items binary"
PER_DOCUMENT = "doc_id long, items binary"


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """A shard number for each hash, from its high bits."""
    return ((hashes >> np.uint64(33)) % np.uint64(shards)).astype(np.uint16 if shards <= 1 << 16 else np.uint32)


def shard_of_documents(doc_ids: np.ndarray, shards: int) -> np.ndarray:
    """A shard number for settled items: those of one document stay together and form one row."""
    return shard_of(text.mix(doc_ids.astype(np.int64).view(np.uint64)), shards)


def part_of(doc_ids: Column | np.ndarray, parts: int) -> Column | np.ndarray:
    """A part of the corpus for each doc_id; the same one whether Spark or NumPy computes it."""
    spread = doc_ids
    for bits in (9, 21, 40):
        spread = spread.bitwiseXOR(F.shiftright(doc_ids, bits)) if isinstance(doc_ids, Column) else spread ^ (doc_ids >> bits)
    return F.pmod(spread, F.lit(parts)).cast("int") if isinstance(doc_ids, Column) else (spread % parts).astype(np.int32)


def binary_cells(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary cells of ``sizes`` consecutive values each."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64) * values.itemsize
    cells = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))])
    return cells.cast(pa.binary())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def pack(shard: np.ndarray, doc_ids: np.ndarray, items: np.ndarray, settled: bool = False) -> pa.RecordBatch:
    """One row per shard; items keep their order, so those of one document stay together.

    ``settled`` marks items whose answer the sender already knows.
    """
    order = np.argsort(shard, kind="stable")
    shard, doc_ids, items = shard[order], doc_ids[order], items[order]
    first = run_starts(shard)
    new_doc = np.concatenate(([True], (doc_ids[1:] != doc_ids[:-1]) | (shard[1:] != shard[:-1]))) if len(shard) else np.zeros(0, bool)
    heads = np.flatnonzero(new_doc)
    sizes = np.diff(np.append(heads, len(shard))).astype(np.uint32)
    per_row = np.diff(np.append(np.searchsorted(heads, first), len(heads)))
    return pa.record_batch([pa.array(shard[first].astype(np.int32)), pa.array(np.full(len(first), settled)), binary_cells(doc_ids[heads], per_row), binary_cells(sizes, per_row),
                            binary_cells(items, np.diff(np.append(first, len(shard))))], names=["shard", "settled", "doc_ids", "sizes", "items"])


def unpack(batches: Iterable[pa.RecordBatch], dtype: np.dtype | type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_ids, items, settled) of every row that reached this task."""
    ids, items, settled = [np.zeros(0, np.int64)], [np.zeros(0, dtype)], [np.zeros(0, bool)]
    for batch in batches:
        for known, d, n, x in zip(*(batch.column(c) for c in ("settled", "doc_ids", "sizes", "items")), strict=True):
            ids.append(np.repeat(np.frombuffer(d.as_buffer(), np.int64), np.frombuffer(n.as_buffer(), np.uint32)))
            items.append(np.frombuffer(x.as_buffer(), dtype))
            settled.append(np.full(len(items[-1]), known.as_py()))
    return np.concatenate(ids), np.concatenate(items), np.concatenate(settled)


def by_document(doc_ids: np.ndarray, items: np.ndarray) -> pa.RecordBatch:
    """One row per document with its items."""
    order = np.argsort(doc_ids, kind="stable")
    doc_ids, items = doc_ids[order], items[order]
    first = run_starts(doc_ids)
    return pa.record_batch([pa.array(doc_ids[first]), binary_cells(items, np.diff(np.append(first, len(doc_ids))))], names=["doc_id", "items"])


def in_order(batches: Iterable[pa.RecordBatch], rows: int = 20_000) -> Iterable[pa.RecordBatch]:
    """The same rows in batches of bounded size."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
