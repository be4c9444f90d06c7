"""Words, hashes and document columns shared by the corpus operators.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``. Texts are
handled as one UTF-8 buffer per slice of documents, so NumPy works on many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 8 << 20
HASH_BLOCK = 1 << 20

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, (2, 256), dtype=np.uint64)
_BASE = 6364136223846793005
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def documents_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only (doc_id, text): other columns, whatever their names, never reach an operator."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def shuffle_width(docs: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``: set it in proportion to the corpus."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with where each begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of documents of at most ``limit`` bytes together, or one longer document."""
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, HASH_BLOCK + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers, _inverses


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, family: int = 0) -> np.ndarray:
    """Rabin-Karp hash of data[begin:end] for each span; both arrays must ascend. Families are independent."""
    out = np.empty(len(begin), np.uint64)
    i = 0
    while i < len(begin):
        base = int(begin[i])
        j = max(i + 1, int(np.searchsorted(end, base + HASH_BLOCK, "right")))
        block = data[base:int(end[j - 1])]
        powers, inverses = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[family][block] * powers[:len(block)], out=sums[1:])
        b, e = begin[i:j] - base, end[i:j] - base
        out[i:j] = (sums[e] - sums[b]) * inverses[b]
        i = j
    return out


def find_words(data: np.ndarray, at: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, document) of every word; ``at`` holds the documents' bounds in ``data``, ``gaps`` the bytes between words."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    begin = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return begin, end, np.searchsorted(at, begin, "right") - 1


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, document) of every word."""
    begin, end, doc = find_words(data, at)
    return mix(span_hashes(data, begin, end)), doc


def window_hashes(words: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of each ``size`` consecutive words of one document, and the first's place."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words[:n].copy()
    for i in range(1, size):
        h *= np.uint64(_BASE)
        h += words[i:n + i]
    whole = np.flatnonzero(doc[:n] == doc[size - 1:])
    return mix(h[whole]), whole


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values
