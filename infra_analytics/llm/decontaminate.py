"""Documents that contain benchmark items.

Texts are compared as words without case and ASCII punctuation. A window of as many words as an item
has, anywhere in a document, gets a SimHash over its five-word shingles. It is compared with the
fingerprints of all items of that length, which lie side by side. For those within RADIUS bits the
weighted Jaccard similarity of the shingles decides. A document shorter than the item is one window. Only
windows with enough shingles that some item holds are fingerprinted: no other window can be similar enough.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm import text

SHINGLE = 5
RADIUS = 19
ITEMS_AT_ONCE = 20_000
STRETCH = 4096
FILTER_BITS = 22
RESULT = "doc_id long, item_id long, similarity double, first_word long, n_words long"
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def _shingles(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place among all words) of every shingle, and each word's document."""
    words, doc = text.word_hashes(_PLAIN[data], at)
    return *text.window_hashes(words, doc, size), doc


def _simhashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of hashes[start:start + size] for each start."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits((sums[starts + size] - sums[starts]) * 2 > size, axis=1).view(">u8").ravel().astype(np.uint64)


class ItemIndex:
    """Benchmark items with their shingles and fingerprints, equally long ones together; small enough for every task."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        found = []
        for item_id, body in items:
            raw = np.frombuffer((body or "").encode(), np.uint8)
            n = len(text.find_words(_PLAIN[raw], np.array([0, len(raw)]))[0])
            if n:
                hashes, _, _ = _shingles(raw, np.array([0, len(raw)]), min(SHINGLE, n))
                found.append((min(SHINGLE, n), len(hashes), item_id, Counter(hashes.tolist()), _simhashes(hashes, np.zeros(1, int), len(hashes))[0]))
        found.sort(key=lambda item: item[:2])
        self.items = [(item_id, shingles) for _, _, item_id, shingles, _ in found]
        self.prints = np.array([item[-1] for item in found], np.uint64)
        self.sizes = sorted({size for size, *_ in found})
        self.known = {size: np.unique(np.array([h for own, _, _, c, _ in found if own == size for h in c], np.uint64)) for size in self.sizes}
        #: For each shingle size, where the items of each number of shingles begin and end.
        self.lengths: dict[int, dict[int, tuple[int, int]]] = {size: {} for size in self.sizes}
        for i, (size, n, *_) in enumerate(found):
            self.lengths[size][n] = (self.lengths[size].get(n, (i,))[0], i + 1)

    def near(self, fingerprint: np.uint64, first: int = 0, end: int | None = None) -> np.ndarray:
        """Items within RADIUS bits, of those from ``first`` to ``end``."""
        return np.flatnonzero(np.bitwise_count(self.prints[first:end] ^ fingerprint) <= RADIUS) + first


def _similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def _windows(hashes: np.ndarray, held: np.ndarray, n: int, least: float) -> Iterator[tuple[int, int, np.uint64]]:
    """(start, width, fingerprint) of the windows that can be as similar as ``least`` to an item of ``n`` shingles.

    Such a window has enough shingles that items hold at all; ``held`` counts those before each place.
    An item cut short at either end still fills most of a window, or of a whole short document.
    """
    width = min(n, len(hashes))
    needed = math.ceil(least * (n + width) / (1 + least) - 1e-9)
    if held[-1] < needed or width < needed:
        return
    places = np.flatnonzero(held[width:] - held[:len(held) - width] >= needed)
    while len(places):
        near, low = places[places < places[0] + STRETCH], int(places[0])
        prints = _simhashes(hashes[low:near[-1] + width], near - low, width)
        yield from zip(near.tolist(), [width] * len(near), prints, strict=True)
        places = places[len(near):]


def _matches(hashes: np.ndarray, hits: np.ndarray, size: int, index: ItemIndex, least: float) -> Iterator[tuple[int, float, int, int]]:
    """(item, similarity, start, shingles) of the best window of one document for each item."""
    known = np.zeros(len(hashes) + 1, np.int64)
    known[hits + 1] = 1
    held = np.cumsum(known)
    best: dict[int, tuple[float, int, int]] = {}
    for n, (first, end) in index.lengths[size].items():
        for start, width, fingerprint in _windows(hashes, held, n, least):
            for i in index.near(fingerprint, first, end).tolist():
                alike = _similarity(index.items[i][1], Counter(hashes[start:start + width].tolist()))
                if alike >= least and alike > best.get(i, (0.0,))[0]:
                    best[i] = (alike, start, width)
    for i, found in best.items():
        yield i, *found


def _search(docs: DataFrame, index: ItemIndex, least: float) -> DataFrame:
    filters = {}
    for size, known in index.known.items():
        filters[size] = np.zeros(1 << FILTER_BITS, bool)
        filters[size][known >> np.uint64(64 - FILTER_BITS)] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            data, at = text.utf8_buffer(batch.column("text"))
            for a, b in text.slices(at):
                for size in index.sizes:
                    hashes, place, doc = _shingles(data[at[a]:at[b]], at[a:b + 1] - at[a], size)
                    maybe = np.flatnonzero(filters[size][hashes >> np.uint64(64 - FILTER_BITS)])
                    maybe = maybe[np.isin(hashes[maybe], index.known[size])]
                    owner = doc[place]
                    for d in np.unique(owner[maybe]):
                        first, end = np.searchsorted(owner, (d, d + 1))
                        word = np.searchsorted(doc, d)
                        for i, alike, start, n in _matches(hashes[first:end], maybe[(maybe >= first) & (maybe < end)] - first, size, index, least):
                            rows.append((ids[a + d], index.items[i][0], alike, int(place[first + start] - word), n + size - 1))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.record_batch([pa.array(c, pa.float64() if k == 2 else pa.int64()) for k, c in enumerate(columns)], names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return docs.mapInArrow(run, RESULT)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): the best window of a document for each item.

    Items go to every task in blocks of ITEMS_AT_ONCE, so a benchmark of any size is searched whole. The
    driver holds the indexes of all blocks, some kilobytes an item: benchmarks of up to a million items fit.
    Items shorter than five words are one shingle; null and blank items match nothing, and neither do
    null texts. Rows that repeat a doc_id or an item_id are compared each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.count() // ITEMS_AT_ONCE) or 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search(text.documents_of(docs), ItemIndex([tuple(r) for r in rows]), least_similarity)
        found = part if found is None else found.unionAll(part)
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it is."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
