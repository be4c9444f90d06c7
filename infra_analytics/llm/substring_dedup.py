"""Removal of passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a 64-bit Rabin-Karp hash. The hashes are counted in
shards, dealt by an anchor: the sequence of ANCHOR words in the window with the least hash. Equal windows
have equal anchors, and neighbouring windows mostly share one, so a repeated passage is settled in few
shards, however many there are. Where a hash occurs in several documents, every one but the smallest doc_id learns it. A
document then drops each word that such a window covers; overlapping windows form one interval.
Two different windows of a corpus of n windows share a hash with a chance of n / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm import exchange, text

ANCHOR = 4
NO_ID = 2**63 - 1
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _later_copies(doc_ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal one of a smaller doc_id, and the other items once for each hash."""
    order = np.argsort(hashes)
    h, d = hashes[order], doc_ids[order]
    if not len(h):
        return order, order
    first = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    least = np.repeat(np.minimum.reduceat(d, first), np.diff(np.append(first, len(h))))
    later = d > least
    own = order[~later]
    kept = own[np.concatenate(([True], hashes[own][1:] != hashes[own][:-1]))]
    return np.sort(order[later]), np.sort(kept)


def _windows(column: pa.Array, doc_ids: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_id, hash, anchor) of every window, by slices of documents."""
    data, at = text.utf8_buffer(column)
    width = min(ANCHOR, size)
    for a, b in text.slices(at):
        words, doc = text.word_hashes(data[at[a]:at[b]], at[a:b + 1] - at[a])
        hashes, place = text.window_hashes(words, doc, size)
        short, begin = text.window_hashes(words, doc, width)
        inside = np.zeros(len(words), np.uint64)
        inside[begin] = short
        yield doc_ids[a + doc[place]], hashes, text.least_in_windows(inside, size - width + 1)[place] if len(place) else hashes


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Hashes of each document's windows that a smaller doc_id also holds, packed by part of the corpus.

    A row carries what one shard found for all documents of one part, so many copies don't make many rows.
    Copies within one slice of documents are settled before the shuffle, so a window that very many
    documents share reaches its shard once for each slice only.
    """
    shards = text.shuffle_width(docs)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for d, h, anchor in _windows(batch.column("text"), ids, size):
                later, kept = _later_copies(d, h)
                yield exchange.pack(exchange.shard_of(anchor[kept], shards), d[kept], h[kept])
                yield exchange.pack(exchange.shard_of_documents(d[later], shards), d[later], h[later], settled=True)

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d, h, settled = exchange.unpack(batches, np.uint64)
        copies, copied = d[settled], h[settled]
        d, h = d[~settled], h[~settled]
        later, _ = _later_copies(d, h)
        d, h = np.concatenate((copies, d[later])), np.concatenate((copied, h[later]))
        yield exchange.pack(exchange.part_of(d, shards), d, h)

    packed = docs.mapInArrow(send, exchange.PACKED)
    return packed.repartitionById(shards, F.col("shard")).mapInArrow(settle, exchange.PACKED)


def covered(places: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` items lie in [place, place + size) for any place."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, places, 1)
    np.add.at(steps, places + size, -1)
    return np.cumsum(steps[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): every document without passages of earlier ones.

    A word goes if a window of ``size`` words that covers it also starts in a document with a
    smaller doc_id. Windows are judged on the input. Kept words are joined by one space. A null
    text has no words; texts shorter than a window stay whole; a null doc_id counts as the largest.
    Rows that repeat a doc_id are the same document and don't take words from each other.
    """
    docs = text.documents_of(docs)
    own = docs.withColumn("part", exchange.part_of(F.coalesce("doc_id", F.lit(NO_ID)), text.shuffle_width(docs)))

    def rewrite(documents: pa.Table, repeated: pa.Table) -> pa.Table:
        ids, found, _ = exchange.unpack(repeated.to_batches(), np.uint64)
        order = np.argsort(ids, kind="stable")
        ids, found = ids[order], found[order]
        n_words, n_removed, kept = [], [], []
        for doc_id, body in zip(documents.column("doc_id").fill_null(NO_ID).to_pylist(), documents.column("text"), strict=True):
            raw = (body.as_py() or "").encode()
            words = raw.split()
            n_words.append(len(words))
            first, last = np.searchsorted(ids, doc_id, "left"), np.searchsorted(ids, doc_id, "right")
            if last > first:
                hashed, doc = text.word_hashes(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                windows, place = text.window_hashes(hashed, doc, size)
                gone = covered(place[np.isin(windows, found[first:last])], size, len(words))
                words = list(compress(words, ~gone))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.table({"doc_id": documents.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    return own.groupBy("part").cogroup(repeated_windows(docs, size).groupBy("shard")).applyInArrow(rewrite, RESULT)


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses, and the SHA-256 of what it keeps."""
    out = drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
