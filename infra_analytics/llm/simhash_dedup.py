"""Near-duplicate groups by SimHash with covering locality-sensitive hashing.

Every bit position gets a non-zero vector of radius + 1 bits, and every non-zero vector v of that
length gives a mask of the positions whose vector has an odd overlap with v. At most ``radius``
differing positions can't span all vectors, so some mask misses all of them: two fingerprints within
the radius agree under at least one of the 2 ** (radius + 1) - 1 masks (Pagh, "CoveringLSH", 2018).
Agreement only proposes pairs; the true bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm import exchange, text
from infra_analytics.operators.graph import connected_components
from infra_analytics.session import checkpoint_root

HASH_SEED = 42
COUNT_BLOCK = 1 << 18
PAIRWISE = 2048


def fingerprint(body: str | None, shingle_words: int) -> int:
    """SimHash over lower-cased (A-Z) word shingles: a bit is set if it is in over half the hashes."""
    words = (body or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    begin = np.cumsum([0, *(len(w) + 1 for w in words)])
    size = min(shingle_words, len(words))
    spans = map(slice, begin[:len(words) - size + 1].tolist(), (begin[size:] - 1).tolist())
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(HASH_SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNT_BLOCK):
        bits = np.unpackbits(hashes[i:i + COUNT_BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint): the fingerprint as a signed 64-bit number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(body.as_py(), shingle_words) for body in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return text.documents_of(docs).mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of which every pair within ``radius`` bits agrees under one."""
    vectors = range(1, 2 ** (radius + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(64)]
    masks = [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in vectors]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_in_large(members: np.ndarray, free: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked places in one large bucket, by looking up every flip of the bits its mask leaves free."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    for n in range(1, radius + 1):
        for chosen in combinations(bits, n):
            other = members ^ np.uint64(sum(chosen))
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            hit = np.flatnonzero(members[at] == other)
            yield hit, at[hit]


def _least_labels(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The least place that each of n places reaches over the links u-v."""
    label = np.arange(n)
    while True:
        a, b = label[u], label[v]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (up := label[label])).any():
            label = up


def _bucket_links(mask: np.ndarray, prints: np.ndarray, masks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint linked inside a bucket, one link to the least of its bucket's group."""
    key = prints & masks[mask]
    order = np.lexsort((prints, key, mask))
    mask, prints, key = mask[order], prints[order], key[order]
    n = len(prints)
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (mask[1:] != mask[:-1]))) if n else np.zeros(0, bool)
    first = np.flatnonzero(new)
    end = np.repeat(np.append(first[1:], n), np.diff(np.append(first, n)))
    size = end - np.repeat(first, np.diff(np.append(first, n)))
    us, vs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    here, step = np.flatnonzero((size > 1) & (size <= PAIRWISE)), 1
    while len(here := here[here + step < end[here]]):
        close = np.bitwise_count(prints[here] ^ prints[here + step]) <= radius
        us.append(here[close])
        vs.append(here[close] + step)
        step += 1
    for i in first[size[first] > PAIRWISE]:
        for u, v in _close_in_large(prints[i:end[i]], ~int(masks[mask[i]]) & (2**64 - 1), radius):
            us.append(u + i)
            vs.append(v + i)
    label = _least_labels(n, np.concatenate(us), np.concatenate(vs))
    moved = np.flatnonzero(label != np.arange(n))
    return prints[moved], prints[label[moved]]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``radius`` bits of each other.

    Distinct fingerprints meet in buckets of equal masked bits. A bucket gives one link per member
    at most, never its pairs; small buckets compare members by NumPy, large ones look up every
    change of up to ``radius`` free bits, so time stays in proportion to their members.
    """
    masks = np.array(covering_masks(radius), np.int64).view(np.uint64)
    signed = [int(m) for m in masks.view(np.int64)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(m) for m in signed))).alias("mask", "bucket"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("mask").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
        if parts:
            mask, members = (np.concatenate(x) for x in zip(*parts, strict=True))
            a, b = _bucket_links(mask, members.view(np.uint64), masks, radius)
            yield from exchange.in_order([pa.record_batch([a.view(np.int64), b.view(np.int64)], names=["a", "b"])])

    return (keyed.repartition(text.shuffle_width(prints), "mask", "bucket").select("mask", "fingerprint")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): component_id is the least doc_id reachable over links.

    Documents link when their fingerprints differ in at most ``radius`` bits. Equal fingerprints are
    compared once. Null and blank texts have fingerprint 0 and link like any other; shorter texts
    than a shingle are one shingle. Rows that repeat a doc_id share its group.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    edges = links(distinct, radius).withColumn("account_id", F.lit(0))
    groups = connected_components(edges).select(F.col("node").alias("fingerprint"), F.col("component"))
    named = distinct.join(groups, "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the least doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
