"""Removal of long byte strings that occur more than once, by suffix arrays.

Suffix arrays need the texts that may share a string in one place. Each string of ``size`` bytes is
filed under its anchor, the sequence of ANCHOR bytes in it with the least hash; equal strings have equal
anchors. Sequences that very many documents hold are anchors only of strings made of nothing else, so
that a common line does not bring all texts around it to one task. Anchors that occur only once are
dropped early. The passages around the others go to the shard
of the anchor, where blocks of passages get suffix arrays and common-prefix lengths, and passages of one
anchor that lie in different blocks are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm import exchange, text
from infra_analytics.llm.suffix_array import MAX_BLOCK, common_prefixes, search, suffix_array

ANCHOR = 128
NO_ID = 2**63 - 1
RANGE = np.dtype([("begin", "<i8"), ("end", "<i8")])
PASSAGE = "shard int, anchor long, doc_id long, begin long, end long, passage binary"
QUERIES = 4096
#: Common sequences are sought in the openings of some documents; only the balance of tasks depends on them.
SAMPLE = 4000
OPENING = 8192
OFTEN = 10
SLOT_BITS = 24


def _sequence_hashes(data: np.ndarray) -> np.ndarray:
    begin = np.arange(len(data) - ANCHOR + 1)
    return text.mix(text.span_hashes(data, begin, begin + ANCHOR))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def common_slots(docs: DataFrame) -> np.ndarray:
    """Slots of the hashes of sequences that at least OFTEN of about SAMPLE documents hold."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(1 << SLOT_BITS, np.uint16)
        for batch in batches:
            data, at = text.utf8_buffer(batch.column("text"))
            for i in np.flatnonzero(np.diff(at) >= ANCHOR):
                holders[np.unique(_slots(_sequence_hashes(data[at[i]:at[i + 1]])))] += 1
        yield pa.record_batch([pa.array([np.flatnonzero(holders >= OFTEN).astype(np.uint32).tobytes()])], names=["slots"])

    part = min(1.0, SAMPLE / max(docs.count(), 1))
    found = docs.sample(part, seed=1).select(F.substring("text", 1, OPENING).alias("text")).repartition(1).mapInArrow(count, "slots binary")
    return np.frombuffer(b"".join(bytes(r.slots) for r in found.collect()), np.uint32)


def slot_table(slots: np.ndarray) -> np.ndarray:
    """Whether each slot is among ``slots``."""
    table = np.zeros(1 << SLOT_BITS, bool)
    table[slots] = True
    return table


def find_anchors(data: np.ndarray, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last, again): runs of strings of ``size`` bytes, by where they begin, with their anchor.

    Hashes in ``common`` slots come after all others. The least one decides by its value alone, so runs
    around several places of one anchor join;
    ``again`` tells which anchors occur more than once in these bytes.
    """
    if len(data) < size:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none.astype(bool)
    hashes = _sequence_hashes(data)
    hashes = hashes >> np.uint64(1) | common[_slots(hashes)].astype(np.uint64) << np.uint64(63)
    least = text.least_in_windows(hashes, size - ANCHOR + 1)
    first = exchange.run_starts(least)
    low = np.sort(hashes[hashes <= least.max()])
    again = np.isin(least[first], low[1:][low[1:] == low[:-1]])
    return least[first], first, np.append(first[1:], len(least)) - 1, again


def _shared_anchors(docs: DataFrame, size: int, shards: int, slots: np.ndarray) -> DataFrame:
    """(doc_id, items): a document's anchors that occur elsewhere too, or twice in itself.

    A slice of documents settles anchors it holds often itself and sends two of each at most.
    """
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = slot_table(slots)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            data, at = text.utf8_buffer(batch.column("text"))
            found = []
            for i in range(len(ids)):
                anchors, _, _, again = find_anchors(data[at[i]:at[i + 1]], size, common)
                found.append(np.concatenate((anchors, anchors[again])))
            anchors, owner = np.concatenate(found) if found else np.zeros(0, np.uint64), np.repeat(ids, [len(x) for x in found])
            order = np.argsort(anchors, kind="stable")
            anchors, owner = anchors[order], owner[order]
            known = np.zeros(len(anchors), bool)
            known[2:] = anchors[2:] == anchors[:-2]
            yield exchange.pack(exchange.shard_of(anchors[~known], shards), owner[~known], anchors[~known])
            yield exchange.pack(exchange.shard_of_documents(owner[known], shards), owner[known], anchors[known], settled=True)

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, anchors, settled = exchange.unpack(batches, np.uint64)
        order = np.argsort(anchors)
        first = exchange.run_starts(anchors[order])
        often = np.diff(np.append(first, len(anchors)))
        shared = order[np.repeat(often > 1, often) | settled[order]]
        yield from exchange.in_order([exchange.by_document(owner[shared], anchors[shared])])

    return docs.mapInArrow(send, exchange.PACKED).repartitionById(shards, F.col("shard")).mapInArrow(settle, exchange.PER_DOCUMENT)


def _passages(docs: DataFrame, size: int, shards: int, slots: np.ndarray) -> DataFrame:
    """The bytes of every run of strings whose anchor the document shares.

    Of equal passages in a slice of documents, one is sent with its bytes to the shard of the anchor. All
    of them are known to be repeated, so rows without bytes take their bounds to the shards of documents.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = slot_table(slots)
        for batch in exchange.in_order(batches, 1000):
            ids = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            data, at = text.utf8_buffer(batch.column("text"))
            owners: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
            for i, shared in enumerate(batch.column("anchors").to_pylist()):
                if shared:
                    own = data[at[i]:at[i + 1]]
                    anchors, first, last, _ = find_anchors(own, size, common)
                    here = np.isin(anchors, np.frombuffer(b"".join(shared), np.uint64))
                    for a, b, e in zip(anchors[here].view(np.int64).tolist(), first[here].tolist(), last[here].tolist(), strict=True):
                        owners.setdefault((a, own[b:e + size].tobytes()), []).append((ids[i], b))
            sent = [(a, *places[0], places[0][1] + len(p), p) for (a, p), places in owners.items()]
            known = [(a, doc_id, b, b + len(p), None) for (a, p), places in owners.items() if len(places) > 1 for doc_id, b in places]
            anchor, doc_id, begin, end, passage = list(zip(*sent, *known, strict=True)) or [()] * 5
            shard = np.concatenate((exchange.shard_of(np.array(anchor[:len(sent)], np.int64).view(np.uint64), shards),
                                    exchange.shard_of_documents(np.array(doc_id[len(sent):], np.int64), shards)))
            yield pa.record_batch([pa.array(shard.astype(np.int32)), *(pa.array(c, pa.int64()) for c in (anchor, doc_id, begin, end)), pa.array(passage, pa.binary())],
                                  names=["shard", "anchor", "doc_id", "begin", "end", "passage"])

    return docs.mapInArrow(run, PASSAGE)


def _blocks(passages: list[tuple[int, bytes]]) -> Iterator[list[int]]:
    """Neighbouring passages that fit one suffix array together."""
    block, room = [], MAX_BLOCK
    for i, (_, passage) in enumerate(passages):
        if len(passage) >= room and block:
            yield block
            block, room = [], MAX_BLOCK
        block.append(i)
        room -= len(passage) + 1
    if block:
        yield block


def repeated_starts(passages: list[tuple[int, bytes]], size: int) -> list[np.ndarray]:
    """For each of the distinct (anchor, passage), in order of anchors, where repeated strings begin.

    Passages too long for one suffix array are cut into pieces that overlap by ``size`` - 1 bytes, so
    that every string of ``size`` bytes begins in one piece.
    """
    step = MAX_BLOCK - size
    cuts = [range(0, len(p) - size + 1, step) for _, p in passages]
    pieces = [(anchor, p[i:i + step + size - 1]) for (anchor, p), cut in zip(passages, cuts, strict=True) for i in cut]
    found = iter(_repeated_in_pieces(pieces, size))
    return [np.concatenate([next(found) for _ in cut]) for cut in cuts]


def _repeated_in_pieces(passages: list[tuple[int, bytes]], size: int) -> list[np.ndarray]:
    """The same for passages that each fit a suffix array; equal ones may occur."""
    found = [np.zeros(len(p) - size + 1, bool) for _, p in passages]
    earlier: list[tuple[int, np.ndarray, np.ndarray, list[int], np.ndarray]] = []
    for block in _blocks(passages):
        data = np.frombuffer(b"\0".join(passages[i][1] for i in block) + b"\0", np.uint8)
        starts = np.cumsum([0, *(len(passages[i][1]) + 1 for i in block)])
        array = suffix_array(data, size)
        shared = common_prefixes(data, array, 2 * max(size, max(len(passages[i][1]) for i in block)))
        pairs = np.flatnonzero(shared[array] >= size)
        repeated = np.zeros(len(data), bool)
        repeated[array[pairs]] = repeated[array[pairs - 1]] = True
        for i, begin in zip(block, starts, strict=False):
            found[i] |= repeated[begin:begin + len(found[i])]
        # An anchor with more passages than a block holds goes on from the block before.
        earlier = [x for x in earlier if x[0] == passages[block[0]][0]]
        for _, old, old_array, old_block, old_starts in earlier:
            for mine, other, other_array in ((block, old, old_array), (old_block, data, array)):
                for i in (i for i in mine if passages[i][0] == passages[block[0]][0]):
                    body = np.frombuffer(passages[i][1], np.uint8)
                    for a in range(0, len(found[i]), QUERIES):
                        part = np.flatnonzero(~found[i][a:a + QUERIES]) + a
                        found[i][part] = search(other, other_array, np.lib.stride_tricks.sliding_window_view(body, size)[part])
        earlier.append((passages[block[-1]][0], data, array, block, starts))
    return found


def repeated_ranges(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, items): byte ranges of a document in which every string of ``size`` bytes is repeated."""
    shards = text.shuffle_width(docs)
    slots = common_slots(docs)
    anchors = _shared_anchors(docs, size, shards, slots).groupBy("doc_id").agg(F.collect_list("items").alias("anchors"))
    joined = docs.join(anchors, F.coalesce(docs.doc_id, F.lit(NO_ID)) == anchors.doc_id).select(docs.doc_id, "text", "anchors")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
        ids, ranges = [], []
        for batch in batches:
            for anchor, doc_id, begin, end, passage in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "begin", "end", "passage")), strict=True):
                if passage is None:
                    ids.append(doc_id)
                    ranges.append((begin, end))
                else:
                    owners.setdefault((anchor, passage), []).append((doc_id, begin))
        distinct = sorted(owners)
        for key, starts in zip(distinct, repeated_starts(distinct, size), strict=True):
            if len(owners[key]) > 1:
                starts = np.ones(len(starts), bool)
            edge = np.flatnonzero(np.diff(np.concatenate(([0], starts.astype(np.int8), [0]))))
            for b, e in edge.reshape(-1, 2).tolist():
                for doc_id, begin in owners[key]:
                    ids.append(doc_id)
                    ranges.append((begin + b, begin + e - 1 + size))
        yield from exchange.in_order([exchange.by_document(np.array(ids, np.int64), np.array(ranges, RANGE))])

    return _passages(joined, size, shards, slots).repartitionById(shards, F.col("shard")).mapInArrow(compare, exchange.PER_DOCUMENT)


def drop_repeated_bytes(docs: DataFrame, size: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text as UTF-8 without its repeated strings.

    A byte goes if a string of ``size`` bytes that covers it also begins anywhere else, in another
    document or the same; strings are judged on the input and never cross documents. ``size`` must be
    over ANCHOR. Null texts are empty. Every document needs a doc_id of its own: rows that share one,
    or have none, lose what any of them should.
    """
    docs = text.documents_of(docs)
    found = repeated_ranges(docs, size).groupBy("doc_id").agg(F.collect_list("items").alias("ranges"))
    joined = docs.join(found, F.coalesce(docs.doc_id, F.lit(NO_ID)) == found.doc_id, "left").select(docs.doc_id, "text", "ranges")

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in exchange.in_order(batches, 2000):
            rows = []
            for doc_id, body, ranges in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("ranges").to_pylist(), strict=True):
                raw = (body.as_py() or "").encode()
                kept, spans = raw, 0
                if ranges:
                    cut = np.frombuffer(b"".join(ranges), RANGE)
                    steps = np.zeros(len(raw) + 1, np.int32)
                    np.add.at(steps, np.minimum(cut["begin"], len(raw)), 1)
                    np.add.at(steps, np.minimum(cut["end"], len(raw)), -1)
                    gone = np.cumsum(steps[:-1]) > 0
                    spans = int((np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1).sum())
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(raw), len(raw) - len(kept), spans, kept))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.record_batch([pa.array(c, pa.binary() if k == 4 else pa.int64()) for k, c in enumerate(columns)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(rewrite, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many repeated bytes each document loses, in how many spans, and the SHA-256 of the rest."""
    out = drop_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
