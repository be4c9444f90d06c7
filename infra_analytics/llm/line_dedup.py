"""Removal of lines that many documents share, with counts that grow and shrink.

State is one row for each shard: the exact number of documents that hold each line key, and a cuckoo
filter of the keys that enough documents hold. New documents add to the counts, deleted ones are taken
off again, and keys that cross the threshold enter or leave the filter. Cleaning asks the filter first;
only what passes is looked up in the exact counts, so a filter's false positive never drops a line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm import exchange, text
from infra_analytics.llm.cuckoo import CuckooFilter
from infra_analytics.session import checkpoint_root

NO_ID = 2**63 - 1
#: A line's key as two hashes (112 bits); the low 16 bits of the second say how many rows an item stands for.
KEY = np.dtype([("key", "<u8"), ("more", "<u8")])
ROWS = np.uint64(0xFFFF)
STATE = "shard int, keys binary, counts binary, filter binary"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def line_keys(data: np.ndarray, at: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, document, line within all documents) of every line whose stripped text is long enough."""
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate((at[:-1], breaks + 1))), np.sort(np.concatenate((breaks, at[1:])))
    word_begin, word_end, _ = text.find_words(data, at)
    first = np.searchsorted(word_begin, starts)
    last = np.searchsorted(word_end, ends, "right") - 1
    filled = np.flatnonzero(first <= last)
    b, e = word_begin[first[filled]], word_end[last[filled]]
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long = points[e] - points[b] >= min_chars
    b, e = b[long], e[long]
    lower = _LOWER[data]
    keys = np.empty(len(b), KEY)
    keys["key"] = text.mix(text.span_hashes(lower, b, e))
    keys["more"] = text.mix(text.span_hashes(lower, b, e, family=1)) & ~ROWS
    return keys, np.searchsorted(at, b, "right") - 1, filled[long]


def _groups(doc_ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, the largest doc_id last, and where each key begins."""
    order = np.lexsort((doc_ids, keys["more"] & ~ROWS, keys["key"]))
    k = keys[order]
    same = (k["key"][1:] == k["key"][:-1]) & ((k["more"][1:] ^ k["more"][:-1]) <= ROWS)
    return order, np.flatnonzero(np.concatenate(([True], ~same))) if len(k) else order


def _send(docs: DataFrame, min_chars: int, min_docs: int, shards: int) -> DataFrame:
    """Each row's distinct line keys, packed by shard.

    Keys that one slice of documents already shares often enough travel once, with their number of
    rows; all but the largest doc_id then know that they drop the line.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            data, at = text.utf8_buffer(batch.column("text"))
            for a, b in text.slices(at):
                for c in range(a, b, int(ROWS)):
                    d = min(b, c + int(ROWS))
                    keys, doc, _ = line_keys(data[at[c]:at[d]], at[c:d + 1] - at[c], min_chars)
                    order = np.lexsort((keys["more"], keys["key"], doc))
                    keys, doc = keys[order], doc[order]
                    once = np.concatenate(([True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]))) if len(keys) else np.zeros(0, bool)
                    keys, owner = keys[once], ids[c + doc[once]]
                    order, first = _groups(owner, keys)
                    keys, owner = keys[order], owner[order]
                    rows = np.diff(np.append(first, len(keys)))
                    often = np.repeat(rows >= min_docs, rows)
                    last = np.zeros(len(keys), bool)
                    last[first + rows - 1] = True
                    keys["more"] += np.where(often & last, np.repeat(rows, rows), 1).astype(np.uint64)
                    sent, known = ~often | last, often & (owner < np.repeat(owner[first + rows - 1] if len(keys) else owner, rows))
                    yield exchange.pack(exchange.shard_of(keys["key"][sent], shards), owner[sent], keys[sent])
                    yield exchange.pack(exchange.shard_of_documents(owner[known], shards), owner[known], keys[known], settled=True)

    return docs.mapInArrow(run, exchange.PACKED)


def _state(table: pa.Table) -> tuple[np.ndarray, np.ndarray, CuckooFilter]:
    if not table.num_rows:
        return np.zeros(0, KEY), np.zeros(0, np.int64), CuckooFilter.of(np.zeros(0, np.uint64))
    row = {name: table.column(name)[0].as_buffer() for name in ("keys", "counts", "filter")}
    return np.frombuffer(row["keys"], KEY), np.frombuffer(row["counts"], np.int64), CuckooFilter.load(row["filter"])


class LineIndex:
    """Counts of shared lines over a changing set of documents.

    ``state`` is an ordinary DataFrame: write it with Spark and read it back to go on later. Its
    number of shards is fixed when it is first made. Lines count by their key: stripped of white space
    at both ends, A-Z in lower case, ``min_chars`` code points or more.
    """

    def __init__(self, state: DataFrame, shards: int, min_chars: int = 20, min_docs: int = 3) -> None:
        self.state, self.shards, self.min_chars, self.min_docs = state, shards, min_chars, min_docs

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = 20, min_docs: int = 3) -> LineIndex:
        shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(spark.range(0).selectExpr("int(id) shard", "binary('') keys", "binary('') counts", "binary('') filter"), shards, min_chars, min_docs)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of further documents."""
        return self._change(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index without the lines of documents that were inserted before."""
        return self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> LineIndex:
        min_docs = self.min_docs

        def run(shard: tuple[pa.Scalar, ...], state: pa.Table, packed: pa.Table) -> pa.Table:
            old, counts, members = _state(state)
            _, items, settled = exchange.unpack(packed.to_batches(), KEY)
            items = items[~settled]
            rows = (items["more"] & ROWS).astype(np.int64) * sign
            keys = np.concatenate((old, items))
            order, first = _groups(np.zeros(len(keys), np.int8), keys)
            before = np.add.reduceat(np.concatenate((counts, np.zeros(len(items), np.int64)))[order], first) if len(keys) else counts
            after = np.add.reduceat(np.concatenate((counts, rows))[order], first) if len(keys) else counts
            keys = keys[order][first]
            keys["more"] &= ~ROWS
            members.remove(keys["key"][(before >= min_docs) & (after < min_docs)])
            if not members.add(keys["key"][(before < min_docs) & (after >= min_docs)]):
                members = CuckooFilter.of(keys["key"][after >= min_docs])
            held = after > 0
            return pa.table({"shard": pa.array([shard[0].as_py()], pa.int32()), "keys": [keys[held].tobytes()],
                             "counts": [after[held].tobytes()], "filter": [members.dump()]})

        sent = _send(text.documents_of(docs), self.min_chars, min_docs, self.shards)
        state = self.state.groupBy("shard").cogroup(sent.groupBy("shard")).applyInArrow(run, STATE)
        checkpoint_root(docs.sparkSession)
        return LineIndex(state.checkpoint(), self.shards, self.min_chars, min_docs)

    def dropped_lines(self, docs: DataFrame) -> DataFrame:
        """(doc_id, items): keys that each of ``docs`` drops: shared ones, but for the largest holder."""
        min_docs = self.min_docs

        def run(state: pa.Table, packed: pa.Table) -> pa.Table:
            keys, counts, members = _state(state)
            owner, items, settled = exchange.unpack(packed.to_batches(), KEY)
            known = owner[settled], items[settled]
            maybe = np.flatnonzero(~settled)
            maybe = maybe[members.has(items["key"][maybe])]
            owner, items = owner[maybe], items[maybe]
            order, first = _groups(owner, items)
            owner, items = owner[order], items[order]
            size = np.diff(np.append(first, len(items)))
            largest = np.repeat(owner[first + size - 1] if len(items) else owner, size)
            shared = keys[counts >= min_docs]
            at = np.searchsorted(shared["key"], items["key"])
            found = np.zeros(len(items), bool)
            while len(look := np.flatnonzero(~found & (at < len(shared)))) and (still := shared["key"][at[look]] == items["key"][look]).any():
                look = look[still]
                found[look] = (shared["more"][at[look]] ^ items["more"][look]) <= ROWS
                at[look] += 1
            gone = found & (owner < largest)
            return pa.Table.from_batches([exchange.by_document(np.concatenate((known[0], owner[gone])), np.concatenate((known[1], items[gone])))])

        sent = _send(text.documents_of(docs), self.min_chars, min_docs, self.shards)
        return self.state.groupBy("shard").cogroup(sent.groupBy("shard")).applyInArrow(run, exchange.PER_DOCUMENT)


def clean(docs: DataFrame, index: LineIndex) -> DataFrame:
    """(row_doc, n_lines, n_dropped, kept_text) for every row; ``row_doc`` holds its own columns.

    A line goes if ``min_docs`` documents of the index hold its key and this one's doc_id isn't the
    largest among ``docs`` that does. Rows count as documents of their own, also with the same doc_id.
    Null and empty texts are one empty line; a null doc_id counts as the largest.
    """
    gone = index.dropped_lines(docs).groupBy("doc_id").agg(F.collect_list("items").alias("gone"))
    rows = docs.select(F.struct("*").alias("row_doc"))
    joined = rows.join(gone, F.coalesce(F.col("row_doc.doc_id").cast("long"), F.lit(NO_ID)) == gone.doc_id, "left")
    min_chars = index.min_chars

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in exchange.in_order(batches, 2000):
            rows, n_lines, n_dropped, kept = batch.column("row_doc"), [], [], []
            for body, gone in zip(rows.field("text"), batch.column("gone").to_pylist(), strict=True):
                lines = (body.as_py() or "").split("\n")
                n_lines.append(len(lines))
                if gone:
                    raw = np.frombuffer(body.as_py().encode(), np.uint8)
                    keys, _, place = line_keys(raw, np.array([0, len(raw)]), min_chars)
                    out = np.frombuffer(b"".join(gone), KEY)
                    drop = set(zip(out["key"].tolist(), (out["more"] & ~ROWS).tolist(), strict=True))
                    for i, *key in zip(place[::-1].tolist(), keys["key"][::-1].tolist(), keys["more"][::-1].tolist(), strict=True):
                        if tuple(key) in drop:
                            lines[i] = None
                    lines = [x for x in lines if x is not None]
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append("\n".join(lines))
            yield pa.record_batch([rows, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())], names=["row_doc", "n_lines", "n_dropped", "kept_text"])

    kind = joined.schema["row_doc"].dataType.simpleString()
    return joined.select("row_doc", "gone").mapInArrow(run, f"row_doc {kind}, n_lines long, n_dropped long, kept_text string")


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared lines each document loses, and the SHA-256 of what it keeps."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    out = clean(docs, LineIndex.empty(spark).insert(docs))
    return out.select("row_doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
