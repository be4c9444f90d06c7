"""Phrases whose words keep company: collocations per language, with exact counts.

A corpus has far more distinct n-grams than frequent ones. So a first pass only finds out which can be
frequent. N-grams are dealt by hash, and each partition keeps a Misra-Gries summary of its own: a bounded
number of counters that all lose the same amount whenever they overflow. With more counters than the
partition's mass divided by the threshold, no frequent n-gram can be lost. What survives is marked in a
filter of fixed size, which every task of the second pass holds. That pass counts the marked n-grams
exactly, word for word. The filter may let others through, and their exact counts then remove them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from infra_analytics.llm import exchange, text
from infra_analytics.session import checkpoint_root

#: Bytes that end a piece of text; phrases don't cross them. Words are parted by these, spaces and tabs.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = ENDS.copy()
GAPS[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Counters of a summary for each counter that the guarantee needs. More of them leave fewer false survivors.
ROOM = 4
FILTER_BYTES = 1 << 25
SLICE_BYTES = 4 << 20
SENT = "shard int, mass long, grams binary, counts binary"
COUNTED = "lang string, size int, phrase string, n long"


class Slice:
    """The words of some documents: hashes, pieces of text, and places in clean text.

    N-grams are made one length at a time, which keeps a slice's arrays small.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, langs: np.ndarray) -> None:
        data = LOWER[data]
        self.begin, self.end, self.doc = text.find_words(data, at, GAPS)
        self.words = text.mix(text.span_hashes(data, self.begin, self.end))
        self.piece = np.cumsum(ENDS[data], dtype=np.int32)[self.begin] + self.doc
        self._data, self._langs = data, langs

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams of one length, which differ by language, and the places of their first words."""
        hashes, place = text.window_hashes(self.words, self.piece, size)
        return text.mix(hashes ^ self._langs[self.doc[place]] ^ np.uint64(size)), place

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The text of the n-grams that begin with the given words, their words one space apart."""
        if self._data is not None:
            # Clean text holds every word with one space behind it, so a phrase is one run of bytes.
            used = ~GAPS[self._data]
            used[self.end[self.end < len(used)]] = True
            moved = np.cumsum(used, dtype=np.int32)
            self.end, self.begin = moved[self.end - 1].astype(np.int64), moved[self.begin].astype(np.int64) - 1
            self._clean, self._data = np.where(GAPS[self._data], np.uint8(0x20), self._data)[used], None
        begin, end = self.begin[first], self.end[first + size - 1]
        offsets = np.concatenate(([0], np.cumsum(end - begin)))
        source = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(self._clean[source])]).cast(pa.string())


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Slice, list[str]]]:
    for batch in batches:
        names = batch.column("lang").to_pylist()
        langs = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
        data, at = text.utf8_buffer(batch.column("text"))
        for a, b in text.slices(at, SLICE_BYTES):
            yield Slice(data[at[a]:at[b]], at[a:b + 1] - at[a], langs[a:b]), names[a:b]


class Summary:
    """A Misra-Gries summary of hashed items. ``lost`` is the most that any counter may lack."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost = capacity, 0
        self.items, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_waiting = 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Merge counts, which may come from another summary."""
        self._waiting.append((items, counts))
        self._n_waiting += len(items)
        if self._n_waiting > self.capacity:
            self.settle()

    def settle(self) -> None:
        items = np.concatenate([self.items, *(i for i, _ in self._waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self._waiting)])
        self._waiting, self._n_waiting = [], 0
        order = np.argsort(items)
        first = exchange.run_starts(items[order])
        items, counts = items[order][first], np.add.reduceat(counts[order], first) if len(first) else counts
        if len(items) > self.capacity:
            # The counter just beyond the capacity empties; each of those before it loses as much.
            down = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += down
            items, counts = items[counts > down], counts[counts > down] - down
        self.items, self.counts = items, counts

    def possible(self, least: int) -> np.ndarray:
        """All items that can have come ``least`` times."""
        self.settle()
        return self.items[self.counts + self.lost >= least]


def _low(hashes: np.ndarray) -> np.ndarray:
    """What tells n-grams of one shard apart in the first pass. A clash only lets too many survive."""
    return hashes.astype(np.uint32)


def _possible_ngrams(docs: DataFrame, least: int, longest: int, filter_bytes: int) -> np.ndarray:
    """A filter of bits, one row of bytes for each shard, that holds all n-grams that come ``least`` times."""
    shards = text.shuffle_width(docs)
    width = max(1, filter_bytes // shards)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, size in ((part, n) for part, _ in _slices(batches) for n in range(1, longest + 1)):
            hashes = np.sort(part.ngrams(size)[0])
            first = exchange.run_starts(hashes)
            # Beyond the threshold the count doesn't matter here.
            counts = np.minimum(np.diff(np.append(first, len(hashes))), least)
            hashes = hashes[first]
            shard = exchange.shard_of(hashes, shards)
            order = np.argsort(shard, kind="stable")
            shard, items, counts = shard[order], _low(hashes)[order], counts[order].astype(np.uint32)
            head = exchange.run_starts(shard)
            held = np.diff(np.append(head, len(shard)))
            mass = np.add.reduceat(counts.astype(np.int64), head) if len(head) else counts.astype(np.int64)
            for masses, grams, n in ((mass, pa.nulls(len(head), pa.binary()), pa.nulls(len(head), pa.binary())),
                                     (np.zeros(len(head), np.int64), exchange.binary_cells(items, held), exchange.binary_cells(counts, held))):
                yield pa.record_batch([pa.array(shard[head].astype(np.int32)), pa.array(masses), grams, n], names=["shard", "mass", "grams", "counts"])

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows that only tell the mass come first, so the capacity is known before the first n-gram.
        shard, mass, summary = None, 0, None
        for batch in batches:
            for at, weight, items, counts in zip(*batch.columns, strict=True):
                shard, mass = at.as_py(), mass + weight.as_py()
                if items.is_valid:
                    summary = summary or Summary(ROOM * mass // least + 1)
                    summary.add(np.frombuffer(items.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        if summary:
            bits = np.zeros(8 * width, bool)
            bits[summary.possible(least) % np.uint32(8 * width)] = True
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["shard", "bits"])

    sent = docs.mapInArrow(send, SENT).repartitionById(shards, F.col("shard")).sortWithinPartitions(F.col("grams").isNotNull())
    whole = np.zeros((shards, width), np.uint8)
    for row in sent.mapInArrow(summarise, "shard int, bits binary").toLocalIterator():
        whole[row.shard] = np.frombuffer(row.bits, np.uint8)
    return whole


def count_ngrams(docs: DataFrame, least: int = 10, longest: int = 3, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(lang, size, phrase, n): every n-gram of up to ``longest`` words that comes ``least`` times or more, counted exactly.

    A row of size 0 without a phrase counts all words of the language.
    """
    found = docs.sparkSession.sparkContext.broadcast(_possible_ngrams(docs, least, longest, filter_bytes))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, width = found.value.shape
        for part, names in _slices(batches):
            langs, words = pa.array(names, pa.string()), np.bincount(part.doc, minlength=len(names))
            yield pa.record_batch([langs, pa.array(np.zeros(len(names)), pa.int32()), pa.nulls(len(names), pa.string()), pa.array(words, pa.int64())], names=["lang", "size", "phrase", "n"])
            for size in range(1, longest + 1):
                hashes, place = part.ngrams(size)
                order = np.argsort(hashes, kind="stable")
                first = exchange.run_starts(hashes[order])
                n, order = np.diff(np.append(first, len(order))), order[first]
                hashes, place = hashes[order], place[order]
                bit = _low(hashes) % np.uint32(8 * width)
                marked = found.value[exchange.shard_of(hashes, shards), bit >> np.uint32(3)] >> (7 - (bit & np.uint32(7))).astype(np.uint8) & 1 > 0
                place, n = place[marked], n[marked]
                yield from exchange.in_order([pa.record_batch(
                    [langs.take(pa.array(part.doc[place])), pa.array(np.full(len(n), size, np.int32)), part.phrases(place, size), pa.array(n, pa.int64())],
                    names=["lang", "size", "phrase", "n"])])

    counted = docs.mapInArrow(count, COUNTED).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("size") == 0) | (F.col("n") >= least))


def _runs(words: Column, size: Column, shortest: int) -> Column:
    """Every shorter run of at least ``shortest`` words inside a phrase."""
    lengths = F.sequence(F.lit(shortest), size - 1)
    return F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, contained: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that most exceed the company of their parts.

    Texts are lower-cased (A-Z) and phrases stay within punctuation and lines. ``a`` counts the phrase, ``l``
    and ``r`` the parts at its weakest cut, ``n`` all words; the score is a * a / (l * r) in millionths, rounded
    down. A phrase gives way to a longer one around it that comes at least ``contained`` per cent as often.
    Equal scores are ranked by ``a``, then by the phrase. Null texts are empty, and a null language is ``und``.
    Repeated rows count each.
    """
    checkpoint_root(docs.sparkSession)
    wanted = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counts = count_ngrams(wanted, least, longest).checkpoint()
    parts = counts.filter("size > 0").select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = counts.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def joined(first: Column | int, n: Column) -> Column:
        return F.array_join(F.slice("words", first, n), " ")

    cuts = phrases.select("lang", "size", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts, (F.col("lang") == F.col("part_lang")) & (F.col(side) == F.col("part"))).withColumn(name, F.col("part_n")).drop(*parts.columns, side)
    whole = {c: F.col(c).cast("decimal(19,0)").cast("decimal(38,0)") for c in "alr"}
    score = F.call_function("div", whole["a"] * whole["a"] * F.lit(1_000_000).cast("decimal(38,0)"), whole["l"] * whole["r"]).cast("long")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    around = (phrases.filter("size > 2").select("lang", F.col("a").alias("longer"), F.explode(_runs(F.col("words"), F.col("size"), 2)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = weakest.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
