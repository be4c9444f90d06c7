"""Language-model scores by stupid backoff over counts of the whole corpus.

Documents are dealt into slices. A slice sends each distinct n-gram of its texts once, with its count, to
the shard of the n-gram's hash; shards add up the counts and answer every slice that asked. So a very
common n-gram costs one item for each slice, never one for each occurrence. Another document can hold
an n-gram only if it also holds both shorter ones inside it. So words and pairs go first, and of each
greater length only the n-grams whose two parts some other document holds. With all answers a slice
scores its documents: the count of an n-gram over that of its history, or else the score of the next
shorter n-gram times BACKOFF. Counts leave out the scored document, which would vouch for itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm import exchange, text

BACKOFF = 0.4
#: Text of one slice. Slices and shards follow the size of the corpus, however it is partitioned.
SLICE_TEXT = 6 << 20
COUNTED = "shard int, slice int, ngrams binary, counts binary"
ANSWERED = "shard int, slice int, length int, counts binary"
SCORED = "doc_id long, n_words long, log_score double, mean_log_score double"


def _places(hashes: np.ndarray) -> np.ndarray:
    """The places of all hashes in ascending order; equal hashes keep their order.

    Sorting numbers that hold a hash's high bits and its place is several times as fast as an indirect sort.
    """
    bits = np.uint64(len(hashes).bit_length())
    packed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    places = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = hashes[places]
    # Hashes that differ in their low bits only can be out of order.
    return places if (ordered[1:] >= ordered[:-1]).all() else np.argsort(hashes, kind="stable")


def _sizes(first: np.ndarray, n: int) -> np.ndarray:
    """How long the runs are that begin at ``first`` among ``n`` items."""
    return np.diff(np.append(first, n))


def _cells(numbers: np.ndarray, first: np.ndarray) -> pa.Array:
    """Cells of numbers, cut at ``first``: all lowest bytes, then the next ones. Small numbers so take little room once compressed."""
    parts = np.split(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8), first[1:]) if len(first) else []
    return pa.array([part.T.tobytes() for part in parts], pa.binary())


def _numbers(cell: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(cell.as_buffer(), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


class _Question:
    """The n-grams that a slice asks for at once: each distinct one with its count, in ascending order.

    The first item is no n-gram, but counts the slice's words. So every slice asks for something.
    """

    def __init__(self, hashes: np.ndarray, doc: np.ndarray, words: int) -> None:
        self._order = _places(hashes)
        ordered, self._doc = hashes[self._order], doc[self._order]
        self._first = exchange.run_starts(ordered)
        self._counts = _sizes(self._first, len(hashes))
        self.hashes = np.concatenate(([np.uint64(0)], ordered[self._first]))
        self.counts = np.concatenate(([words], self._counts))

    def others(self, elsewhere: np.ndarray) -> np.ndarray:
        """For each n-gram asked for, how often other documents hold it, given how often other slices do."""
        begins = np.zeros(len(self._order), bool)
        begins[self._first] = True
        begins[1:] |= self._doc[1:] != self._doc[:-1]
        own = _sizes(np.flatnonzero(begins), len(begins))
        out = np.empty(len(self._order), np.int64)
        out[self._order] = np.repeat(self._counts + elsewhere[1:], self._counts) - np.repeat(own, own)
        return out


class _Slice:
    """The words of a slice, and how often other documents hold its n-grams, as far as it was answered.

    ``others[n]`` has one count for each of ``places[n]``, where the n-grams of that length begin; ``total``
    counts the words of all other documents, and ``next`` is what to ask now. A slice computes its questions
    again to read the answers, which so need not repeat the hashes.
    """

    def __init__(self, documents: pa.Table, answers: pa.Table | None, order: int, spare_bits: int) -> None:
        data, at = text.utf8_buffer(documents.column("text"))
        parts = [(a, *text.word_hashes(data[at[a]:at[b]], at[a:b + 1] - at[a])) for a, b in text.slices(at)]
        words = np.concatenate([np.zeros(0, np.uint64), *(w for _, w, _ in parts)])
        self.doc = np.concatenate([np.zeros(0, np.int64), *(d + a for a, _, d in parts)])

        def ngrams(n: int) -> tuple[np.ndarray, np.ndarray]:
            hashes, place = text.window_hashes(words, self.doc, n)
            return hashes >> np.uint64(spare_bits), place

        (single, every), (pairs, place) = ngrams(1), ngrams(2)
        self.places, self.others = [every, place], []
        self.next = _Question(np.concatenate((single, pairs)), np.concatenate((self.doc, self.doc[place])), len(words))
        for length in range(2, order + 1):
            own = answers.filter(pc.equal(answers.column("length"), length)).sort_by("shard") if answers else None
            if not own:
                break
            elsewhere = np.concatenate([_numbers(x) for x in own.column("counts")])
            found = self.next.others(elsewhere)
            if length == 2:
                self.total = elsewhere[0] + len(words) - np.bincount(self.doc, minlength=documents.num_rows)[self.doc]
                self.others = [found[:len(words)], found[len(words):]]
            else:
                self.others.append(np.zeros(len(place), np.int64))
                self.others[-1][possible] = found
            if length < order:
                held = np.zeros(len(words) + 1, bool)
                held[place] = self.others[-1] > 0
                hashes, place = ngrams(length + 1)
                possible = held[place] & held[place + 1]
                self.places.append(place)
                self.next = _Question(hashes[possible], self.doc[place[possible]], len(words))


def _count_slices(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(size // SLICE_TEXT + 1, docs.sparkSession.sparkContext.defaultParallelism)


def score(docs: DataFrame, order: int = 2) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) of every document.

    The first words of a text have shorter histories. A word that no other document holds counts as
    seen once. Texts without words, null ones included, score 0. Rows that repeat a doc_id are scored
    each, and count as other documents for one another. ``order`` is at least 2.
    """
    docs = text.documents_of(docs)
    shards = _count_slices(docs)
    dealt = docs.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 100)), F.lit(shards)).cast("int"))
    # 48 bits tell the n-grams of one shard apart, whose number doesn't grow with the corpus.
    spare_bits = max(0, 17 - shards.bit_length())
    bounds = np.array([(i << 64 - spare_bits) // shards for i in range(1, shards)], np.uint64)

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        question = _Slice(table, answers, order, spare_bits).next
        first = np.unique(np.concatenate(([0], np.searchsorted(question.hashes, bounds))))
        first = first[first < len(question.hashes)]
        # Ascending hashes are sent as their differences, which are smaller.
        steps = np.diff(question.hashes, prepend=np.uint64(0))
        steps[first] = question.hashes[first]
        return pa.table({"shard": np.searchsorted(bounds, question.hashes[first], "right").astype(np.int32), "slice": np.full(len(first), key[0].as_py(), np.int32),
                         "ngrams": _cells(steps, first), "counts": _cells(question.counts, first)})

    def ask_first(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return ask(key, table)

    def answer(length: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
        def add_up(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            asked = [np.cumsum(_numbers(x).view(np.uint64)) for x in table.column("ngrams")]
            starts = np.cumsum([0, *map(len, asked[:-1])])
            hashes, counts = np.concatenate(asked), np.concatenate([_numbers(x) for x in table.column("counts")])
            by_hash = _places(hashes)
            first = exchange.run_starts(hashes[by_hash])
            answers = np.empty(len(hashes), np.int64)
            answers[by_hash] = np.repeat(np.add.reduceat(counts[by_hash], first), _sizes(first, len(hashes)))
            # What other slices hold: mostly nothing, which takes next to no room.
            return pa.table({"shard": table.column("shard"), "slice": table.column("slice"), "length": pa.array(np.full(len(asked), length, np.int32)),
                             "counts": _cells(answers - counts, starts)})
        return add_up

    def rate(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        known = _Slice(table, answers, order, spare_bits)
        doc, logs = known.doc, np.zeros(len(known.doc))
        history = np.maximum(known.total, 1)
        for n, (place, others) in enumerate(zip(known.places, known.others, strict=True), 1):
            last = place + n - 1
            if n == 1:
                logs[last] = np.log(np.maximum(others, 1) / history)
            else:
                logs[last] = np.where(others > 0, np.log(np.maximum(others, 1) / np.maximum(history[place], 1)), logs[last] + np.log(BACKOFF))
            history = np.ones(len(doc))
            history[place] = others
        words = np.bincount(doc, minlength=table.num_rows)
        sums = np.bincount(doc, weights=logs, minlength=table.num_rows)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": words.astype(np.int64), "log_score": sums, "mean_log_score": sums / np.maximum(words, 1)})

    asked = dealt.groupBy("slice").applyInArrow(ask_first, COUNTED)
    # One plan for all lengths: texts are dealt to slices in one shuffle, which every step reads.
    answers = asked.groupBy("shard").applyInArrow(answer(2), ANSWERED)
    for length in range(3, order + 1):
        asked = dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(ask, COUNTED)
        answers = answers.unionByName(asked.groupBy("shard").applyInArrow(answer(length), ANSWERED))
    return dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(rate, SCORED)


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under the trigrams of all others."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"), order=3)
