"""Packing of documents into fixed-length training sequences as a cutting-stock problem.

Documents are tokenized and cut into full sequences and one shorter rest. Which lengths go together is
solved for the histogram of lengths alone: a linear program chooses how often to use each pattern, a
knapsack over its dual prices finds patterns worth adding, and the rounded solution says which ranks
of each length share a sequence. Ranks are computed by Spark; the driver sees the histogram only, which
has ``sequence_length / UNIT`` entries for any corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infra_analytics.llm import exchange, text
from infra_analytics.llm.tokens import BpeTokenizer
from infra_analytics.session import checkpoint_root

UNIT = 16
END_ID = 1
TOLERANCE = 1e-7
EXTRA = 1e-3
#: Pricing stops here at the latest; the patterns so far already use up every item.
MAX_PATTERNS = 5000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def id_type(ranks: bytes, added: dict[str, int]) -> str:
    """The smallest NumPy type that holds every id of the vocabulary."""
    highest = max(END_ID, *added.values(), *(int(line.split()[1]) for line in ranks.splitlines() if line.strip()))
    return "<u2" if highest < 1 << 16 else "<u4"


def token_pieces(docs: DataFrame, ranks: bytes, added: dict[str, int], length: int, stored_as: str | None = None) -> DataFrame:
    """Each document's tokens, ended by END_ID, as pieces of ``length`` tokens and a rest.

    With ``stored_as``, a NumPy type, a piece also holds its ids in that type.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer(ranks, added)
        for batch in batches:
            rows = []
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(tokenizer.ids(body.as_py() or ""), np.array([END_ID], "<u4"))
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype(stored_as).tobytes() if stored_as else None))
                if len(rows) >= 20_000:
                    yield _table(rows, bool(stored_as))
                    rows = []
            yield _table(rows, bool(stored_as))

    return text.documents_of(docs).mapInArrow(run, PIECE + ", ids binary" * bool(stored_as))


def with_full_ids(packed: DataFrame, stored_as: str) -> DataFrame:
    """``ids`` as little-endian unsigned 32-bit numbers, from those in ``stored_as``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in exchange.in_order(batches, 1000):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), stored_as).astype("<u4")
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", exchange.binary_cells(ids, batch.column("length").to_numpy()))

    return packed.mapInArrow(run, packed.schema)


def _table(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:5 + with_ids]
    columns = list(zip(*rows, strict=True)) or [()] * 6
    return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=False)], names=names)


def _best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes 1..room that fits and has the highest price: an unbounded knapsack."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for space in range(1, room + 1):
        value = best[space - 1::-1] + prices[:space]
        size = int(value.argmax()) + 1
        # Space may stay empty: sizes with a negative price are worth leaving out.
        best[space], last[space] = max((best[space - 1], 0), (value[size - 1], size))
    pattern, space = np.zeros(room, int), room
    while space:
        if last[space]:
            pattern[last[space] - 1] += 1
        space -= max(1, last[space])
    return best[room], pattern


def solve_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) that use up exactly ``demand[i]`` items of size i + 1; room is len(demand).

    Column generation on the linear program, rounded down; what is left, a few items for each pattern
    at most, is packed largest first.
    """
    room = len(demand)
    if not demand.any():
        return []
    sizes = np.arange(1, room + 1)
    basis = np.diag(room // sizes).astype(float)
    # Distinct tiny extras keep amounts above zero, so that every new pattern makes progress.
    amount = (demand + EXTRA * np.random.default_rng(room).random(room)) / (room // sizes)
    for _ in range(MAX_PATTERNS):
        prices = np.linalg.solve(basis.T, np.ones(room))
        value, pattern = _best_pattern(prices, room)
        if value <= 1 + TOLERANCE:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        limit = np.where(change > TOLERANCE, amount / np.where(change > TOLERANCE, change, 1), np.inf)
        leaves = int(limit.argmin())
        step = limit[leaves]
        amount = np.maximum(amount - step * change, 0)
        basis[:, leaves], amount[leaves] = pattern, step
    left, chosen = demand.astype(int).copy(), []
    for pattern, times in zip(basis.T.round().astype(int), np.floor(amount + TOLERANCE).astype(int), strict=True):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min()))
        if times:
            chosen.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern, space = np.zeros(room, int), room
        for size in range(room, 0, -1):
            pattern[size - 1] = min(left[size - 1], space // size)
            space -= pattern[size - 1] * size
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        chosen.append((pattern, times))
        left -= pattern * times
    return chosen


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Adds sequence_id and offset to pieces of at most ``length`` tokens.

    Pieces are ranked within their size class in parts, whose counts add up to global ranks, so no task
    ranks a whole class.
    """
    size = F.ceil(F.col("length") / UNIT).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(text.shuffle_width(pieces)))
    sized = pieces.select("*", size.alias("size"), part.alias("part"))
    counts = sized.groupBy("size", "part").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = counts.select("size", "part", before.alias("before"))
    demand = np.zeros(length // UNIT)
    for row in counts.groupBy("size").agg(F.sum("count").alias("n")).collect():
        demand[row["size"] - 1] = row["n"]
    slots, taken, sequence = [], np.zeros(len(demand), int), 0
    for pattern, times in solve_patterns(demand):
        for i in np.flatnonzero(pattern):
            slots.append((int(i) + 1, int(taken[i]), int(taken[i] + pattern[i] * times), sequence, int(pattern[i])))
            taken[i] += pattern[i] * times
        sequence += times
    table = pieces.sparkSession.createDataFrame(slots, "size int, low long, high long, sequence long, share long")
    # Only equal rows tie, so a task that runs again gives each piece the same rank.
    own = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = sized.withColumn("own", F.row_number().over(own) - 1).join(first, ["size", "part"]).withColumn("rank", F.col("own") + F.col("before"))
    # The slot table has a few rows for each pattern and size class, whatever the corpus.
    placed = ranked.join(F.broadcast(table), (ranked["size"] == table["size"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("low")) / F.col("share")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32", "doc_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]), one row per piece.

    A null or empty text is its end token alone. Rows that repeat a doc_id are packed each. ``length``
    must be a multiple of UNIT. An empty table gives no rows.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    checkpoint_root(docs.sparkSession)
    stored_as = id_type(ranks, added) if with_ids else None
    pieces = token_pieces(docs, ranks, added, length, stored_as).withColumn("piece", F.monotonically_increasing_id()).checkpoint()
    packed = pack(pieces.drop("ids"), length)
    if stored_as is None:
        return packed.drop("piece")
    # Token ids stay where they are while places are found, and move once. Until then they take no more room than the vocabulary needs.
    return with_full_ids(packed.join(pieces.select("piece", "ids"), "piece").drop("piece"), stored_as)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, by the vocabulary in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
