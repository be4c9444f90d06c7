"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary is raw text
from labelled documents, given to Zstandard as prior content. A text is cut into chunks, every chunk is
compressed with every dictionary, and the language with the fewest bytes in all wins. Where the runner-up
is nearly as small, the prediction is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infra_analytics.llm import text

UNKNOWN = "und"
CHUNK = 1024
LEVEL = 3
LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(docs: DataFrame, label_col: str = "lang", text_col: str = "text", sample_docs: int = 200, sample_chars: int = 600) -> dict[str, bytes]:
    """For each label, raw text from a bounded sample of its documents.

    ``sample_docs`` documents a language at most, chosen by a hash of their text, give a passage of up to
    ``sample_chars`` characters each, from anywhere in the text: a dictionary stays near a hundred
    kilobytes for any corpus. Equal passages count once, so copies can't fill the sample.
    """
    whole = F.col(text_col)
    room = F.greatest(F.length(whole) - sample_chars, F.lit(0))
    begin = (F.pmod(F.xxhash64(whole), (room + 1).cast("long")) + 1).cast("int")
    known = docs.select(F.col(label_col).cast("string").alias("label"), F.substring(whole, begin, F.lit(sample_chars)).alias("text"))
    known = known.filter(F.col("label").isNotNull() & (F.length("text") > 0)).distinct().withColumn("draw", F.xxhash64("text"))
    # Each part of a language sends on only what may still be chosen, so no task ranks a whole language.
    part = Window.partitionBy("label", F.pmod("draw", F.lit(text.shuffle_width(docs)))).orderBy("draw", "text")
    known = known.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= sample_docs)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    chosen: dict[str, list[str]] = {}
    for label, body in known.withColumn("rank", rank).filter(F.col("rank") <= sample_docs).orderBy("label", "rank").select("label", "text").collect():
        chosen.setdefault(label, []).append(body)
    return {label: "\n".join(texts).encode() for label, texts in chosen.items()}


def predict(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) from the whole text of each row.

    score is the share of bytes saved against the runner-up, 0 to 1; below ``least_margin`` the row is
    marked as rejected and keeps its best guess. Ties go to the first language by name. A null text, one
    without letters, or no dictionary gives ``und`` with score 0. One language alone scores 1. Very long
    texts are compressed whole, chunk by chunk. Repeated rows get a row each, all with the same prediction.
    """
    names = sorted(dictionaries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Short matches tell languages apart: words share only a few letters with the dictionary.
            how = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=CHUNK, dict_size=len(dictionaries[name]), strategy=zstandard.STRATEGY_BTOPT,
                                                                 min_match=3, search_log=3, write_content_size=False)
            content.precompute_compress(compression_params=how)
            coders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=how).compress)
        for batch in batches:
            labels, scores = [], []
            for value in batch.column("text"):
                body = value.as_py() or ""
                label, score = UNKNOWN, 0.0
                if names and LETTER.search(body):
                    raw = body.encode()
                    chunks = [raw[i:i + CHUNK] for i in range(0, len(raw), CHUNK)]
                    sizes = [sum(map(len, map(coder, chunks))) for coder in coders]
                    best, *others = sorted(sizes)
                    label, score = names[sizes.index(best)], 1 - best / others[0] if others else 1.0
                labels.append(label)
                scores.append(score)
            rejected = [score < least_margin for score in scores]
            yield pa.record_batch([batch.column("doc_id"), pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                                  names=["doc_id", "lang_pred", "score", "rejected"])

    return text.documents_of(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    predicted = predict(docs, learn_dictionaries(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
