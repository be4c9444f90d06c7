"""A text corpus from raw documents to packed training sequences.

Stages run one after another over all documents that the stage before kept. Each result is written as
Parquet under ``spark.checkpoint.dir`` and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.llm import decontaminate, line_dedup, packing, quality_rules, simhash_dedup
from infra_analytics.session import scratch_path


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` read from new files, which are compressed well since every stage leaves some."""
    path = scratch_path(spark, "corpus", name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(key, row): every document with a key of its own, stored so that each read gives the same keys."""
    return stored(spark, docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")


def without(spark: SparkSession, keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is not in ``dropped``.

    The dropped keys are stored first. Spark then knows their size, and where they are few it leaves all
    texts where they are instead of sorting them by key on disk.
    """
    return keyed.join(stored(spark, dropped, "dropped"), "key", "left_anti").select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.judge(docs).filter("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that other documents share; ``n_chars`` follows the new text."""
    cleaned = line_dedup.clean(docs, line_dedup.LineIndex.empty(spark).insert(docs))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select(*(new.get(c, F.col("row_doc")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of each near-duplicate group; rows without one come last."""
    keyed = with_keys(spark, docs)
    groups = simhash_dedup.near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    named = groups.select(F.col("doc_id").alias("key"), "component_id").join(keyed.select("key", "row.doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key"))
    chosen = named.groupBy("component_id").agg(F.min_by("key", order).alias("key")).select("key")
    return without(spark, keyed, keyed.select("key").join(chosen, "key", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_keys(spark, docs)
    leaks = decontaminate.find_leaks(keyed.select(F.col("key").alias("doc_id"), "row.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(spark, keyed, leaks.select(F.col("doc_id").alias("key")).distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of each document with its token ids and its place in a training sequence."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
