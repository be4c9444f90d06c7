"""Incremental jobs over saved responses, state versions, cleanup outcomes and snapshots.

Each job consumes a file stream with ``foreachBatch`` and appends what it keeps
of every micro-batch to a table (:mod:`infra_analytics.streaming.store`); the
answer is read from that table. Batches may arrive in any order and any
grouping, and a replayed batch changes nothing, so the answer equals the batch
computation over the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.operators.snapshots import current_workspaces, latest_by
from infra_analytics.sources import api_pages as A
from infra_analytics.sources.tables import SCHEMAS
from infra_analytics.streaming import store
from infra_analytics.streaming.runner import file_stream, run_available


# ---------------------------------------------------------------- workspace pages

def _parse_workspace_pages(batch: DataFrame) -> DataFrame:
    """One row per response of kind workspaces with its parsed items (null when unparsable)."""
    v = F.try_parse_json("body")
    data = F.try_variant_get(v, "$.data", "array<variant>")
    usable = v.isNotNull() & F.try_variant_get(v, "$.errors", "variant").isNull()
    items = F.transform(data, lambda it, i: F.struct(*A.workspace_item_columns(it), i.cast("int").alias("pos")))
    return batch.select(*A.REQUEST_KEY, "response_id", "fetched_at",
                        F.when(usable, items).alias("items"),
                        v.isNull().alias("unparsable"), F.when(v.isNull(), F.col("body")).alias("body"))


def ingest_workspace_pages(spark: SparkSession, source: str, out_dir: str,
                           file_glob: str | None = None, max_files_per_trigger: int | None = None,
                           recursive: bool = False) -> None:
    """Add saved workspace pages to the ``requests`` table.

    Unparsable bodies also go to ``quarantine``. Progress lives in
    ``out_dir/_progress``, so a later run resumes with files added since.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        pages = _parse_workspace_pages(batch.filter(F.col("kind") == "workspaces")).persist()
        try:
            store.append_batch(pages.drop("body"), os.path.join(out_dir, "requests"), batch_id)
            bad = pages.filter("unparsable").select(*A.REQUEST_KEY, "response_id", "fetched_at", "body")
            store.append_batch(bad.distinct(), os.path.join(out_dir, "quarantine"), batch_id)
        finally:
            pages.unpersist()

    stream = file_stream(spark, source, SCHEMAS["api_responses"], file_glob, max_files_per_trigger, recursive)
    run_available(stream, sink, os.path.join(out_dir, "_progress"))


def ingested_workspaces(spark: SparkSession, out_dir: str) -> DataFrame:
    """Workspace items of each request's newest page: one row per (org, id), latest page and position."""
    requests = latest_by(store.read_batches(spark, os.path.join(out_dir, "requests")), A.REQUEST_KEY,
                         [F.col("fetched_at").desc(), F.col("response_id").desc()])
    items = requests.select(F.col("scope_id").alias("org"), "page_no", "fetched_at",
                            F.explode("items").alias("it")).select("org", "page_no", "fetched_at", "it.*")
    items = items.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    best = latest_by(items, ["org", "id"], [F.col("page_no").desc(), F.col("pos").desc()])
    return best.select("org", "id", "name", "project_id", "repository", "terraform_version",
                       "tag_names", "page_no", "fetched_at")


# ---------------------------------------------------------------- state versions

def track_state_versions(spark: SparkSession, source: str, out_dir: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Add saved state versions, without their bodies, to the ``versions`` table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("state_version_id", "org", "workspace_id", "serial", "lineage", "captured_at")
        store.append_batch(rows, os.path.join(out_dir, "versions"), batch_id)

    stream = file_stream(spark, source, SCHEMAS["state_docs"], file_glob, max_files_per_trigger)
    run_available(stream, sink, os.path.join(out_dir, "_progress"))


def newest_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per workspace: the version with the greatest serial (then capture time, then id) and version count."""
    v = latest_by(store.read_batches(spark, os.path.join(out_dir, "versions")), ["state_version_id"],
                  [F.col("captured_at").desc()])
    return v.groupBy("org", "workspace_id").agg(
        F.max_by(F.struct("state_version_id", "serial", "lineage", "captured_at"),
                 F.struct("serial", "captured_at", "state_version_id")).alias("w"),
        F.count(F.lit(1)).alias("version_count")).select(
        "org", "workspace_id", "w.state_version_id", "w.serial", "w.lineage", "w.captured_at", "version_count")


# ---------------------------------------------------------------- cleanup outcomes

OUTCOME = ["account_id", "step", "region", "resource", "succeeded", "finished_at"]


def track_outcomes(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Add cleanup outcome records to the ``outcomes`` table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch.select(*OUTCOME), os.path.join(out_dir, "outcomes"), batch_id)

    stream = file_stream(spark, source, SCHEMAS["cleanup_outcomes"], file_glob, max_files_per_trigger)
    run_available(stream, sink, os.path.join(out_dir, "_progress"))


def outcome_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per action (region null as its own value): attempts, any success, last finish time."""
    o = store.read_batches(spark, os.path.join(out_dir, "outcomes")).distinct()
    return o.groupBy("account_id", "step", "region", "resource").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or("succeeded").alias("succeeded"),
        F.max("finished_at").alias("last_finished_at"))


def track_daily_deletions(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Publish, with every micro-batch, the rule deletions of each account and UTC day it touches.

    The distinct deletions of each batch are kept in ``deletions``, sorted by
    day so that a batch reads back only the days between its first and last.
    A row counts for its own day however late it arrives: the day's corrected
    count is added to ``published``.
    """
    deletions_path = os.path.join(out_dir, "deletions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date(F.to_utc_timestamp("finished_at", F.current_timezone())).alias("day")
        done = batch.filter((F.col("step") == 2) & F.col("succeeded"))
        store.append_batch(done.select("account_id", day, "region", "resource").distinct()
                           .repartitionByRange("day", "resource").sortWithinPartitions("day"), deletions_path, batch_id)
        new = spark.read.parquet(os.path.join(deletions_path, f"batch_id={batch_id}"))
        first, last = new.agg(F.min("day"), F.max("day")).first()
        touched = new.select(F.col("account_id").alias("_account"), F.col("day").alias("_day")).distinct()
        known = store.read_batches(spark, deletions_path).filter(F.col("day").between(F.lit(first), F.lit(last)) | F.col("day").isNull())
        changed = known.join(touched, F.col("account_id").eqNullSafe(F.col("_account")) & F.col("day").eqNullSafe(F.col("_day")), "left_semi")
        counts = changed.distinct().groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("deletions"))
        store.append_batch(counts, os.path.join(out_dir, "published"), batch_id)

    stream = file_stream(spark, source, SCHEMAS["cleanup_outcomes"], file_glob, max_files_per_trigger)
    run_available(stream, sink, os.path.join(out_dir, "_progress"))


def daily_deletions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct rules deleted per account and UTC day: the last published count, which only grows."""
    published = store.read_batches(spark, os.path.join(out_dir, "published"))
    return published.groupBy("account_id", "day").agg(F.max("deletions").alias("deletions"))


# ---------------------------------------------------------------- workspace snapshots

def track_workspace_snapshots(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> None:
    """Add workspace snapshots to the ``snapshots`` table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch, os.path.join(out_dir, "snapshots"), batch_id)

    stream = file_stream(spark, source, SCHEMAS["tf_workspaces"], file_glob, max_files_per_trigger)
    run_available(stream, sink, os.path.join(out_dir, "_progress"))


def current_workspace_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each workspace's snapshot with the latest ``updated_at``, in the snapshot table's column order."""
    cols = [f.name for f in SCHEMAS["tf_workspaces"].fields]
    order = ["org", "id"] + [c for c in cols if c not in ("org", "id")]
    return current_workspaces(store.read_batches(spark, os.path.join(out_dir, "snapshots"))).select(*order)
