"""Incremental jobs give the batch answer for any micro-batch split, order or replay."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from infra_analytics.plans.oracles import ORACLE_SQL
from infra_analytics.session import scratch_path
from infra_analytics.sources.tables import table_path
from infra_analytics.streaming import jobs as J
from tests.compare import diff


def _split_into_files(spark, tables_dir, name, parts, seed):
    """Write the table's rows, shuffled, as ``parts`` files to a fresh folder."""
    table = pq.read_table(table_path(tables_dir, name))
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    folder = scratch_path(spark, "stream_source").removeprefix("file:")
    os.makedirs(folder)
    for i in range(parts):
        file = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(idx[i::parts], type=pa.int64())), file)
        os.utime(file, (1_000_000 + i, 1_000_000 + i))
    return folder


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_outcome_streams_match_batch(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    source = _split_into_files(spark, tables, "cleanup_outcomes", 5, seed=7)
    out = scratch_path(spark, "outcomes")
    J.track_outcomes(spark, source, out, max_files_per_trigger=1)
    assert diff(J.outcome_status(spark, out), tables, ORACLE_SQL["outcome_stream_status"]) == ""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_progress_corrects_published_days(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    source = _split_into_files(spark, tables, "cleanup_outcomes", 5, seed=5)
    out = scratch_path(spark, "daily")
    J.track_daily_deletions(spark, source, out, max_files_per_trigger=1)
    assert diff(J.daily_deletions(spark, out), tables, ORACLE_SQL["daily_cleanup_progress"]) == ""
    # The first batch alone had already published days that later ones corrected.
    first = spark.read.parquet(os.path.join(out, "published", "batch_id=0"))
    assert 0 < first.agg({"deletions": "sum"}).first()[0] < J.daily_deletions(spark, out).agg({"deletions": "sum"}).first()[0]


@pytest.mark.parametrize("fails_at", [1, 4])
def test_a_job_that_dies_inside_a_batch_resumes(spark, data_root, monkeypatch, fails_at):
    from infra_analytics.streaming import store
    tables = os.path.join(data_root, "odd")
    source = _split_into_files(spark, tables, "cleanup_outcomes", 3, seed=9)
    out = scratch_path(spark, "dying")
    append, calls = store.append_batch, []

    def failing(rows, path, batch_id):
        append(rows, path, batch_id)
        calls.append(path)
        if len(calls) == fails_at:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(store, "append_batch", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        J.track_daily_deletions(spark, source, out, max_files_per_trigger=1)
    J.track_daily_deletions(spark, source, out, max_files_per_trigger=1)
    assert diff(J.daily_deletions(spark, out), tables, ORACLE_SQL["daily_cleanup_progress"]) == ""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_state_stream_matches_batch(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    source = _split_into_files(spark, tables, "state_docs", 4, seed=3)
    out = scratch_path(spark, "states")
    J.track_state_versions(spark, source, out, max_files_per_trigger=1)
    assert diff(J.newest_states(spark, out), tables, ORACLE_SQL["state_change_stream"]) == ""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_page_stream_matches_batch_scan(spark, data_root, dataset):
    from infra_analytics.sources import api_pages as A
    from infra_analytics.operators.snapshots import latest_by
    from infra_analytics.sources.tables import read_table
    from pyspark.sql import functions as F
    tables = os.path.join(data_root, dataset)
    responses = read_table(spark, tables, "api_responses")
    batch = latest_by(A.scan_workspaces(responses, with_fetch_time=True), ["org", "id"],
                      [F.col("page_no").desc(), F.col("pos").desc()]).select(
        "org", "id", "name", "project_id", "repository", "terraform_version", "tag_names", "page_no", "fetched_at")
    source = _split_into_files(spark, tables, "api_responses", 4, seed=11)
    out = scratch_path(spark, "pages")
    J.ingest_workspace_pages(spark, source, out, max_files_per_trigger=1)
    got = sorted(map(tuple, J.ingested_workspaces(spark, out).collect()))
    assert got == sorted(map(tuple, batch.collect()))


def test_unparsable_pages_are_kept_with_their_body(spark, tmp_path):
    from infra_analytics.sources.tables import SCHEMAS
    rows = [{"response_id": i, "kind": "workspaces", "scope_id": "o", "page_no": i, "body": body}
            for i, body in enumerate(['{"data": []}', "{cut off", "{cut off"])]
    spark.createDataFrame(rows, SCHEMAS["api_responses"]).write.parquet(str(tmp_path / "in"))
    J.ingest_workspace_pages(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    kept = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("response_id", "body").collect()
    assert sorted(map(tuple, kept)) == [(1, "{cut off"), (2, "{cut off")]


def test_snapshot_merge_is_order_and_replay_independent(spark, data_root):
    tables = os.path.join(data_root, "odd")
    source = _split_into_files(spark, tables, "tf_workspaces", 3, seed=1)
    out = scratch_path(spark, "merge")
    for _ in range(2):
        J.track_workspace_snapshots(spark, source, out, max_files_per_trigger=1)
        assert diff(J.current_workspace_table(spark, out), tables, ORACLE_SQL["workspace_snapshot_merge"]) == ""
        # Every snapshot arrives again in one more file.
        pq.write_table(pq.read_table(table_path(tables, "tf_workspaces")), os.path.join(source, "again.parquet"))
