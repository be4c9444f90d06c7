"""Cases that the given tables do not hold: folder tables, odd states, long version numbers."""

import os

import pytest
from pyspark.sql import functions as F

from infra_analytics.functions.columns import version_status
from infra_analytics.operators.inventory import variable_lists
from infra_analytics.plans import reports

STREAMS = {"page_stream_ingest": "api_responses", "state_change_stream": "state_docs", "outcome_stream_status": "cleanup_outcomes"}


@pytest.mark.parametrize("query,table", STREAMS.items())
def test_stream_reads_a_table_stored_as_a_folder(spark, data_root, tmp_path, query, table):
    source = f"{data_root}/sf0.001"
    for name in os.listdir(source):
        if name != f"{table}.parquet":
            os.symlink(f"{source}/{name}", tmp_path / name)
    spark.read.parquet(f"{source}/{table}.parquet").repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    one, two = (getattr(reports, query)(spark, str(d)).collect() for d in (source, tmp_path))
    assert one and sorted(map(str, one)) == sorted(map(str, two))


def _states(spark, bodies):
    rows = [(f"s{i}", "o", f"w{i}", "l", 1, b) for i, b in enumerate(bodies)]
    states = spark.createDataFrame(rows, "state_version_id string, org string, workspace_id string, lineage string, serial long, body string")
    workspaces = spark.createDataFrame([("o", f"w{i}") for i in range(len(rows))], "org string, id string")
    return states.withColumn("captured_at", F.timestamp_seconds(F.lit(0))), workspaces.withColumn("updated_at", F.timestamp_seconds(F.lit(0)))


def test_version_numbers_have_no_length_limit(spark):
    got = spark.createDataFrame([("9" * 45 + ".0.0",), ("0.999.1",), ("01.5.9",), ("1.6.0",)], "v string").select(version_status(F.col("v"))).collect()
    assert [r[0] for r in got] == ["capped", "kept", "kept", "capped"]


def test_copies_of_variables_count_once(spark):
    rows = [("o", "w", 1, i, f"v{i}", f"k{i}", None, None, "env", None, None) for i in (2, 0, 1, 0, 2, 2)] + [("o", "w", 1, 0, None, "k", None, None, "env", True, None)]
    table = spark.createDataFrame(rows, "org string, workspace_id string, page_no int, pos int, var_id string, key string, value string, description string, category string, sensitive boolean, hcl boolean")
    [row] = variable_lists(table).collect()
    assert (row.variable_count, row.sensitive_count, sorted(row["keys"])) == (4, 1, ["k", "k0", "k1", "k2"])


def test_queries_take_their_parameters(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert reports.cleanup_plan_job(spark, tables, rule_prefix="no such rule", role_name="none", policy_prefix="none").count() == 0
    assert reports.state_backends(spark, tables, bucket="mine").select("bucket").distinct().collect() == [("mine",)]
    with pytest.raises(ValueError):
        reports.cleanup_plan_job(spark, tables, rule_prefix="")
