"""Physical plans stay on the JVM, never pair all rows, and never gather a table into one task."""

import inspect
import os

import pytest

from infra_analytics.plans import reports

# Queries that write tables or iterate when called are left out: calling them runs work.
RUN_ON_CALL = {
    "inventory_scan_job", "migration_plan_job", "cleanup_plan_job", "variable_resolution_job",
    "state_redaction_job", "inventory_export", "inventory_load", "page_stream_ingest",
    "state_change_stream", "outcome_stream_status", "daily_cleanup_progress", "workspace_snapshot_merge",
    "policy_role_components", "sensitive_key_classifier", "redact_state", "state_secret_counts",
    "account_cleanup_ranking",
}
NAMES = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
               if f.__module__ == reports.__name__ and not n.startswith("_") and n not in RUN_ON_CALL)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF", "SinglePartition"]


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, data_root, name):
    df = getattr(reports, name)(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [k for k in FORBIDDEN if k in plan] == []


def test_prefix_filter_reaches_the_scan(spark, data_root):
    plan = reports.match_rules(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "StringStartsWith(rule_name,nimbra-events-)" in plan


def test_summary_never_reads_variable_values(spark, data_root):
    plan = reports.variable_summary(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "value:string" not in plan


def test_policy_filter_runs_before_copies_are_removed(spark, data_root):
    plan = reports.match_policies(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    # The tree prints parents first, so the filter printed after the exchange runs before it.
    assert plan.index("StartsWith(policy_name") > plan.index("Exchange hashpartitioning(policy_arn")
    assert "PushedFilters: [IsNotNull(scope)" in plan


def test_distinct_value_sketch_does_not_shuffle_by_variable(spark, data_root):
    plan = reports.approx_distinct_variable_values(spark, os.path.join(data_root, "sf0.01"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "hashpartitioning(var_id" not in plan
    assert "description" not in plan


def test_default_project_lookup_is_keyed_on_org_and_name(spark, data_root):
    plan = reports.target_workspaces(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "(target_project" not in plan.split("LeftOuter")[1].split("\n")[0]
