"""End-to-end jobs that write their result tables and return the main one.

Each job takes an output folder. Results are written as Parquet and read back,
so later steps start from the written table instead of recomputing the
lineage, and a lost executor only costs the tasks of the step it ran.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infra_analytics.functions.columns import classify_vcs_host
from infra_analytics.operators import cleanup as C
from infra_analytics.operators import migration as M
from infra_analytics.operators import states as S
from infra_analytics.operators import variables as V
from infra_analytics.operators.carryover import variable_lines
from infra_analytics.operators.inventory import DEFAULT_PROJECT_TARGET
from infra_analytics.operators.rule_checks import verify_deletions
from infra_analytics.operators.saved_accounts import KINDS, not_fully_read, plan_from_pages
from infra_analytics.operators.snapshots import latest_by
from infra_analytics.sources import api_pages as A
from infra_analytics.sources.files import write_each, write_lines
from infra_analytics.sources.refetch import refetch_worklist


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def inventory_scan_job(responses: DataFrame, out_dir: str) -> DataFrame:
    """Scan saved organisation pages into project, workspace, variable and reject tables.

    Returns the joined workspace inventory: one row per (org, workspace id), the
    item on the latest page and position winning, with its project name
    (``default-project`` when the link finds no project), code host and the
    counts of its accepted variables. Rejected pages and items go to
    ``rejects`` with their page reference and reason; a workspace whose
    variable page was rejected is kept.
    """
    kinds = ["projects", "workspaces", "variables"]
    # Kept only until the tables are written: raw bodies hold variable values.
    pages = A.picked_responses(responses, kinds).persist(StorageLevel.DISK_ONLY)
    projects = _write(A.scan_projects(pages), os.path.join(out_dir, "projects"))
    workspaces = _write(A.scan_workspaces(pages), os.path.join(out_dir, "workspaces"))
    variables = (A.scan_variables(pages, accepted_only=True)
                 .repartition("org", "workspace_id")
                 .sortWithinPartitions("org", "workspace_id", "page_no", "pos"))
    variables = _write(variables, os.path.join(out_dir, "variables"))
    _write(A.scan_rejects(pages), os.path.join(out_dir, "rejects"))
    pages.unpersist()

    cur_ws = latest_by(workspaces, ["org", "id"], [F.col("page_no").desc(), F.col("pos").desc()])
    cur_prj = latest_by(projects, ["org", "id"], [F.col("page_no").desc(), F.col("pos").desc()]) \
        .select(F.col("org").alias("_p_org"), F.col("id").alias("_p_id"), F.col("name").alias("_p_name"))
    counts = variables.groupBy(F.col("org").alias("_v_org"), F.col("workspace_id").alias("_v_ws")).agg(
        F.count(F.lit(1)).alias("variable_count"),
        F.count_if(F.coalesce("sensitive", F.lit(False))).alias("sensitive_count"))
    j = (cur_ws.join(cur_prj, (F.col("org") == F.col("_p_org")) & (F.col("project_id") == F.col("_p_id")), "left")
         .join(counts, (F.col("org") == F.col("_v_org")) & (F.col("id") == F.col("_v_ws")), "left"))
    inventory = j.select(
        "org", "id", "name", "description", "project_id",
        F.when(F.col("_p_id").isNotNull(), F.col("_p_name")).otherwise(F.lit(DEFAULT_PROJECT_TARGET))
        .alias("project_name"),
        classify_vcs_host(F.col("repository")).alias("vcs_repo_type"),
        "repository", "default_branch", "working_directory", "terraform_version", "tag_names",
        F.coalesce("variable_count", F.lit(0).cast("bigint")).alias("variable_count"),
        F.coalesce("sensitive_count", F.lit(0).cast("bigint")).alias("sensitive_count"))
    return _write(inventory, os.path.join(out_dir, "inventory"))


def migration_plan_job(workspaces: DataFrame, projects: DataFrame, variables: DataFrame,
                       out_dir: str, vcs_integration_id: str | None = None) -> DataFrame:
    """Write the per-workspace migration plan and the per-org tally; return the plan."""
    plan = _write(M.migration_plan(workspaces, projects, variables, vcs_integration_id),
                  os.path.join(out_dir, "plan"))
    _write(M.migration_tally(plan), os.path.join(out_dir, "tally"))
    return plan


def cleanup_plan_job(regions: DataFrame, rules: DataFrame, roles: DataFrame, policies: DataFrame,
                     out_dir: str, rule_prefix: str = C.DEFAULT_RULE_PREFIX,
                     role_name: str = C.DEFAULT_ROLE_NAME,
                     policy_prefix: str = C.DEFAULT_POLICY_PREFIX) -> DataFrame:
    """Write the cleanup plan partitioned by account and return it.

    Range partitioning on (account, step, resource) splits an account with many
    actions across several tasks before the partitioned write.
    """
    plan = C.plan_cleanup(regions, rules, roles, policies, rule_prefix, role_name, policy_prefix)
    plan = plan.repartitionByRange("account_id", "step", "resource")
    written = _write(plan, os.path.join(out_dir, "plan"), partition_by=["account_id"])
    return written.select(*C.ACTION_COLUMNS)


def account_cleanup_scan_job(responses: DataFrame, out_dir: str, rule_prefix: str = C.DEFAULT_RULE_PREFIX,
                             role_name: str = C.DEFAULT_ROLE_NAME, policy_prefix: str = C.DEFAULT_POLICY_PREFIX) -> DataFrame:
    """Write the cleanup plan that saved account pages allow, and to ``set_aside`` what they don't show completely."""
    pages = A.picked_responses(responses, KINDS).persist(StorageLevel.DISK_ONLY)
    aside = _write(not_fully_read(pages, rule_prefix, role_name, policy_prefix), os.path.join(out_dir, "set_aside"))
    written = _write(plan_from_pages(pages, aside, rule_prefix, role_name, policy_prefix), os.path.join(out_dir, "plan"))
    pages.unpersist()
    return written


def variable_resolution_job(files: DataFrame, bindings: DataFrame, out_dir: str,
                            precedence: list[str] | None = None) -> DataFrame:
    """Write one resolved-variables JSON object (or ``{}`` and the reason) per module."""
    return _write(V.variables_json(files, bindings, precedence), os.path.join(out_dir, "modules"))


def state_redaction_job(states: DataFrame, workspaces: DataFrame, out_dir: str,
                        patterns: list[str] | None = None) -> DataFrame:
    """Write masked leaves of each current workspace's latest state and a report of unreadable ones.

    Only the mask ``***`` is written for values under secret-like names. The report tells bodies that
    aren't JSON (``invalid_json``) from valid ones beyond Spark's size limit for a parsed document (``too_large``).
    """
    leaves = S.latest_state_leaves(states, workspaces, patterns).select(
        "org", "workspace_id", "state_version_id", "path", "value", "redacted")
    written = _write(leaves, os.path.join(out_dir, "leaves"))
    # A document that is one plain value has a leaf without a path; only an unreadable one has no value.
    unreadable = written.filter(F.col("path").isNull() & F.col("value").isNull()).select("org", "workspace_id", "state_version_id")
    bodies = states.select("state_version_id", S.unreadable_reason(F.col("body")).alias("reason")).dropDuplicates(["state_version_id"])
    _write(unreadable.join(bodies, "state_version_id"), os.path.join(out_dir, "unparsable"))
    return written


def state_handover_job(states: DataFrame, workspaces: DataFrame, out_dir: str) -> DataFrame:
    """Move each workspace's latest state to its key in the new backend; return what became of each.

    States are written unmasked and byte for byte below ``out_dir/states`` and read back. ``moved``
    means that the backend now holds exactly the source's bytes; ``not_written`` that the file could
    not be written, or that a different state lies there already, which is left alone. One failure
    stops no other workspace. The tally of moved and failed workspaces goes to ``tally``.
    """
    plan = S.handover_plan(states, workspaces).withColumn("digest", F.sha2("body", 256))
    stored = write_each(plan, os.path.join(out_dir, "states"), "state_key", "body")
    status = (F.when(F.col("status") != "ready", F.col("status"))
              .when(F.sha2("body", 256) == F.col("digest"), "moved").otherwise("not_written"))
    report = _write(stored.withColumn("status", status).select(
        "org", "workspace_id", "state_version_id", "serial", "state_key",
        F.when(F.col("status") == "moved", S.instance_count(F.try_parse_json(F.col("body").cast("string")))).alias("instances"),
        "status"), os.path.join(out_dir, "report"))
    _write(report.groupBy("org").agg(F.count_if(F.col("status") == "moved").alias("moved"),
                                     F.count_if(F.col("status") != "moved").alias("failed")), os.path.join(out_dir, "tally"))
    return report


def cleanup_verification_job(outcomes: DataFrame, scans: DataFrame, out_dir: str,
                             rule_prefix: str = C.DEFAULT_RULE_PREFIX) -> DataFrame:
    """Check recorded rule deletions against later scans; write what a further cleanup must take to ``worklist``."""
    checked = _write(verify_deletions(outcomes, scans, rule_prefix), os.path.join(out_dir, "checked"))
    _write(checked.filter(F.col("status").isin("leftover", "returned")).select("account_id", "region", "rule_name", "status"),
           os.path.join(out_dir, "worklist"))
    return checked


def variable_carryover_job(variables: DataFrame, workspaces: DataFrame, out_dir: str) -> DataFrame:
    """Write each workspace's variable files and the list of variables to enter by hand; return every variable's part.

    ``files`` has one text file for each org, workspace and category, its lines in listing order. ``manual``
    holds no values.
    """
    place = ["org", "workspace_id", "category"]
    lines = _write(variable_lines(variables, workspaces), os.path.join(out_dir, "variables"))
    write_lines(lines.filter("status = 'carried'"), os.path.join(out_dir, "files"), place, ["page_no", "pos", "var_id"], "line")
    _write(lines.filter(~F.col("status").isin("carried", "replaced")).select("org", "workspace_id", "category", "key", "status"),
           os.path.join(out_dir, "manual"))
    return lines.drop("page_no", "pos")


def refetch_worklist_job(responses: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the requests still to be made before a saved scan is complete."""
    return _write(refetch_worklist(responses), os.path.join(out_dir, "worklist"))


def run_inventory_scan(spark: SparkSession, responses_path: str, out_dir: str) -> DataFrame:
    """Convenience wrapper reading saved responses from a Parquet path."""
    from infra_analytics.sources.tables import SCHEMAS
    return inventory_scan_job(spark.read.schema(SCHEMAS["api_responses"]).parquet(responses_path), out_dir)
