"""Map the inventory onto the migration target and check the plan.

The target names each project, looks each workspace's project up by name,
caps engine versions the target cannot run, and lists what an operator must
re-enter by hand. Every function keeps one row per current workspace or
project; checks are reported as columns rather than raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infra_analytics.functions.columns import (
    cap_version, classify_vcs_host, state_key, version_status,
)
from infra_analytics.operators.inventory import (
    DEFAULT_PROJECT_TARGET, attach_projects, secret_like_unflagged, with_variable_counts,
)
from infra_analytics.operators.snapshots import (
    current_projects, current_workspaces, distinct_variables,
)

DEFAULT_PROJECT_NAME = "Default Project"
DEFAULT_THRESHOLD = "1.6.0"
DEFAULT_CAP = "1.5.7"


def target_name(name: Column) -> Column:
    """A project's name in the target: the default project renamed, others kept."""
    return F.when(name == DEFAULT_PROJECT_NAME, F.lit(DEFAULT_PROJECT_TARGET)).otherwise(name)


def target_projects(projects: DataFrame) -> DataFrame:
    """Current projects with ``target_name``: the default project renamed, others kept."""
    cur = current_projects(projects)
    return cur.select("org", "id", "name", target_name(F.col("name")).alias("target_name"), "description")


def cap_versions(workspaces: DataFrame, threshold: str = DEFAULT_THRESHOLD,
                 cap: str = DEFAULT_CAP) -> DataFrame:
    """Current workspaces with the version they will run and whether it was capped."""
    cur = current_workspaces(workspaces)
    return cur.select(
        "org", "id", "terraform_version",
        cap_version(F.col("terraform_version"), threshold, cap).alias("target_version"),
        version_status(F.col("terraform_version"), threshold).alias("version_status"))


def classify_vcs_current(workspaces: DataFrame) -> DataFrame:
    """Current workspaces with their repository and code host label."""
    cur = current_workspaces(workspaces)
    return cur.select("org", "id", "repository",
                      classify_vcs_host(F.col("repository")).alias("vcs_repo_type"))


def version_distribution(workspaces: DataFrame, threshold: str = DEFAULT_THRESHOLD,
                         cap: str = DEFAULT_CAP) -> DataFrame:
    """Current workspaces per organisation, target version and version status."""
    return (cap_versions(workspaces, threshold, cap)
            .groupBy("org", "target_version", "version_status")
            .agg(F.count(F.lit(1)).alias("workspaces")))


def state_backends(workspaces: DataFrame, bucket: str = "tf-migrated-state",
                   region: str = "us-west-2", lock_table: str = "terraform-state-lock") -> DataFrame:
    """Remote state settings per current workspace; the key carries no org."""
    cur = current_workspaces(workspaces)
    return cur.select("org", "id", "name", F.lit(bucket).alias("bucket"),
                      state_key(F.col("name")).alias("state_key"), F.lit(region).alias("region"),
                      F.lit(lock_table).alias("lock_table"), F.lit(True).alias("encrypt"))


def backend_key_collisions(workspaces: DataFrame) -> DataFrame:
    """State keys that two or more current workspaces would share in one bucket."""
    keys = state_backends(workspaces)
    return (keys.groupBy("state_key")
            .agg(F.count(F.lit(1)).alias("n_workspaces"),
                 F.array_sort(F.collect_set("org")).alias("orgs"))
            .filter(F.col("n_workspaces") >= 2))


def variable_checklist(variables: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Every variable of a known workspace to re-enter after migration, without its value."""
    cur = current_workspaces(workspaces).select(
        F.col("org").alias("_w_org"), F.col("id").alias("_w_id"), F.col("name").alias("workspace_name"))
    v = distinct_variables(variables, ["org", "workspace_id", "page_no", "pos", "key", "category",
                                       "sensitive", "description"])
    joined = v.join(cur, (F.col("org") == F.col("_w_org")) & (F.col("workspace_id") == F.col("_w_id")))
    return joined.select("var_id", "org", "workspace_id", "workspace_name", "page_no", "pos", "key",
                         "category", F.coalesce("sensitive", F.lit(False)).alias("sensitive"),
                         "description")


def redaction_worklist(workspaces: DataFrame) -> DataFrame:
    """Current workspaces whose state is to be redacted, with their project (or ``default``)."""
    cur = current_workspaces(workspaces)
    return cur.select("org", "id", "name",
                      F.coalesce(F.col("project_id"), F.lit("default")).alias("project"))


def _project_status(ws: DataFrame, projects_current: DataFrame) -> DataFrame:
    """Add ``status`` from how many current projects of the org carry ``target_project``."""
    by_name = projects_current.groupBy("org", "name").agg(F.count(F.lit(1)).alias("_n"))
    exact = by_name.select(F.col("org").alias("_e_org"), F.col("name").alias("_e_name"),
                           F.col("_n").alias("_n_exact"))
    # Keyed on (org, name) like the exact lookup, so one organisation's
    # workspaces spread over tasks by target name instead of meeting in one.
    legacy = by_name.filter(F.col("name") == DEFAULT_PROJECT_NAME).select(
        F.col("org").alias("_d_org"), target_name(F.col("name")).alias("_d_name"),
        F.col("_n").alias("_n_default"))
    joined = (ws.join(exact, (F.col("org") == F.col("_e_org"))
                      & (F.col("target_project") == F.col("_e_name")), "left")
              .join(legacy, (F.col("org") == F.col("_d_org"))
                    & (F.col("target_project") == F.col("_d_name")), "left"))
    n = F.when(F.col("_n_exact").isNotNull(), F.col("_n_exact")).otherwise(
        F.coalesce(F.col("_n_default"), F.lit(0)))
    status = (F.when(n == 1, F.lit("ok")).when(n == 0, F.lit("no_project"))
              .otherwise(F.lit("ambiguous_project")))
    return joined.withColumn("status", status).drop(
        "_e_org", "_e_name", "_n_exact", "_d_org", "_d_name", "_n_default")


def target_workspaces(workspaces: DataFrame, projects: DataFrame,
                      vcs_integration_id: str | None = None,
                      threshold: str = DEFAULT_THRESHOLD, cap: str = DEFAULT_CAP) -> DataFrame:
    """The migration target of every current workspace.

    ``target_project`` is the linked project's name (``default-project`` when the
    link is missing); ``status`` says whether that name finds exactly one current
    project of the org (``ok``), none (``no_project``) or several
    (``ambiguous_project``). ``default-project`` also finds a project literally
    named ``Default Project`` when no project has the new name.
    """
    cur = current_workspaces(workspaces)
    projects_current = current_projects(projects)
    ws = attach_projects(cur, projects_current).withColumnRenamed("project_name", "target_project")
    ws = _project_status(ws, projects_current)
    return ws.select(
        "org", "id", "name", "description", "target_project", "status",
        classify_vcs_host(F.col("repository")).alias("vcs_type"),
        "repository", "default_branch", "working_directory",
        cap_version(F.col("terraform_version"), threshold, cap).alias("target_version"),
        version_status(F.col("terraform_version"), threshold).alias("version_status"),
        F.coalesce(F.col("tag_names"), F.array().cast("array<string>")).alias("tags"),
        F.lit(vcs_integration_id).cast("string").alias("vcs_integration_id"))


def migration_plan(workspaces: DataFrame, projects: DataFrame, variables: DataFrame,
                   vcs_integration_id: str | None = None) -> DataFrame:
    """Per-workspace migration plan with variable counts; variable values never appear."""
    plan = target_workspaces(workspaces, projects, vcs_integration_id)
    plan = with_variable_counts(plan, variables)
    return plan.select(
        "org", F.col("id").alias("workspace_id"), "name", "target_project", "status", "vcs_type",
        "repository", "default_branch", "working_directory", "target_version", "version_status",
        "tags", "vcs_integration_id", "variable_count", "sensitive_count")


def migration_tally(plan: DataFrame) -> DataFrame:
    """Per organisation: workspaces whose plan status is ok versus any other status."""
    return plan.groupBy("org").agg(
        F.count_if(F.col("status") == "ok").alias("succeeded"),
        F.count_if(F.col("status") != "ok").alias("failed"))


def name_index(projects: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Target name to least source id per (org, kind), with how many ids share the name."""
    p = target_projects(projects).select("org", F.lit("project").alias("kind"),
                                         F.col("target_name").alias("name"), "id")
    w = current_workspaces(workspaces).select("org", F.lit("workspace").alias("kind"), "name", "id")
    return (p.unionByName(w).groupBy("org", "kind", "name")
            .agg(F.min("id").alias("id"), F.count_distinct("id").alias("n_ids")))


def migration_readiness(workspaces: DataFrame, projects: DataFrame, variables: DataFrame,
                        states: DataFrame) -> DataFrame:
    """Per organisation: workspaces ready to migrate and the counts of each blocking reason."""
    plan = target_workspaces(workspaces, projects).select("org", "id", "status", "version_status")
    with_state = states.select(F.col("org").alias("_s_org"),
                               F.col("workspace_id").alias("_s_ws")).distinct()
    exposed = secret_like_unflagged(variables).select(
        F.col("org").alias("_x_org"), F.col("workspace_id").alias("_x_ws")).distinct()
    j = (plan.join(with_state, (F.col("org") == F.col("_s_org")) & (F.col("id") == F.col("_s_ws")), "left")
         .join(exposed, (F.col("org") == F.col("_x_org")) & (F.col("id") == F.col("_x_ws")), "left"))
    has_state = F.col("_s_ws").isNotNull()
    is_exposed = F.col("_x_ws").isNotNull()
    ok = F.col("status") == "ok"
    parsed = F.col("version_status") != "unparsed"
    return j.groupBy("org").agg(
        F.count(F.lit(1)).alias("workspaces"),
        F.count_if(ok).alias("plan_ok"),
        F.count_if(~parsed).alias("unparsed"),
        F.count_if(~has_state).alias("no_state"),
        F.count_if(is_exposed).alias("exposed"),
        F.count_if(ok & parsed & has_state & ~is_exposed).alias("ready"))
