"""Inventory views: projects and variables joined onto workspaces, and audits of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infra_analytics.functions.columns import classify_vcs_host, normalise_label, secret_like
from infra_analytics.operators.snapshots import (
    current_projects, current_workspaces, distinct_variables,
)

DEFAULT_PROJECT_TARGET = "default-project"

VARIABLE_FIELDS = ["key", "value", "description", "category", "sensitive", "hcl"]


def classify_vcs(workspaces: DataFrame) -> DataFrame:
    """Add ``vcs_repo_type`` (github, gitlab, bitbucket, azure-devops or unknown)."""
    return workspaces.withColumn("vcs_repo_type", classify_vcs_host(F.col("repository")))


def attach_projects(workspaces: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``project_name``: the current name of the linked project in the same org.

    A null, empty or unknown link gives ``default-project``; ``project_id`` is
    returned unchanged and every workspace row is kept (left join on org and id).
    """
    names = projects.select(F.col("org").alias("_p_org"), F.col("id").alias("_p_id"),
                            F.col("name").alias("_p_name"))
    joined = workspaces.join(
        names, (F.col("org") == F.col("_p_org")) & (F.col("project_id") == F.col("_p_id")), "left")
    return (joined.withColumn("project_name",
                              F.when(F.col("_p_id").isNotNull(), F.col("_p_name"))
                              .otherwise(F.lit(DEFAULT_PROJECT_TARGET)))
            .drop("_p_org", "_p_id", "_p_name"))


def variable_lists(variables: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per (org, workspace_id): the ordered variables, ordered keys and counts.

    ``fields`` picks what the nested ``variables`` list carries (all six by
    default; ``[]`` for counts and keys only, so values are never read).
    Variables are aggregated before any join, so a workspace without variables
    never gets a phantom null element; the order is (page_no, pos, var_id).
    Copies of a variable are equal entries and neighbours once sorted, so they are
    dropped inside each workspace's list, in time proportional to its length.
    """
    fields = VARIABLE_FIELDS if fields is None else fields
    entry = F.struct(F.col("page_no"), F.col("pos"), F.col("var_id"), F.col("key").alias("_key"),
                     F.coalesce(F.col("sensitive"), F.lit(False)).alias("_sensitive"),
                     *[F.col(c) for c in fields])
    grouped = (variables.groupBy("org", "workspace_id")
               .agg(F.array_sort(F.collect_list(entry)).alias("_sorted")))
    grouped = grouped.select("org", "workspace_id", F.filter(
        F.zip_with("_sorted", F.concat(F.array(F.get("_sorted", F.size("_sorted"))), "_sorted"),
                   lambda v, before: F.when(~v.eqNullSafe(before), v)),
        lambda v: v.isNotNull()).alias("_vars"))
    cols = ["org", "workspace_id", F.transform("_vars", lambda v: v["_key"]).alias("keys"),
            F.size("_vars").cast("bigint").alias("variable_count"),
            F.size(F.filter("_vars", lambda v: v["_sensitive"])).cast("bigint").alias("sensitive_count")]
    if fields:
        cols.append(F.transform("_vars", lambda v: F.struct(*[v[c].alias(c) for c in fields]))
                    .alias("variables"))
    return grouped.select(*cols)


def with_variable_counts(workspaces: DataFrame, variables: DataFrame) -> DataFrame:
    """Add ``variable_count`` and ``sensitive_count``, 0 for a workspace without variables."""
    counts = distinct_variables(variables, ["org", "workspace_id", "sensitive"]).groupBy(F.col("org").alias("_v_org"), "workspace_id").agg(
        F.count(F.lit(1)).alias("variable_count"), F.count_if("sensitive").alias("sensitive_count"))
    zero = F.lit(0).cast("bigint")
    return (workspaces.join(counts, (F.col("org") == F.col("_v_org")) & (F.col("id") == F.col("workspace_id")), "left")
            .withColumn("variable_count", F.coalesce("variable_count", zero))
            .withColumn("sensitive_count", F.coalesce("sensitive_count", zero)).drop("_v_org", "workspace_id"))


def _with_variable_lists(workspaces: DataFrame, variables: DataFrame,
                         fields: list[str] | None = None) -> DataFrame:
    lists = variable_lists(variables, fields).withColumnRenamed("org", "_v_org")
    joined = workspaces.join(
        lists, (F.col("org") == F.col("_v_org")) & (F.col("id") == F.col("workspace_id")), "left")
    if "variables" in lists.columns:
        joined = joined.withColumn("variables", F.coalesce(
            F.col("variables"), F.array().cast(lists.schema["variables"].dataType)))
    return (joined
            .withColumn("keys", F.coalesce(F.col("keys"), F.array().cast("array<string>")))
            .withColumn("variable_count", F.coalesce(F.col("variable_count"), F.lit(0).cast("bigint")))
            .withColumn("sensitive_count", F.coalesce(F.col("sensitive_count"), F.lit(0).cast("bigint")))
            .drop("_v_org", "workspace_id"))


def attach_variables(workspaces: DataFrame, variables: DataFrame) -> DataFrame:
    """Add ``variables``: the workspace's variables in listing order, ``[]`` when none."""
    return _with_variable_lists(workspaces, variables).drop("keys", "variable_count", "sensitive_count")


def variable_summary(workspaces: DataFrame, variables: DataFrame) -> DataFrame:
    """Per current workspace: variable and sensitive counts and the ordered keys, no values."""
    cur = current_workspaces(workspaces).select("org", "id")
    return _with_variable_lists(cur, variables, fields=[]).select(
        "org", "id", "variable_count", "sensitive_count", "keys")


def inventory_counts(projects: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Distinct projects and workspaces per organisation, 0 where an org has none."""
    p = projects.groupBy("org").agg(F.count_distinct("id").alias("project_count"))
    w = workspaces.groupBy("org").agg(F.count_distinct("id").alias("workspace_count"))
    return (p.join(w, "org", "full")
            .select("org",
                    F.coalesce("project_count", F.lit(0).cast("bigint")).alias("project_count"),
                    F.coalesce("workspace_count", F.lit(0).cast("bigint")).alias("workspace_count")))


def orphan_workspaces(workspaces: DataFrame, projects: DataFrame) -> DataFrame:
    """Current workspaces whose project link is null, empty or names no project of the org."""
    cur = current_workspaces(workspaces)
    known = current_projects(projects).select(F.col("org").alias("_p_org"), F.col("id").alias("_p_id"))
    unknown = cur.join(known, (F.col("org") == F.col("_p_org"))
                       & (F.col("project_id") == F.col("_p_id")), "left_anti")
    reason = (F.when(F.col("project_id").isNull(), F.lit("null_project"))
              .when(F.col("project_id") == "", F.lit("empty_project"))
              .otherwise(F.lit("unknown_project")))
    return unknown.select("org", "id", "name", "project_id", reason.alias("reason"))


def tag_usage(workspaces: DataFrame) -> DataFrame:
    """Per (org, normalised tag): distinct workspaces carrying it and distinct raw spellings."""
    cur = current_workspaces(workspaces).select("org", "id", F.explode("tag_names").alias("raw"))
    tagged = (cur.withColumn("tag", normalise_label(F.col("raw")))
              .filter(F.col("tag").isNotNull() & (F.col("tag") != "")))
    return tagged.groupBy("org", "tag").agg(
        F.count_distinct("id").alias("workspaces"), F.count_distinct("raw").alias("spellings"))


def vcs_host_counts(workspaces: DataFrame) -> DataFrame:
    """Current workspaces per organisation and code host type."""
    cur = classify_vcs(current_workspaces(workspaces))
    return cur.groupBy("org", "vcs_repo_type").agg(F.count(F.lit(1)).alias("workspaces"))


def workspace_history(workspaces: DataFrame) -> DataFrame:
    """Per workspace: snapshot count, first and last seen, version changes, current version."""
    snaps = workspaces.select("org", "id", "updated_at", "terraform_version").dropDuplicates(
        ["org", "id", "updated_at"])
    w = Window.partitionBy("org", "id").orderBy("updated_at")
    prev = F.lag("terraform_version").over(w)
    first = F.row_number().over(w) == 1
    flagged = snaps.select(
        "org", "id", "updated_at", "terraform_version",
        F.when(first, F.lit(0))
        .when(~prev.eqNullSafe(F.col("terraform_version")), F.lit(1)).otherwise(F.lit(0))
        .alias("_changed"))
    return flagged.groupBy("org", "id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
        F.sum("_changed").cast("bigint").alias("version_changes"),
        F.max_by("terraform_version", "updated_at").alias("current_version"))


def project_renames(projects: DataFrame) -> DataFrame:
    """Projects listed under two or more names, with the name at the latest listing."""
    rows = projects.select("org", "id", "name", "page_no", "pos").dropDuplicates(["org", "id", "page_no", "pos"])
    agg = rows.groupBy("org", "id").agg(
        F.count_distinct("name").alias("names"),
        F.max_by("name", F.struct("page_no", "pos")).alias("current_name"),
        F.collect_set("name").alias("_all"))
    return (agg.filter(F.col("names") >= 2)
            .select("org", "id", "names", "current_name",
                    F.array_sort(F.array_remove("_all", F.col("current_name"))).alias("previous_names")))


def project_name_collisions(projects: DataFrame) -> DataFrame:
    """(org, name) pairs held by two or more current projects, with their sorted ids."""
    cur = current_projects(projects)
    agg = cur.groupBy("org", "name").agg(
        F.count(F.lit(1)).alias("n_projects"), F.array_sort(F.collect_list("id")).alias("ids"))
    return agg.filter(F.col("n_projects") >= 2)


def variable_key_spread(variables: DataFrame) -> DataFrame:
    """Per normalised variable key: orgs, workspaces and variables using it, sensitive share."""
    v = distinct_variables(variables, ["org", "workspace_id", "key", "sensitive"]) \
        .withColumn("nkey", normalise_label(F.col("key")))
    return v.groupBy(F.col("nkey").alias("key")).agg(
        F.count_distinct("org").alias("orgs"),
        F.count_distinct("org", "workspace_id").alias("workspaces"),
        F.count(F.lit(1)).alias("variables"),
        F.avg(F.coalesce("sensitive", F.lit(False)).cast("double")).alias("sensitive_share"))


def secret_like_unflagged(variables: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    """Variables whose key looks secret but are not marked sensitive; values never returned."""
    looks = secret_like(normalise_label(F.col("key")), patterns)
    unflagged = ~F.coalesce(F.col("sensitive"), F.lit(False))
    # Rows of one var_id are copies, so filtering first leaves the same rows and
    # only the flagged variables reach the de-duplication shuffle.
    v = distinct_variables(
        variables.select("var_id", "org", "workspace_id", "key", "sensitive", "value").filter(looks & unflagged))
    return v.select(
        "var_id", "org", "workspace_id", "key", "sensitive",
        (F.col("value").isNotNull() & (F.col("value") != "")).alias("has_value"))


def shared_plain_values(variables: DataFrame, min_workspaces: int = 2) -> DataFrame:
    """Non-sensitive values set identically in ``min_workspaces`` or more workspaces.

    A value copied across workspaces and organisations is often a credential
    pasted in plain text. Values are compared exactly; empty and blank values
    and variables marked sensitive are skipped (null ``sensitive`` counts as
    not marked). Neither values nor their hashes are returned, since short values
    could be guessed from a hash: a group is named by its least ``var_id``. The SHA-256
    only groups the rows, so long values do not widen the shuffle.
    The distinct counts aggregate partially per (value, workspace) before the
    value-keyed exchange, so a value used everywhere does not load one task.
    """
    keep = (~F.coalesce(F.col("sensitive"), F.lit(False)) & F.col("value").isNotNull()
            & (F.trim(F.col("value")) != ""))
    plain = distinct_variables(variables.select("var_id", "org", "workspace_id", "key", "sensitive", "value")
                               .filter(keep))
    keyed = plain.select(F.sha2(F.col("value"), 256).alias("value_sha256"), "org", "workspace_id", "key", "var_id")
    out = keyed.groupBy("value_sha256").agg(
        F.min("var_id").alias("first_var_id"), F.count_distinct("org", "workspace_id").alias("workspaces"), F.count_distinct("org").alias("orgs"),
        F.count_distinct("key").alias("keys"), F.count(F.lit(1)).alias("variables"),
        F.min("key").alias("first_key"))
    return out.filter(F.col("workspaces") >= min_workspaces).drop("value_sha256")
