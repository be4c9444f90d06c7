"""Plan the removal of leftover event rules, a named role and matching policies.

The plan covers every account at once. Each action is a row of one schema:
``account_id, step, action, region, resource, dependents, blocked``; ``step``
orders the actions (targets before rules, detaches before deletes), so no
global sort is needed. Nothing is deleted: the plan is a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infra_analytics.session import checkpoint_root

DEFAULT_RULE_PREFIX = "nimbra-events-"
DEFAULT_ROLE_NAME = "invoke-nimbra-remote-event-bus"
DEFAULT_POLICY_PREFIX = "nimbra-readonly-InvokeBusPolicy"

# The eight action kinds of a cleanup plan, as (step, action).
STEPS = {
    1: "remove_targets",
    2: "delete_rule",
    3: "detach_role_policy",
    4: "delete_role_policy",
    5: "delete_role",
    6: "detach_role_policy",
    7: "delete_policy_version",
    8: "delete_policy",
}

ACTION_COLUMNS = ["account_id", "step", "action", "region", "resource", "dependents", "blocked"]


def _require(value: str, what: str) -> str:
    if value is None or value == "":
        raise ValueError(f"{what} must be a non-empty string")
    return value


def _action(step: int, account: Column, region: Column | None, resource: Column,
            dependents: Column, blocked: Column | None = None) -> list[Column]:
    return [account.alias("account_id"), F.lit(step).cast("int").alias("step"),
            F.lit(STEPS[step]).alias("action"),
            (region if region is not None else F.lit(None)).cast("string").alias("region"),
            resource.alias("resource"), dependents.cast("array<string>").alias("dependents"),
            (blocked if blocked is not None else F.lit(False)).alias("blocked")]


def _empty() -> Column:
    return F.array().cast("array<string>")


# ---------------------------------------------------------------- selection

def match_rules(rules: DataFrame, regions: DataFrame, prefix: str = DEFAULT_RULE_PREFIX) -> DataFrame:
    """Distinct rules in enabled regions whose name starts with ``prefix`` (case-sensitive)."""
    _require(prefix, "rule prefix")
    enabled = regions.select("account_id", "region").distinct()
    named = rules.filter(F.col("rule_name").startswith(prefix)).select("account_id", "region", "rule_name")
    return named.join(enabled, ["account_id", "region"], "left_semi").distinct()


def stray_region_rules(rules: DataFrame, regions: DataFrame,
                       prefix: str = DEFAULT_RULE_PREFIX) -> DataFrame:
    """Prefixed rules in regions not enabled for their account; the cleanup skips them."""
    _require(prefix, "rule prefix")
    enabled = regions.select("account_id", "region").distinct()
    named = rules.filter(F.col("rule_name").startswith(prefix)).select("account_id", "region", "rule_name")
    return named.join(enabled, ["account_id", "region"], "left_anti").distinct()


def match_policies(policies: DataFrame, prefix: str = DEFAULT_POLICY_PREFIX, scope: str = "Local",
                   path_prefix: str = "/") -> DataFrame:
    """Policies of ``scope`` under ``path_prefix`` (null path is ``/``) named with ``prefix``."""
    _require(prefix, "policy prefix")
    keep = ((F.col("scope") == scope)
            & F.coalesce(F.col("path"), F.lit("/")).startswith(path_prefix)
            & F.col("policy_name").startswith(prefix))
    # Filtering before removing copies (rows of one ARN are copies) means only
    # matching policies reach the de-duplication shuffle.
    p = policies.select("account_id", "policy_arn", "policy_name", "scope", "path").filter(keep)
    return p.dropDuplicates(["policy_arn"]).select("account_id", "policy_arn", "policy_name", "path")


def prefix_preview(rules: DataFrame, regions: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """What each rule prefix would delete per account, before one of them is chosen.

    Rules match as in :func:`match_rules`. All prefixes are tried on a rule in one pass; a rule counts
    under each that it matches. ``beyond_default`` counts rules that the usual prefix would leave alone.
    """
    if not prefixes:
        raise ValueError("at least one rule prefix is needed")
    wanted = F.array(*[F.lit(_require(p, "rule prefix")) for p in dict.fromkeys(prefixes)])
    matching = F.filter(wanted, lambda p: F.col("rule_name").startswith(p))
    keys = ["account_id", "region", "rule_name"]
    matched = (rules.select(*keys, "state", "target_ids", matching.alias("prefixes")).filter(F.size("prefixes") > 0)
               .join(regions.select("account_id", "region").distinct(), ["account_id", "region"], "left_semi").dropDuplicates(keys))
    targets = F.size(F.array_distinct(F.filter(F.coalesce("target_ids", _empty()), lambda t: t.isNotNull())))
    return (matched.select("account_id", "rule_name", "state", targets.alias("targets"), F.explode("prefixes").alias("prefix"))
            .groupBy("prefix", "account_id").agg(
                F.count(F.lit(1)).alias("rules"), F.count_if(F.col("state") == "ENABLED").alias("enabled"),
                F.sum("targets").alias("targets"),
                F.count_if(~F.col("rule_name").startswith(DEFAULT_RULE_PREFIX)).alias("beyond_default")))


# ---------------------------------------------------------------- attachment edges

def role_side_edges(roles: DataFrame) -> DataFrame:
    """(account_id, role_name, policy_arn) from each role's attached policy list."""
    return (roles.select("account_id", "role_name", F.explode("attached_policy_arns").alias("policy_arn"))
            .filter(F.col("policy_arn").isNotNull()).distinct())


def policy_side_edges(policies: DataFrame, entity_type: str = "role") -> DataFrame:
    """(account_id, entity_name, policy_arn) from each policy's entity list."""
    e = policies.select("account_id", "policy_arn", F.explode("entities").alias("e"))
    return (e.filter(F.col("e.entity_type") == entity_type)
            .select("account_id", F.col("e.entity_name").alias("entity_name"), "policy_arn")
            .filter(F.col("entity_name").isNotNull()).distinct())


def role_attachments(roles: DataFrame, policies: DataFrame) -> DataFrame:
    """Role-policy edges seen from either side, as one distinct edge set."""
    pol = policy_side_edges(policies).withColumnRenamed("entity_name", "role_name")
    return role_side_edges(roles).unionByName(pol).distinct()


def one_sided_attachments(roles: DataFrame, policies: DataFrame) -> DataFrame:
    """Edges seen only from the role listing or only from the policy listing."""
    keys = ["account_id", "role_name", "policy_arn"]
    r = role_side_edges(roles).withColumn("_r", F.lit(True))
    p = policy_side_edges(policies).withColumnRenamed("entity_name", "role_name").withColumn("_p", F.lit(True))
    both = r.join(p, keys, "full")
    return (both.filter(F.col("_r").isNull() | F.col("_p").isNull())
            .select(*keys, F.when(F.col("_r").isNotNull(), F.lit("role")).otherwise(F.lit("policy"))
                    .alias("seen_from")))


# ---------------------------------------------------------------- teardown plans

def rule_teardown(matched_rules: DataFrame, rules: DataFrame) -> DataFrame:
    """Per matched rule: remove its targets (when it has any), then delete it."""
    keys = ["account_id", "region", "rule_name"]
    m = matched_rules.select(*keys).distinct()
    # Only matched rules' target lists are exploded and grouped.
    targets = (rules.select(*keys, "target_ids").join(m, keys, "left_semi")
               .select(*keys, F.explode("target_ids").alias("target_id"))
               .filter(F.col("target_id").isNotNull())
               .groupBy(*keys).agg(F.array_sort(F.collect_set("target_id")).alias("_targets")))
    m = m.join(targets, keys, "left")
    remove = (m.filter(F.size(F.coalesce("_targets", _empty())) > 0)
              .select(*_action(1, F.col("account_id"), F.col("region"), F.col("rule_name"),
                               F.col("_targets"))))
    delete = m.select(*_action(2, F.col("account_id"), F.col("region"), F.col("rule_name"), _empty()))
    return remove.unionByName(delete)


def role_teardown(roles: DataFrame, policies: DataFrame, role_name: str = DEFAULT_ROLE_NAME) -> DataFrame:
    """For the role with exactly ``role_name`` in each account: detach, drop inline, delete."""
    _require(role_name, "role name")
    r = (roles.select("role_id", "account_id", "role_name", "inline_policy_names")
         .filter(F.col("role_name") == role_name).dropDuplicates(["role_id"]))
    accounts = r.select("account_id").distinct()
    # Only policies that list this role are read past the scan's filter.
    holding = policies.filter(F.exists(F.coalesce("entities", F.array()), lambda e: (
        e["entity_type"] == "role") & (e["entity_name"] == role_name)))
    edges = role_attachments(roles.filter(F.col("role_name") == role_name), holding) \
        .filter(F.col("role_name") == role_name).join(accounts, "account_id", "left_semi")
    detach = edges.select(*_action(3, F.col("account_id"), None, F.lit(role_name),
                                   F.array(F.col("policy_arn"))))
    inline = (r.select("account_id", F.explode("inline_policy_names").alias("policy_name"))
              .filter(F.col("policy_name").isNotNull()).distinct()
              .select(*_action(4, F.col("account_id"), None, F.lit(role_name),
                               F.array(F.col("policy_name")))))
    delete = accounts.select(*_action(5, F.col("account_id"), None, F.lit(role_name), _empty()))
    return detach.unionByName(inline).unionByName(delete)


def policy_teardown(matched_policies: DataFrame, policies: DataFrame, roles: DataFrame) -> DataFrame:
    """Per matched policy: detach roles, delete non-default versions, then delete it.

    Users and groups are never detached; ``blocked`` marks a ``delete_policy``
    whose policy they still hold.
    """
    keys = ["account_id", "policy_arn"]
    m = matched_policies.select(*keys).distinct()
    # Matched policies are selected before any de-duplication or explode, so
    # the rest of the estate's policies never reach a shuffle here.
    mine = policies.join(m, keys, "left_semi")
    edges = role_attachments(roles, mine).join(m, keys, "left_semi")
    detach = edges.select(*_action(6, F.col("account_id"), None, F.col("role_name"),
                                   F.array(F.col("policy_arn"))))
    full = mine.select("account_id", "policy_arn", "versions", "entities").dropDuplicates(["policy_arn"])
    versions = (full.select("account_id", "policy_arn", F.explode("versions").alias("v"))
                .filter(~F.coalesce(F.col("v.is_default"), F.lit(False)) & F.col("v.version_id").isNotNull())
                .select("account_id", "policy_arn", F.col("v.version_id").alias("version_id")).distinct()
                .select(*_action(7, F.col("account_id"), None, F.col("policy_arn"),
                                 F.array(F.col("version_id")))))
    holders = (full.select("account_id", "policy_arn",
                           F.exists(F.coalesce("entities", F.array()),
                                    lambda e: e["entity_type"].isin("user", "group")).alias("_held")))
    delete = m.join(holders, ["account_id", "policy_arn"], "left").select(
        *_action(8, F.col("account_id"), None, F.col("policy_arn"), _empty(),
                 F.coalesce(F.col("_held"), F.lit(False))))
    return detach.unionByName(versions).unionByName(delete)


def bystander_roles(matched_policies: DataFrame, policies: DataFrame, roles: DataFrame,
                    role_name: str = DEFAULT_ROLE_NAME) -> DataFrame:
    """Roles that outlive the cleanup but lose policies to it, with what each of them keeps.

    Attachments count whichever side lists them, so a role may be known from a policy alone. The role
    that the cleanup deletes is left out where it exists.
    """
    _require(role_name, "role name")
    keys = ["account_id", "role_name"]
    lost = matched_policies.select("account_id", "policy_arn").distinct().withColumn("lost", F.lit(True))
    deleted = roles.filter(F.col("role_name") == role_name).select(*keys).distinct()
    losing = (role_attachments(roles, policies).join(lost, ["account_id", "policy_arn"], "left").groupBy(*keys)
              .agg(F.array_sort(F.collect_set(F.when(F.col("lost"), F.col("policy_arn")))).alias("lost_policies"),
                   F.count_if(F.col("lost").isNull()).alias("kept_policies"))
              .filter(F.size("lost_policies") > 0).join(deleted, keys, "left_anti"))
    inline = (roles.select(*keys, F.explode("inline_policy_names").alias("name")).filter(F.col("name").isNotNull())
              .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("inline_policies")))
    counted = losing.join(inline, keys, "left").withColumn("inline_policies", F.coalesce("inline_policies", F.lit(0).cast("long")))
    return counted.select(*keys, "lost_policies", "kept_policies", "inline_policies",
                          (F.col("kept_policies") + F.col("inline_policies") == 0).alias("left_bare"))


def cleanup_plan(rule_actions: DataFrame, role_actions: DataFrame, policy_actions: DataFrame) -> DataFrame:
    """The whole plan; a policy-side detach already planned from the role side is dropped."""
    role_detach = role_actions.filter(F.col("step") == 3).select(
        "account_id", "resource", F.get(F.col("dependents"), 0).alias("_arn")).distinct()
    p6 = policy_actions.filter(F.col("step") == 6).withColumn("_arn", F.get(F.col("dependents"), 0))
    p6 = p6.join(role_detach, ["account_id", "resource", "_arn"], "left_anti").drop("_arn")
    rest = policy_actions.filter(F.col("step") != 6)
    return (rule_actions.select(*ACTION_COLUMNS).unionByName(role_actions.select(*ACTION_COLUMNS))
            .unionByName(p6.select(*ACTION_COLUMNS)).unionByName(rest.select(*ACTION_COLUMNS)))


def plan_cleanup(regions: DataFrame, rules: DataFrame, roles: DataFrame, policies: DataFrame,
                 rule_prefix: str = DEFAULT_RULE_PREFIX, role_name: str = DEFAULT_ROLE_NAME,
                 policy_prefix: str = DEFAULT_POLICY_PREFIX) -> DataFrame:
    """Match, tear down and combine: the cleanup plan of every account."""
    _require(rule_prefix, "rule prefix")
    _require(role_name, "role name")
    _require(policy_prefix, "policy prefix")
    rule_actions = rule_teardown(match_rules(rules, regions, rule_prefix), rules)
    role_actions = role_teardown(roles, policies, role_name)
    policy_actions = policy_teardown(match_policies(policies, policy_prefix), policies, roles)
    return cleanup_plan(rule_actions, role_actions, policy_actions)


# ---------------------------------------------------------------- reports

def _region_totals(per_region: DataFrame) -> DataFrame:
    totals = per_region.groupBy("account_id").agg(
        F.sum("rules_deleted").cast("bigint").alias("total_rules_deleted"))
    return per_region.join(totals, "account_id")


def cleanup_summary(plan: DataFrame) -> DataFrame:
    """Planned rule deletions per account and region, names sorted, with the account total."""
    deletes = plan.filter(F.col("step") == 2)
    per_region = deletes.groupBy("account_id", "region").agg(
        F.count(F.lit(1)).alias("rules_deleted"),
        F.array_sort(F.collect_list("resource")).alias("rule_names"))
    return _region_totals(per_region).select(
        "account_id", "region", "rules_deleted", "rule_names", "total_rules_deleted")


def _successes(outcomes: DataFrame) -> DataFrame:
    return (outcomes.filter(F.col("succeeded"))
            .select("account_id", "step", "region", "resource").distinct()
            .withColumn("_ok", F.lit(True)))


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_o_{c}") if c in ("account_id", "step", "region", "resource")
                       else F.col(c) for c in right.columns])
    cond = ((F.col("account_id") == F.col("_o_account_id")) & (F.col("step") == F.col("_o_step"))
            & (F.col("resource") == F.col("_o_resource")) & F.col("region").eqNullSafe(F.col("_o_region")))
    return left.join(r, cond, how)


def cleanup_report(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deleted rules per account and region: every planned rule step has a success."""
    rule_steps = plan.filter(F.col("step").isin(1, 2)).select("account_id", "step", "region", "resource")
    checked = _null_safe_join(rule_steps, _successes(outcomes), "left")
    per_rule = (checked.groupBy("account_id", "region", "resource")
                .agg(F.bool_and(F.coalesce(F.col("_ok"), F.lit(False))).alias("_done"),
                     F.count_if(F.col("step") == 2).alias("_has_delete")))
    done = per_rule.filter(F.col("_done") & (F.col("_has_delete") > 0))
    per_region = done.groupBy("account_id", "region").agg(
        F.count(F.lit(1)).alias("rules_deleted"),
        F.array_sort(F.collect_list("resource")).alias("rule_names"))
    return _region_totals(per_region).select(
        "account_id", "region", "rules_deleted", "rule_names", "total_rules_deleted")


def cleanup_outcome_reconcile(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Planned actions (steps 1, 2, 5, 8) against recorded outcomes, plus unplanned outcomes."""
    keys = ["account_id", "step", "region", "resource"]
    planned = plan.filter(F.col("step").isin(1, 2, 5, 8)).select(*keys).distinct()
    per_action = (outcomes.distinct().groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("attempts"), F.bool_or("succeeded").alias("_any_ok")))
    j = _null_safe_join(planned, per_action, "full")
    is_planned = F.col("account_id").isNotNull()
    status = (F.when(~is_planned, F.lit("unplanned"))
              .when(F.col("attempts").isNull(), F.lit("not_attempted"))
              .when(F.col("_any_ok"), F.lit("succeeded")).otherwise(F.lit("failed")))
    return j.select(
        *[F.when(is_planned, F.col(c)).otherwise(F.col(f"_o_{c}")).alias(c) for c in keys],
        F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), status.alias("status"))


def account_cleanup_ranking(plan: DataFrame) -> DataFrame:
    """Accounts by number of planned actions; equal counts share a rank.

    The per-account counts (one row per account) are checkpointed so the plan
    is computed once; the rank window then runs over the histogram of distinct
    action counts, which is smaller still, and is joined back on the count.
    """
    checkpoint_root(plan.sparkSession)
    per_account = plan.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("blocked")).alias("blocked")).checkpoint()
    hist = per_account.groupBy("actions").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("actions").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("actions", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return per_account.join(ranks, "actions").select("account_id", "actions", "blocked", "rank")


def rule_target_fanout_top(matched_rules: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Per account, the ``k`` matched rules with the most distinct targets."""
    keys = ["account_id", "region", "rule_name"]
    m = matched_rules.select(*keys)
    n = (rules.select(*keys, "target_ids").join(m, keys, "left_semi").select(*keys, F.explode("target_ids").alias("t"))
         .groupBy(*keys).agg(F.count_distinct("t").alias("n_targets")))
    m = m.join(n, keys, "left").withColumn(
        "n_targets", F.coalesce("n_targets", F.lit(0).cast("bigint")))
    w = Window.partitionBy("account_id").orderBy(F.col("n_targets").desc(), "rule_name", "region")
    return (m.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("account_id", F.col("rank").cast("int"), "region", "rule_name", "n_targets"))


def policy_blockers(matched_policies: DataFrame, policies: DataFrame) -> DataFrame:
    """Matched policies still held by users or groups, with the holders of each type."""
    p = policies.select("account_id", "policy_arn", "entities").dropDuplicates(["policy_arn"]).join(
        matched_policies.select("policy_arn"), "policy_arn", "left_semi")

    def names(kind: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(
            F.filter(F.coalesce("entities", F.array()), lambda e: e["entity_type"] == kind),
            lambda e: e["entity_name"])))

    out = p.select("account_id", "policy_arn", names("user").alias("users"), names("group").alias("groups"))
    return out.filter((F.size("users") > 0) | (F.size("groups") > 0))


def retry_rates(outcomes: DataFrame) -> DataFrame:
    """Per account and step: actions, those retried, those never successful, first-try share."""
    keys = ["account_id", "step", "region", "resource"]
    per_action = outcomes.distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.bool_or("succeeded").alias("_ok"),
        F.min_by("succeeded", F.struct("finished_at", (~F.col("succeeded")).alias("s"))).alias("_first"))
    return per_action.groupBy("account_id", "step").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("_rows") > 1).alias("retried"),
        F.count_if(~F.col("_ok")).alias("never_succeeded"),
        F.avg(F.col("_first").cast("double")).alias("first_try_share"))


# Versions a managed policy may hold; at the limit no new version can be created.
POLICY_VERSION_LIMIT = 5


def policy_version_pressure(policies: DataFrame, limit: int = POLICY_VERSION_LIMIT) -> DataFrame:
    """Managed policies at or one below the version limit.

    A policy at the limit cannot take a new version until one is deleted, and
    every non-default version must be deleted before the policy itself. Per
    policy (copies removed): distinct versions, non-default versions (a null
    default flag counts as non-default), whether a default is marked, and the
    versions still free. Policies whose versions were not listed are left out.
    Versions are counted inside each policy's row, so after removing copies no
    further shuffle is needed.
    """
    p = policies.select("account_id", "policy_arn", "policy_name", "versions").dropDuplicates(["policy_arn"])
    listed = F.filter("versions", lambda x: x["version_id"].isNotNull())

    def is_default(x: Column) -> Column:
        return F.coalesce(x["is_default"], F.lit(False))

    def distinct_ids(arr: Column) -> Column:
        return F.size(F.array_distinct(F.transform(arr, lambda x: x["version_id"])))

    out = p.filter(F.col("versions").isNotNull()).select(
        "account_id", "policy_arn", "policy_name", distinct_ids(listed).alias("versions"),
        distinct_ids(F.filter(listed, lambda x: ~is_default(x))).alias("non_default_versions"),
        F.exists(listed, is_default).alias("has_default"))
    return (out.filter(F.col("versions") >= limit - 1)
            .withColumn("free_versions", F.greatest(F.lit(limit) - F.col("versions"), F.lit(0)))
            .withColumn("at_limit", F.col("versions") >= limit))
