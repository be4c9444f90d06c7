"""A cleanup plan straight from saved account pages, for what those pages show completely."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infra_analytics.functions.columns import is_json_object
from infra_analytics.operators import cleanup as C
from infra_analytics.sources import api_pages as A

#: Listings that must be readable before a rule, policy or role may be touched.
NEEDED = {"rule": ["targets"], "policy": ["policy_entities", "policy_versions"], "role": ["role_attachments", "role_inline"]}
#: Everything that the plan reads.
KINDS = ["regions", "rules", "policies", *(kind for kinds in NEEDED.values() for kind in kinds)]


def _matched(pages: DataFrame, rule_prefix: str, role_name: str, policy_prefix: str) -> dict[str, DataFrame]:
    return {"rule": C.match_rules(A.scan_rules(pages), A.scan_regions(pages), rule_prefix),
            "policy": C.match_policies(A.scan_policies(pages), policy_prefix).select("account_id", "policy_arn"),
            "role": A.scan_roles(pages).filter(F.col("role_name") == role_name)}


def not_fully_read(pages: DataFrame, rule_prefix: str = C.DEFAULT_RULE_PREFIX, role_name: str = C.DEFAULT_ROLE_NAME,
                   policy_prefix: str = C.DEFAULT_POLICY_PREFIX) -> DataFrame:
    """(account_id, region, type, resource, listing, reason) for each needed listing that is missing or unreadable.

    ``pages`` are the responses that count. Broken pages, those that aren't objects and errors are unreadable.
    """
    readable = is_json_object(F.col("body")) & F.try_variant_get(F.try_parse_json("body"), "$.errors", "variant").isNull()
    kinds = [kind for needed in NEEDED.values() for kind in needed]
    # Only listings of targets belong to a region.
    listings = (pages.filter(F.col("kind").isin(*kinds))
                .groupBy(F.col("scope_id"), F.when(F.col("kind") == "targets", F.col("region")).alias("in_region"), "kind", "parent")
                .agg(F.bool_and(readable).alias("readable")))
    wanted = reduce(DataFrame.unionByName, [
        rows.select("account_id", (F.col("region") if type_ == "rule" else F.lit(None).cast("string")).alias("region"), F.lit(type_).alias("type"),
                    F.col(rows.columns[-1]).alias("resource"), F.explode(F.array(*map(F.lit, NEEDED[type_]))).alias("listing"))
        for type_, rows in _matched(pages, rule_prefix, role_name, policy_prefix).items()])
    same = ((F.col("account_id") == F.col("scope_id")) & F.col("region").eqNullSafe(F.col("in_region"))
            & (F.col("listing") == F.col("kind")) & (F.col("resource") == F.col("parent")))
    return (wanted.join(listings, same, "left").filter(~F.coalesce("readable", F.lit(False)))
            .select(*wanted.columns, F.when(F.col("readable").isNull(), "missing").otherwise("unreadable").alias("reason")))


def plan_from_pages(pages: DataFrame, aside: DataFrame, rule_prefix: str = C.DEFAULT_RULE_PREFIX, role_name: str = C.DEFAULT_ROLE_NAME,
                    policy_prefix: str = C.DEFAULT_POLICY_PREFIX) -> DataFrame:
    """The cleanup plan of saved pages, without the rules, policies and roles set ``aside``: their dependents aren't known.

    Store what :func:`not_fully_read` returns before passing it on, since each part of the plan reads it.
    """
    rules, policies, roles = _matched(pages, rule_prefix, role_name, policy_prefix).values()

    def ready(rows: DataFrame, type_: str, name: str) -> DataFrame:
        keys = ["account_id", "region", name] if type_ == "rule" else ["account_id", name]
        return rows.join(aside.filter(F.col("type") == type_).withColumnRenamed("resource", name).select(*keys), keys, "left_anti")

    def listed(rows: DataFrame, column: Column, name: str, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.collect_set(column).alias(name))

    targets = A.scan_rule_targets(pages).select("account_id", "region", "rule_name", F.array("target_id").alias("target_ids"))
    rule_actions = C.rule_teardown(ready(rules, "rule", "rule_name"), targets)

    edges, policy = A.scan_attachments(pages), ["account_id", "policy_arn"]
    entity = F.struct("entity_type", "entity_name")
    inline = listed(A.scan_inline_policies(pages).filter(F.col("role_name") == role_name), F.col("policy_name"), "inline_policy_names", ["account_id", "role_name"])
    whole_roles = (ready(roles, "role", "role_name").join(inline, ["account_id", "role_name"], "left")
                   .withColumn("role_id", F.col("account_id")).withColumn("attached_policy_arns", F.lit(None).cast("array<string>")))
    held = edges.filter((F.col("entity_type") == "role") & (F.col("entity_name") == role_name)).select(*policy, F.array(entity).alias("entities"))
    role_actions = C.role_teardown(whole_roles, held, role_name)

    # Attachments and versions of other policies never reach the grouping.
    whole = ready(policies, "policy", "policy_arn")
    entities = listed(edges.join(whole, policy, "left_semi"), entity, "entities", policy)
    versions = listed(A.scan_policy_versions(pages).join(whole, policy, "left_semi"), F.struct("version_id", "is_default"), "versions", policy)
    policy_actions = C.policy_teardown(whole, whole.join(entities, policy, "left").join(versions, policy, "left"), whole_roles)
    return C.cleanup_plan(rule_actions, role_actions, policy_actions)
