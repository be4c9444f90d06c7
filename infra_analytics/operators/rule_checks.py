"""Check event rules against later scans of their account.

Both checks rest on the latest complete listing of an account and region. Where there is none,
nothing is claimed about its rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infra_analytics.operators.cleanup import DEFAULT_RULE_PREFIX, _require
from infra_analytics.sources import rule_scans as R


def orphan_rule_targets(scans: DataFrame) -> DataFrame:
    """Targets saved for rules that the latest complete listing no longer holds.

    ``last_seen_scan`` is the last complete listing that held the rule, null if none did. A listing
    older than the targets says nothing about them, so such targets are left out.
    """
    latest = R.latest_complete_listings(scans).drop("started_at")
    seen = (R.listed_rules(scans).join(R.complete_listings(scans), R.LISTING, "left_semi")
            .groupBy(*R.RULE).agg(F.max("scan_no").alias("last_seen_scan")).hint("merge"))
    checked = (R.newest_targets(scans).join(latest, ["account_id", "region"])
               .filter(F.col("listing_scan") >= F.col("targets_scan")).join(seen, R.RULE, "left"))
    gone = F.coalesce(F.col("last_seen_scan") < F.col("listing_scan"), F.lit(True))
    return checked.filter(gone).select(*R.RULE, "target_id", "targets_scan", "listing_scan", "last_seen_scan")


def verify_deletions(outcomes: DataFrame, scans: DataFrame, rule_prefix: str = DEFAULT_RULE_PREFIX) -> DataFrame:
    """What later scans say about each deleted rule, and which rules with the prefix were never deleted.

    ``leftover``: listed, and no successful deletion is recorded. ``unchecked``: no complete listing
    began after the deletion. ``returned``: such a listing holds the rule. ``gone``: it doesn't.
    """
    _require(rule_prefix, "rule prefix")
    latest = R.latest_complete_listings(scans)
    deleted = (outcomes.filter((F.col("step") == 2) & F.col("succeeded") & F.col("resource").startswith(rule_prefix))
               .select("account_id", "region", F.col("resource").alias("rule_name"),
                       F.col("finished_at").alias("deleted_at"), F.lit(False).alias("listed")))
    listed = (R.listed_rules(scans).filter(F.col("rule_name").startswith(rule_prefix))
              .join(latest.withColumnRenamed("listing_scan", "scan_no"), R.LISTING, "left_semi")
              .select(*R.RULE, F.lit(None).cast("timestamp").alias("deleted_at"), F.lit(True).alias("listed")))
    rules = deleted.unionByName(listed).groupBy(*R.RULE).agg(
        F.max("deleted_at").alias("deleted_at"), F.bool_or("listed").alias("listed"))
    status = (F.when(F.col("deleted_at").isNull(), "leftover")
              .when(F.coalesce(F.col("started_at") <= F.col("deleted_at"), F.lit(True)), "unchecked")
              .when(F.col("listed"), "returned").otherwise("gone"))
    return rules.join(latest, ["account_id", "region"], "left").select(
        *R.RULE, "deleted_at", F.col("listing_scan").alias("checked_scan"), status.alias("status"))
