"""Event rule listings that were scanned repeatedly and page by page.

A listing is the saved rule pages of one account, region and scan. Its pages are linked by tokens:
a page that names a next token is followed by the page asked for with that token. Only a listing
that holds every page it names proves that a rule is gone, so everything here starts from
:func:`complete_listings`.

What is read from page bodies asks to be joined by sorting: from the type of a parsed body Spark takes it
for far smaller than it is, and would send all of it through the driver to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infra_analytics.functions.columns import is_json_object

LISTING = ["account_id", "region", "scan_no"]
RULE = ["account_id", "region", "rule_name"]


def complete_listings(scans: DataFrame) -> DataFrame:
    """(account_id, region, scan_no, started_at) of the listings with no page missing or unreadable.

    Every body is a JSON object, some page was asked for without a token, and the other pages were
    asked for with exactly the tokens that pages returned. Tokens are matched one by one, so a
    listing of any length spreads over tasks. ``started_at`` is the time of its earliest page.
    """
    returned = F.try_variant_get(F.try_parse_json("body"), "$.NextToken", "string")
    links = F.array(F.struct(F.col("token"), F.lit(True).alias("asked")),
                    F.struct(returned.alias("token"), F.lit(False).alias("asked")))
    tokens = (scans.filter(F.col("kind") == "rules")
              .select(*LISTING, "fetched_at", is_json_object(F.col("body")).alias("readable"), F.explode(links).alias("link"))
              .groupBy(*LISTING, "link.token").agg(
                  F.bool_or("link.asked").alias("asked"), F.bool_or(~F.col("link.asked")).alias("returned"),
                  F.bool_and("readable").alias("readable"), F.min("fetched_at").alias("started_at")))
    first = F.col("token").isNull() & F.col("asked")
    linked = F.col("token").isNull() | (F.col("asked") & F.col("returned"))
    whole = tokens.groupBy(*LISTING).agg(
        (F.bool_and("readable") & F.bool_or(first) & F.bool_and(linked)).alias("whole"), F.min("started_at").alias("started_at"))
    return whole.filter("whole").drop("whole").hint("merge")


def latest_complete_listings(scans: DataFrame) -> DataFrame:
    """(account_id, region, listing_scan, started_at) of each region's latest complete listing."""
    newest = F.max_by(F.struct("scan_no", "started_at"), "scan_no")
    return (complete_listings(scans).groupBy("account_id", "region").agg(newest.alias("w"))
            .select("account_id", "region", F.col("w.scan_no").alias("listing_scan"), "w.started_at"))


def listed_rules(scans: DataFrame) -> DataFrame:
    """Distinct (account_id, region, scan_no, rule_name) over all rule pages, complete or not."""
    rules = F.try_variant_get(F.try_parse_json("body"), "$.Rules", "array<variant>")
    return (scans.filter(F.col("kind") == "rules").select(*LISTING, F.explode(rules).alias("rule"))
            .select(*LISTING, F.try_variant_get("rule", "$.Name", "string").alias("rule_name"))
            .filter(F.col("rule_name").isNotNull()).distinct().hint("merge"))


def newest_targets(scans: DataFrame) -> DataFrame:
    """Distinct (account_id, region, rule_name, target_id, targets_scan) of each rule's last scanned targets.

    An unreadable page still counts as the rule's last scan, so older targets never stand in for it.
    """
    pages = scans.filter((F.col("kind") == "targets") & F.col("rule_name").isNotNull())
    by_scan = Window.partitionBy(*RULE).orderBy(F.col("scan_no").desc())
    last = pages.select(*RULE, "scan_no", "body").withColumn("place", F.rank().over(by_scan)).filter("place = 1")
    targets = F.try_variant_get(F.try_parse_json("body"), "$.Targets", "array<variant>")
    return (last.select(*RULE, F.col("scan_no").alias("targets_scan"), F.explode(targets).alias("target"))
            .select(*RULE, F.try_variant_get("target", "$.Id", "string").alias("target_id"), "targets_scan")
            .filter(F.col("target_id").isNotNull()).distinct().hint("merge"))
