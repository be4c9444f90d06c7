"""Requests still to be made before a saved scan is complete.

Saved pages say what else has to be asked for: a next page, the variables of a workspace, the
targets of a rule. Whatever they call for and no response answers is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infra_analytics.functions.columns import is_json_object
from infra_analytics.operators.cleanup import DEFAULT_POLICY_PREFIX
from infra_analytics.operators.snapshots import latest_by
from infra_analytics.session import checkpoint_root
from infra_analytics.sources.api_pages import LISTING_KEY, REQUEST_KEY, _get, _present

WORKLIST = [*REQUEST_KEY, "reason"]


def _called(body: Column, policy_prefix: str) -> Column:
    """The listings (kind, region, parent) that one page calls for."""
    none = F.lit(None).cast("string")

    def items(path: str) -> Column:
        return F.try_variant_get(body, path, "array<variant>")

    def listing(kind: str, region: Column, parent: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), region.alias("region"), parent.alias("parent"))

    mine = F.filter(items("$.Policies"), lambda p: _get(p, "$.PolicyName").startswith(policy_prefix))
    kind = F.col("kind")
    return (F.when(kind == "workspaces", F.transform(items("$.data"), lambda i: listing("variables", none, _get(i, "$.id"))))
            .when(kind == "regions", F.transform(items("$.Regions"), lambda i: listing("rules", _get(i, "$.RegionName"), none)))
            .when(kind == "rules", F.transform(items("$.Rules"), lambda i: listing("targets", F.col("region"), _get(i, "$.Name"))))
            .when(kind == "policies", F.concat(
                F.transform(mine, lambda i: listing("policy_entities", none, _get(i, "$.Arn"))),
                F.transform(mine, lambda i: listing("policy_versions", none, _get(i, "$.Arn"))))))


def _missing_pages(pages: DataFrame) -> DataFrame:
    """Page numbers absent between pages, before the first one, or after one that names a next page.

    Every page marks itself and the number after it. Numbers marked both ways lie inside an unbroken
    run and drop out, so only the ends of runs meet in the window, however long a listing is.
    """
    marks = F.array(F.struct(F.col("page_no"), F.lit(True).alias("saved"), F.lit(False).alias("named")),
                    F.struct((F.col("page_no") + 1).alias("page_no"), F.lit(False).alias("saved"), F.col("more").alias("named")))
    ends = (pages.select(*LISTING_KEY, F.explode(marks).alias("m")).groupBy(*LISTING_KEY, "m.page_no")
            .agg(F.bool_or("m.saved").alias("saved"), F.bool_or(~F.col("m.saved")).alias("follows"), F.bool_or("m.named").alias("named"))
            .filter(~F.col("saved") | ~F.col("follows")))
    run = Window.partitionBy(*LISTING_KEY).orderBy("page_no")
    first = F.greatest(F.lit(1), F.when(F.col("saved"), F.coalesce(F.lag("page_no").over(run), F.lit(1))).otherwise(F.col("page_no")))
    last = (F.when(F.col("saved"), F.col("page_no") - 1)
            .when(F.lead("page_no").over(run).isNull() & F.col("named"), F.col("page_no")))
    gaps = ends.select(*LISTING_KEY, first.alias("first"), last.alias("last")).filter(F.col("first") <= F.col("last"))
    return gaps.select(*LISTING_KEY, F.explode(F.sequence("first", "last")).alias("page_no"))


def refetch_worklist(responses: DataFrame, policy_prefix: str = DEFAULT_POLICY_PREFIX) -> DataFrame:
    """One row per request still to be made, with the reason.

    ``bad_response``: the response that counts is no JSON object or reports errors. ``missing_page``:
    no response, though a later page exists or the page before names a next one. ``never_requested``:
    a readable page calls for a listing of which no page was saved. Bodies are read once, before the
    newest responses are picked, and never cross a shuffle.
    """
    checkpoint_root(responses.sparkSession)
    body = F.try_parse_json("body")
    readable = is_json_object(F.col("body")) & ~_present(body, "$.errors")
    more = (_get(body, "$.links.next").isNotNull() | _get(body, "$.NextToken").isNotNull()
            | F.coalesce(_get(body, "$.IsTruncated", "boolean"), F.lit(False)))
    read = responses.select(*REQUEST_KEY, "fetched_at", "response_id", readable.alias("readable"),
                            F.coalesce(more, F.lit(False)).alias("more"), F.when(readable, _called(body, policy_prefix)).alias("called"))
    pages = latest_by(read, REQUEST_KEY, [F.col("fetched_at").desc(), F.col("response_id").desc()]).checkpoint()

    bad = pages.filter(~F.col("readable")).select(*REQUEST_KEY, F.lit("bad_response").alias("reason"))
    missing = _missing_pages(pages).select(*REQUEST_KEY, F.lit("missing_page").alias("reason"))
    asks_for = F.when(F.col("kind") == "rules", F.col("region")).otherwise(F.col("parent"))
    called = pages.select("scope_id", F.inline("called")).filter(asks_for.isNotNull()).distinct()
    saved = pages.select(*[F.col(k).alias(f"saved_{k}") for k in LISTING_KEY]).distinct()
    never = (called.join(saved, [F.col(k).eqNullSafe(F.col(f"saved_{k}")) for k in LISTING_KEY], "left_anti")
             .select(*LISTING_KEY, F.lit(1).alias("page_no"), F.lit("never_requested").alias("reason")))
    return bad.unionByName(missing).unionByName(never).select(*WORKLIST)
