"""What saved scans prove: complete listings, deleted rules, requests still to be made. All rows are made up."""

import datetime as dt
import json

import pytest

from infra_analytics.operators.cleanup import prefix_preview
from infra_analytics.operators.rule_checks import orphan_rule_targets, verify_deletions
from infra_analytics.plans.jobs import cleanup_verification_job
from infra_analytics.session import scratch_path
from infra_analytics.sources.refetch import refetch_worklist
from infra_analytics.sources.rule_scans import complete_listings
from infra_analytics.sources.tables import SCHEMAS
from tests.plans import sent_to_every_task


def at(hour):
    return dt.datetime(2026, 5, 1, hour, tzinfo=dt.timezone.utc)


def rules_page(scan, names, token=None, following=None, body=None):
    page = {"Rules": [{"Name": n} for n in names]} | ({"NextToken": following} if following else {})
    return ("acc", "r1", scan, "rules", None, token, at(scan), body or json.dumps(page))


def targets_page(scan, rule, ids, body=None):
    return ("acc", "r1", scan, "targets", rule, None, at(scan), body or json.dumps({"Targets": [{"Id": i} for i in ids]}))


@pytest.fixture
def scans(spark):
    def make(*pages):
        return spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], SCHEMAS["rule_scans"])
    return make


def test_only_a_listing_with_every_page_is_complete(scans):
    whole = [rules_page(1, ["a"], following="t1"), rules_page(1, ["b"], token="t1")]
    no_last = [rules_page(2, ["a"], following="t1")]
    no_first = [rules_page(3, ["b"], token="t1")]
    broken = [rules_page(4, [], following="t1"), rules_page(4, [], token="t1", body='{"Rules":[{"Na')]
    not_object = [rules_page(5, [], body="[]")]
    stray = [rules_page(6, ["a"]), rules_page(6, ["b"], token="nobody named this")]
    many_firsts = [rules_page(7, ["a"], following="t1"), rules_page(7, ["b"], following="t2"), rules_page(7, ["c"], token="t1"), rules_page(7, [], token="t2")]
    found = complete_listings(scans(*whole, *whole, *no_last, *no_first, *broken, *not_object, *stray, *many_firsts)).collect()
    assert sorted(r.scan_no for r in found) == [1, 7]


def test_orphan_targets_need_a_later_complete_listing(scans):
    pages = [rules_page(1, ["kept", "gone", "hidden"]), targets_page(1, "gone", ["t1", "t1", None]), targets_page(1, "kept", ["t2"]),
             targets_page(1, "Kept", ["t3"]), targets_page(1, "hidden", ["t4"]), targets_page(2, "hidden", [], body="broken"),
             targets_page(4, "new", ["t5"]), rules_page(3, ["kept"]), rules_page(4, [], following="lost")]
    found = {tuple(r)[2:] for r in orphan_rule_targets(scans(*pages)).collect()}
    assert found == {("gone", "t1", 1, 3, 1), ("Kept", "t3", 1, 3, None)}


def test_page_contents_are_never_sent_to_every_task(spark, scans, tmp_path):
    scans(rules_page(1, ["kept", "gone"]), targets_page(1, "gone", ["t1"]), rules_page(2, ["kept"])).write.parquet(f"{tmp_path}/scans")
    orphans = orphan_rule_targets(spark.read.parquet(f"{tmp_path}/scans"))
    assert "Generate" not in sent_to_every_task(orphans)
    assert orphans.count() == 1


def test_an_incomplete_listing_never_proves_a_rule_gone(spark, scans):
    outcomes = spark.createDataFrame([
        ("acc", 2, "r1", "p-gone", True, at(2)), ("acc", 2, "r1", "p-back", True, at(1)), ("acc", 2, "r1", "p-back", True, at(2)),
        ("acc", 2, "r1", "p-late", True, at(3)), ("acc", 2, "r1", "p-failed", False, at(1)), ("acc", 1, "r1", "p-targets", True, at(1)),
        ("acc", 2, "r2", "p-gone", True, at(1)), ("acc", 2, None, "p-gone", True, at(1)), ("acc", 2, "r1", "other", True, at(1))],
        SCHEMAS["cleanup_outcomes"])
    seen = scans(rules_page(3, ["p-back", "p-failed", "P-case"]), rules_page(4, [], following="lost"))
    expected = {("r1", "p-gone", 3, "gone"), ("r1", "p-back", 3, "returned"), ("r1", "p-late", 3, "unchecked"),
                ("r1", "p-failed", 3, "leftover"), ("r2", "p-gone", None, "unchecked"), (None, "p-gone", None, "unchecked")}
    out = scratch_path(spark, "checks")
    got = cleanup_verification_job(outcomes, seen, out, "p-")
    assert {(r.region, r.rule_name, r.checked_scan, r.status) for r in got.collect()} == expected
    assert {r.rule_name for r in spark.read.parquet(f"{out}/worklist").collect()} == {"p-back", "p-failed"}
    with pytest.raises(ValueError):
        verify_deletions(outcomes, seen, "")


def test_refetch_worklist_gives_each_reason(spark):
    def page(kind, number, body, region=None, parent=None, hour=1):
        return ("acc", kind, region, parent, number, at(hour), body if isinstance(body, str) else json.dumps(body))

    pages = [page("workspaces", 1, {"data": [{"id": "w1"}, {"id": "w2"}, {"id": None}], "links": {"next": "x"}}),
             page("variables", 1, "{cut", parent="w1"), page("variables", 1, {"data": []}, parent="w1", hour=2),
             page("projects", 1, {"errors": []}), page("projects", 4, {"data": []}), page("projects", 6, "7"),
             page("regions", 1, {"Regions": [{"RegionName": "r1"}, {"RegionName": "r2"}]}),
             page("rules", 2, {"Rules": [{"Name": "rule"}], "NextToken": None}, region="r1"),
             page("policies", 1, {"Policies": [{"Arn": "p1", "PolicyName": "mine-1"}, {"Arn": "p2", "PolicyName": "Mine-2"}], "IsTruncated": True}, parent="Local"),
             page("policy_versions", 1, {"Versions": []}, parent="p1")]
    responses = spark.createDataFrame([(i, *p) for i, p in enumerate([*pages, pages[0]])], SCHEMAS["api_responses"])
    got = {tuple(r)[1:] for r in refetch_worklist(responses, "mine-").collect()}
    assert got == {
        ("projects", None, None, 1, "bad_response"), ("projects", None, None, 6, "bad_response"),
        ("projects", None, None, 2, "missing_page"), ("projects", None, None, 3, "missing_page"), ("projects", None, None, 5, "missing_page"),
        ("workspaces", None, None, 2, "missing_page"), ("rules", "r1", None, 1, "missing_page"), ("policies", None, "Local", 2, "missing_page"),
        ("variables", None, "w2", 1, "never_requested"), ("rules", "r2", None, 1, "never_requested"),
        ("targets", "r1", "rule", 1, "never_requested"), ("policy_entities", None, "p1", 1, "never_requested")}


def test_a_rule_counts_under_every_prefix_it_matches(spark):
    rules = spark.createDataFrame([
        ("acc", "r1", "nimbra-events-a", "ENABLED", ["t1", "t1", "t2"], at(1)), ("acc", "r1", "nimbra-events-a", "ENABLED", ["t1", "t1", "t2"], at(1)),
        ("acc", "r1", "nimbra-b", "DISABLED", None, at(1)), ("acc", "off", "nimbra-c", "ENABLED", ["t1"], at(1))], SCHEMAS["event_rules"])
    regions = spark.createDataFrame([("acc", "r1", "opted-in")] * 2, SCHEMAS["cloud_regions"])
    got = {tuple(r) for r in prefix_preview(rules, regions, ["nimbra-", "nimbra-events-", "nimbra-"]).collect()}
    assert got == {("nimbra-", "acc", 2, 1, 2, 1), ("nimbra-events-", "acc", 1, 1, 2, 0)}
    for bad in ([], ["nimbra-", ""]):
        with pytest.raises(ValueError):
            prefix_preview(rules, regions, bad)
