"""Cleanup plans from saved account pages. All pages are made up."""

import datetime as dt
import json

import pytest

from infra_analytics.operators.cleanup import plan_cleanup
from infra_analytics.plans.jobs import account_cleanup_scan_job
from infra_analytics.session import scratch_path
from infra_analytics.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
NAMES = ("p-", "the-role", "old-")


def page(kind, body, parent=None, region=None, number=1, hour=0):
    return ("acc", kind, region, parent, number, NOW + dt.timedelta(hours=hour), body if isinstance(body, str) else json.dumps(body))


PAGES = {
    "regions": page("regions", {"Regions": [{"RegionName": "r1"}]}),
    "rules": page("rules", {"Rules": [{"Name": "p-a"}, {"Name": "p-b"}, {"Name": "other"}]}, region="r1"),
    "a": page("targets", {"Targets": [{"Id": "t2"}, {"Id": "t1"}]}, "p-a", "r1"),
    "b": page("targets", {}, "p-b", "r1"),
    "policies": page("policies", {"Policies": [{"Arn": "arn1", "PolicyName": "old-1"}, {"Arn": "arn2", "PolicyName": "new"}]}, "Local"),
    "entities": page("policy_entities", {"PolicyRoles": [{"RoleName": "the-role"}, {"RoleName": "x"}], "PolicyUsers": [{"UserName": "u"}]}, "arn1"),
    "versions": page("policy_versions", {"Versions": [{"VersionId": "v1"}, {"VersionId": "v2", "IsDefaultVersion": True}]}, "arn1"),
    "attached": page("role_attachments", {"AttachedPolicies": [{"PolicyArn": "arn2"}]}, "the-role"),
    "inline": page("role_inline", {"PolicyNames": ["i"]}, "the-role")}


@pytest.fixture
def planned(spark):
    def run(pages, names=NAMES):
        out = scratch_path(spark, "accounts")
        plan = account_cleanup_scan_job(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], SCHEMAS["api_responses"]), out, *names)
        aside = {(r.type, r.resource, r.listing, r.reason) for r in spark.read.parquet(f"{out}/set_aside").collect()}
        return sorted(map(str, plan.collect())), aside
    return run


def test_readable_pages_give_the_plan_of_their_entities(spark, planned):
    regions = spark.createDataFrame([("acc", "r1", "opted-in")], SCHEMAS["cloud_regions"])
    rules = spark.createDataFrame([("acc", "r1", n, "ENABLED", t, NOW) for n, t in (("p-a", ["t1", "t2"]), ("p-b", None), ("other", None))], SCHEMAS["event_rules"])
    roles = spark.createDataFrame([("id", "acc", "the-role", ["arn2"], ["i"], NOW)], SCHEMAS["iam_roles"])
    policies = spark.createDataFrame([("arn1", "acc", "old-1", "Local", "/", [("v1", None), ("v2", True)], [("role", "the-role"), ("role", "x"), ("user", "u")], NOW),
                                      ("arn2", "acc", "new", "Local", "/", None, None, NOW)], SCHEMAS["iam_policies"])
    plan, aside = planned(PAGES.values())
    assert plan == sorted(map(str, plan_cleanup(regions, rules, roles, policies, *NAMES).collect())) and len(plan) == 10
    assert aside == set()


def test_what_could_not_be_read_is_left_alone(planned):
    whole, _ = planned(PAGES.values())
    broken = [page("targets", "{cut", "p-a", "r1", hour=1), page("policy_versions", {"errors": [], "Versions": []}, "arn1", number=2)]
    plan, aside = planned([p for name, p in PAGES.items() if name != "inline"] + broken)
    assert aside == {("rule", "p-a", "targets", "unreadable"), ("policy", "arn1", "policy_versions", "unreadable"), ("role", "the-role", "role_inline", "missing")}
    assert plan == [row for row in whole if "'p-b'" in row]


def test_empty_names_are_refused(planned):
    for i in range(3):
        with pytest.raises(ValueError):
            planned(PAGES.values(), [*NAMES[:i], "", *NAMES[i + 1:]])
