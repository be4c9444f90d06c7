"""Laws the operators keep: idempotent capping, partition-independent results, scope isolation."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from infra_analytics.functions.columns import cap_version, classify_vcs_host, version_status
from infra_analytics.operators.cleanup import match_rules
from infra_analytics.plans import reports
from infra_analytics.sources.tables import Tables

# Made-up version strings for the test, including odd spellings.
VERSIONS = st.one_of(
    st.none(),
    st.sampled_from(["latest", "~>1.5.0", "1.6.0-beta1", "1.10.2", "1.5.9", "01.06.00", " 1.6.0", "1.6", "",
                     "99999999999999999999.1.1"]),
    st.builds(lambda a, b, c, s: f"{a}.{b}.{c}{s}", st.integers(0, 20), st.integers(0, 20),
              st.integers(0, 20), st.sampled_from(["", "-rc1", "+meta"])),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(VERSIONS, min_size=1, max_size=20))
def test_capping_is_idempotent_and_follows_numeric_order(spark, versions):
    df = spark.createDataFrame([(v,) for v in versions], "v string")
    once = df.select("v", cap_version(F.col("v")).alias("c"), version_status(F.col("v")).alias("s"))
    twice = once.select("v", "c", "s", cap_version(F.col("c")).alias("cc"))
    for r in twice.collect():
        assert r["cc"] == r["c"]
        if r["s"] == "capped":
            assert r["c"] == "1.5.7"
        else:
            assert r["c"] == r["v"]
        head = (r["v"] or "").split("-")[0].split("+")[0]
        parts = head.split(".")
        if r["s"] != "unparsed" and len(parts) == 3 and all(p.isdigit() for p in parts):
            assert (r["s"] == "capped") == (tuple(int(p) for p in parts) >= (1, 6, 0))


def test_host_labels_ignore_case(spark):
    # Made-up repository strings for the test.
    rows = [("GitHub.com/a/b",), ("gitlab.corp/x",), ("BITBUCKET.ORG/x",), ("x.visualstudio.com/r",),
            ("dev.azure.com/o/p",), ("a/b",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "r string").select(classify_vcs_host(F.col("r"))).collect()]
    assert got == ["github", "gitlab", "bitbucket", "azure-devops", "azure-devops", "unknown", "unknown", "unknown"]


@pytest.mark.parametrize("name", ["target_workspaces", "cleanup_report", "variable_summary", "tag_usage",
                                  "resolve_variables", "scan_workspaces"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(repr, getattr(reports, name)(spark, tables).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(repr, getattr(reports, name)(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_empty_prefix_is_rejected(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    with pytest.raises(ValueError):
        match_rules(t.event_rules, t.cloud_regions, "")


def test_plan_never_mixes_accounts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    plan = reports.cleanup_plan_job(spark, tables)
    arn_account = F.regexp_extract(F.get(F.col("dependents"), 0), r"^arn:[^:]*:iam::([^:]*):", 1)
    mixed = plan.filter(F.col("step").isin(3, 6)).filter((arn_account != "") & (arn_account != "aws")
                                                         & (arn_account != F.col("account_id")))
    assert mixed.count() == 0
    steps = {r["step"]: r["action"] for r in plan.select("step", "action").distinct().collect()}
    assert all(steps[s] == a for s, a in {1: "remove_targets", 2: "delete_rule", 8: "delete_policy"}.items() if s in steps)


# Made-up listings: (scope, kind, region, parent) with null parts, page 0, negative and repeated pages.
LISTINGS = st.tuples(st.sampled_from(["a1", "a2"]), st.sampled_from(["rules", "targets"]),
                     st.sampled_from([None, "eu-west-1"]), st.sampled_from([None, "r1"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(LISTINGS, st.integers(-2, 9)), min_size=1, max_size=40))
def test_page_gaps_match_brute_force(spark, rows):
    from infra_analytics.sources.api_pages import page_sequence_gaps
    data = [(i, *lst, pg) for i, (lst, pg) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "response_id long, scope_id string, kind string, region string, parent string, page_no int")
    got = {tuple(r[:4]): tuple(r[4:]) for r in page_sequence_gaps(df).collect()}
    expected = {}
    for lst in {lst for lst, _ in rows}:
        present = {pg for other, pg in rows if other == lst}
        top = max(present)
        missing = [k for k in range(1, top + 1) if k not in present]
        if missing:
            expected[lst] = (len(present), top, len(missing), missing[0])
    assert got == expected
