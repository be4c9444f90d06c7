"""Sketches, graph components, the classifier and document round trips, checked by brute force."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from infra_analytics.operators.classifier import fit_secret_classifier, score_variables
from infra_analytics.plans import reports
from infra_analytics.session import scratch_path
from infra_analytics.sources.inventory_docs import export_inventory, load_inventory, load_scan_document
from infra_analytics.sources.tables import Tables
from tests import brute

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_values_within_error(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    exact = defaultdict(set)
    for v in brute.rows(tables, "ws_variables"):
        if v["value"] is not None:
            exact[v["org"]].add(v["value"])
    got = {r["org"]: r["distinct_values"] for r in reports.approx_distinct_variable_values(spark, tables).collect()}
    assert set(got) == set(exact)
    for org, values in exact.items():
        n = len(values)
        if n <= 1000:
            assert got[org] == n
        else:
            assert abs(got[org] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantiles_follow_rank_rule(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    current = {}
    for w in brute.rows(tables, "tf_workspaces"):
        key = (w["org"], w["id"])
        if key not in current or w["updated_at"] > current[key]:
            current[key] = w["updated_at"]
    per_ws = defaultdict(set)
    for v in brute.rows(tables, "ws_variables"):
        per_ws[(v["org"], v["workspace_id"])].add(v["var_id"])
    by_org = defaultdict(list)
    for (org, wid) in current:
        by_org[org].append(len(per_ws.get((org, wid), ())))
    got = {r["org"]: r for r in reports.approx_variable_count_quantiles(spark, tables).collect()}
    assert set(got) == set(by_org)
    for org, ns in by_org.items():
        ns.sort()
        count = len(ns)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * count)
            ranks = [i + 1 for i, x in enumerate(ns) if x == got[org][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * count)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        least = min(m[1] for m in members)
        for m in members:
            out[m] = (least, len(members))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_components_match_union_find(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    edges = set()
    for r in {x["role_id"]: x for x in brute.rows(tables, "iam_roles")}.values():
        for arn in r["attached_policy_arns"] or []:
            if arn is not None:
                edges.add(((r["account_id"], "role:" + r["role_name"]), (r["account_id"], "policy:" + arn)))
    for p in {x["policy_arn"]: x for x in brute.rows(tables, "iam_policies")}.values():
        for e in p["entities"] or []:
            if e["entity_type"] == "role" and e["entity_name"] is not None:
                edges.add(((p["account_id"], "role:" + e["entity_name"]), (p["account_id"], "policy:" + p["policy_arn"])))
    expected = {(k[0], k[1]): v for k, v in _components(edges).items()}
    got = {(r["account_id"], r["node"]): (r["component"], r["size"])
           for r in reports.policy_role_components(spark, tables).collect()}
    assert got == expected


def test_components_of_long_chains_and_stars(spark):
    from infra_analytics.operators.graph import connected_components
    # Made-up graphs: a 300-node path in shuffled label order, a 50-leaf star, a cycle, in two accounts.
    import random
    order = list(range(300))
    random.Random(3).shuffle(order)
    raw = [("a1", f"n{order[i]:04d}", f"n{order[i + 1]:04d}") for i in range(299)]
    raw += [("a1", "hub", f"leaf{i:02d}") for i in range(50)]
    raw += [("a2", "c1", "c2"), ("a2", "c2", "c3"), ("a2", "c3", "c1"), ("a2", "c1", "c1")]
    raw += [("a2", "n0001", "n0002")]
    got = {(r["account_id"], r["node"]): (r["component"], r["size"])
           for r in connected_components(spark.createDataFrame(raw, "account_id string, a string, b string"))
           .collect()}
    expected = {(k[0], k[1]): v for k, v in
                _components({((acc, a), (acc, b)) for acc, a, b in raw if a != b}).items()}
    assert got == expected


def test_classifier_beats_majority_on_held_out_rows(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    labelled = t.ws_variables.dropDuplicates(["var_id"]).filter(F.col("sensitive").isNotNull())
    bucket = F.abs(F.xxhash64("var_id")) % 5
    train, test = labelled.filter(bucket != 0), labelled.filter(bucket == 0)
    model = fit_secret_classifier(train)
    scored = score_variables(model, test).select("sensitive", "score").collect()
    accuracy = sum((r["score"] >= 0.5) == r["sensitive"] for r in scored) / len(scored)
    positives = sum(r["sensitive"] for r in scored) / len(scored)
    assert accuracy > max(positives, 1 - positives)


@pytest.mark.parametrize("dataset", DATASETS)
def test_inventory_round_trip(spark, data_root, dataset):
    t = Tables(spark, os.path.join(data_root, dataset))
    path = scratch_path(spark, "round_trip")
    counts = {r["org"]: r for r in export_inventory(t.tf_projects, t.tf_workspaces, t.ws_variables, path).collect()}
    projects, workspaces = load_inventory(spark, path)
    loaded = sorted(tuple(r) for r in workspaces.collect())
    from infra_analytics.sources.inventory_docs import inventory_records
    exported = sorted((r["org"], *r["workspace"]) for r in
                      inventory_records(t.tf_projects, t.tf_workspaces, t.ws_variables)
                      .filter("kind = 'workspace'").collect())
    assert [tuple(x) for x in loaded] == [tuple(x) for x in exported]
    assert sum(c["workspace_count"] for c in counts.values()) == len(loaded)
    assert projects.count() == sum(c["project_count"] for c in counts.values())


def test_missing_inventory_path_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        load_inventory(spark, scratch_path(spark, "absent"))


def test_scan_document_in_one_json_value_loads(spark, tmp_path):
    file = tmp_path / "scan.json"
    file.write_text("""{
      "projects": [{"id": "p1", "name": "net", "description": null}],
      "workspaces": [
        {"id": "w1", "name": "vpc", "project_id": "p1", "project_name": "kept as written", "tag_names": ["a"],
         "variables": [{"key": "size", "value": "3", "sensitive": false, "hcl": false}]},
        {"id": "w2", "name": "dns", "project_id": null, "tag_names": [], "variables": []}
      ]}""")
    projects, workspaces = load_scan_document(spark, str(file), "acme")
    assert [tuple(r) for r in projects.collect()] == [("acme", "p1", "net", None)]
    one, two = workspaces.orderBy("id").collect()
    assert (one.org, one.project_name, one.variables[0].key, two.variables) == ("acme", "kept as written", "size", [])
    file.write_text("{ cut off")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        load_scan_document(spark, str(file), "acme")[0].collect()
    file.write_text('{"workspaces": [{"id": "w1"}, {"id": "w2"}, {"id": "w1"}]}')
    with pytest.raises(Exception, match="occurs twice"):
        load_scan_document(spark, str(file), "acme")[1].collect()
    for text in ("", "[]", "{} {"):
        file.write_text(text)
        with pytest.raises(Exception, match="not an inventory document"):
            load_scan_document(spark, str(file), "acme")[0].collect()
    with pytest.raises(FileNotFoundError):
        load_scan_document(spark, str(tmp_path / "absent.json"), "acme")
