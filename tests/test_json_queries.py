"""JSON-heavy queries checked against plain-Python statements of their rules."""

import json
import os
from collections import Counter

import pytest

from infra_analytics.plans import reports
from tests import brute


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_redact_state_matches_python_flattening(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    listed = {(w["org"], w["id"]) for w in brute.rows(tables, "tf_workspaces")}
    states = {s["state_version_id"]: s for s in brute.rows(tables, "state_docs")}
    expected = Counter()
    for s in states.values():
        if (s["org"], s["workspace_id"]) in listed:
            for path, value, red in brute.leaves(s["body"]):
                expected[(s["state_version_id"], s["org"], s["workspace_id"], path, value, red)] += 1
    got = Counter(tuple(r) for r in reports.redact_state(spark, tables).collect())
    assert got == expected
    assert all(v == "***" for (_, _, _, _, v, red) in got if red and v is not None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_variable_documents_match_python(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = brute.module_documents(brute.rows(tables, "module_files"), brute.rows(tables, "var_bindings"))
    got = {r["module_id"]: (json.loads(r["json"]), r["error"])
           for r in reports.variable_resolution_job(spark, tables).collect()}
    assert got == expected


def _latest_bodies(tables):
    current = {}
    for w in brute.rows(tables, "tf_workspaces"):
        current[(w["org"], w["id"])] = True
    best = {}
    for s in {x["state_version_id"]: x for x in brute.rows(tables, "state_docs")}.values():
        key = (s["org"], s["workspace_id"])
        if key not in current:
            continue
        rank = (s["serial"], s["captured_at"], s["state_version_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, s)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_state_redaction_job_uses_latest_serial(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = Counter()
    for (org, ws), s in _latest_bodies(tables).items():
        for path, value, red in brute.leaves(s["body"]):
            expected[(org, ws, s["state_version_id"], path, value, red)] += 1
    got = Counter(tuple(r) for r in reports.state_redaction_job(spark, tables).collect())
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_state_secret_counts(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = {}
    for (org, ws), s in _latest_bodies(tables).items():
        leaves = brute.leaves(s["body"])
        expected[(org, ws)] = (len(leaves), sum(r for _, _, r in leaves), leaves[0][0] is None and len(leaves) == 1)
    got = {(r["org"], r["workspace_id"]): (r["leaves"], r["redacted"], r["unparsable"])
           for r in reports.state_secret_counts(spark, tables).collect()}
    assert got == expected
