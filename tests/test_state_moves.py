"""States on their way to a new backend, and what changed between versions. All states are made up."""

import datetime as dt
import json
import os
from infra_analytics.plans.jobs import state_handover_job, state_redaction_job
from infra_analytics.session import scratch_path
from infra_analytics.sources.files import file_path
from infra_analytics.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def states_of(spark, rows):
    return spark.createDataFrame([(v, "org", w, serial, "line", NOW, body) for v, w, serial, body in rows], SCHEMAS["state_docs"])


def workspaces_of(spark, named):
    return spark.createDataFrame([(i, org, name, *[None] * 7, NOW) for org, i, name in named], SCHEMAS["tf_workspaces"])


def test_handover_writes_exact_bytes_and_isolates_failures(spark):
    body = '{ "resources" : [ {"instances": [{}, {}]}, {"instances": null}, {} ],\r\n "password": "é\\u00e9" }\n'
    states = states_of(spark, [("v1", "w1", 1, "{}"), ("v2", "w1", 2, body), ("v3", "w2", 1, "{}"), ("v4", "w4", 1, "[1]"), ("v4", "w4", 1, "[1]"),
                               ("v0", "w4", 0, "{}"), ("v6", "w6", 1, "{}"), ("v7", "w7", 1, "{}")])
    workspaces = workspaces_of(spark, [("org", "w1", "_one"), ("org", "w2", "same"), ("other", "w3", "same"), ("org", "w4", "list"), ("org", "w5", "none"),
                                       ("org", "w6", ".."), ("org", "w7", "taken")])
    out = scratch_path(spark, "handover").removeprefix("file:")
    taken = os.path.join(out, "states/workspaces/taken/terraform.tfstate")
    os.makedirs(os.path.dirname(taken))
    with open(taken, "w") as file:
        file.write("another state")
    got = {r.workspace_id: (r.state_version_id, r.instances, r.status) for r in state_handover_job(states, workspaces, out).collect()}
    assert got == {"w1": ("v2", 2, "moved"), "w2": ("v3", None, "key_collision"), "w3": (None, None, "no_state"), "w4": ("v4", None, "invalid_state"),
                   "w5": (None, None, "no_state"), "w6": ("v6", 0, "moved"), "w7": ("v7", None, "not_written")}
    with open(os.path.join(out, "states/workspaces/_one/terraform.tfstate"), "rb") as file:
        assert file.read() == body.encode()
    with open(taken) as file:
        assert file.read() == "another state"
    written = [os.path.relpath(os.path.join(d, f), out) for d, _, files in os.walk(os.path.join(out, "states")) for f in files]
    assert sorted(written) == ["states/workspaces/%../terraform.tfstate", "states/workspaces/_one/terraform.tfstate", "states/workspaces/taken/terraform.tfstate"]
    assert {tuple(r) for r in spark.read.parquet(f"{out}/tally").collect()} == {("org", 2, 4), ("other", 0, 1)}


def test_keys_never_share_a_file():
    keys = ["a", "", ".", "..", "%..", "%", "a/", "a//", "a/b", "%2E"]
    assert len({os.path.normpath("/root/" + file_path(k)) for k in keys}) == len(keys)
    assert all(os.path.normpath("/root/" + file_path(k)).startswith("/root/") for k in keys)


def test_only_unreadable_states_are_reported(spark):
    """A state that is one plain number is readable."""
    out = scratch_path(spark, "redaction")
    states = states_of(spark, [("v1", "w1", 1, "42"), ("v2", "w2", 1, "{cut"), ("v3", "w3", 1, "{}")])
    state_redaction_job(states, workspaces_of(spark, [("org", f"w{i}", f"n{i}") for i in range(1, 4)]), out)
    assert {(r.workspace_id, r.reason) for r in spark.read.parquet(f"{out}/unparsable").collect()} == {("w2", "invalid_json")}
