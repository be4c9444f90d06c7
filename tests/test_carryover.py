"""Variable files after migration, types that values must fit, and roles that lose policies. All rows are made up."""

import datetime as dt
import subprocess
import time

import pytest

from infra_analytics.operators.cleanup import bystander_roles, match_policies
from infra_analytics.plans.jobs import variable_carryover_job
from infra_analytics.session import scratch_path
from infra_analytics.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def carried(spark):
    def run(*variables):
        rows = [(f"v{i}", "org/1", "ws", 1, i, key, value, None, category, sensitive, hcl) for i, (key, value, category, sensitive, hcl) in enumerate(variables)]
        workspaces = spark.createDataFrame([("ws", "org/1", "n", *[None] * 7, NOW)] * 2, SCHEMAS["tf_workspaces"])
        stray = ("stray", "org/1", "unknown", 1, 0, "a", "b", None, "env", False, False)
        out = scratch_path(spark, "carryover")
        lines = variable_carryover_job(spark.createDataFrame([*rows, rows[0], stray], SCHEMAS["ws_variables"]), workspaces, out)
        return {r.var_id: (r.status, r.line) for r in lines.collect()}, out
    return run


def test_each_variable_has_a_line_or_a_reason(spark, carried):
    got, out = carried(
        ("a", "old", "terraform", False, False), ("a", 'x"\\n\n\r\t${b}%{c}', "terraform", None, None), ("a", "other category", "env", False, False),
        ("list", '["x", "y"]', "terraform", False, True), ("hidden", "made-up", "terraform", True, False), ("none", None, "env", False, False),
        ("blank", " \t", "terraform", False, True), ("blank_text", " ", "terraform", False, False), ("größe-1", "1", "terraform", False, False),
        ("with-dash", "1", "env", False, False), ("1st", "1", "terraform", False, False), ("end\n", "1", "terraform", False, False))
    assert got == {
        "v0": ("replaced", None), "v1": ("carried", 'a = "x\\"\\\\n\\n\\r\\t$${b}%%{c}"'), "v2": ("carried", "export a='other category'"),
        "v3": ("carried", 'list = ["x", "y"]'), "v4": ("sensitive", None), "v5": ("no_value", None), "v6": ("no_value", None),
        "v7": ("carried", 'blank_text = " "'), "v8": ("carried", 'größe-1 = "1"'), "v9": ("bad_name", None), "v10": ("bad_name", None), "v11": ("bad_name", None)}
    manual = spark.read.parquet(f"{out}/manual")
    assert manual.columns == ["org", "workspace_id", "category", "key", "status"]
    assert {r.key for r in manual.collect()} == {"hidden", "none", "blank", "with-dash", "1st", "end\n"}
    files = spark.read.text(f"{out}/files")
    assert len(files.inputFiles()) == 2
    assert [r.value for r in files.filter("category = 'terraform'").collect()] == [got[v][1] for v in ("v1", "v3", "v7", "v8")]


def test_a_shell_reads_the_stored_values(carried):
    values = ["it's $HOME `x` \\", "two\nlines", "", "''"]
    got, _ = carried(*((f"V{i}", v, "env", False, False) for i, v in enumerate(values)))
    script = "\n".join(got[f"v{i}"][1] for i in range(len(values))) + '\nprintf "%s|" "$V0" "$V1" "$V2" "$V3"'
    assert subprocess.run(["sh", "-c", script], capture_output=True, text=True, check=True).stdout == "".join(f"{v}|" for v in values)


def test_many_files_take_little_time(spark):
    orgs = ["a/b", "c:%2F'd", "größe {1}", "e\\f=#"]
    rows = [(f"v{i}", orgs[i % 4], f"ws{i}", 1, 0, "key", str(i), None, "env", False, False) for i in range(2000)]
    workspaces = spark.createDataFrame([(f"ws{i}", orgs[i % 4], "n", *[None] * 7, NOW) for i in range(2000)], SCHEMAS["tf_workspaces"])
    out, start = scratch_path(spark, "carryover"), time.monotonic()
    variable_carryover_job(spark.createDataFrame(rows, SCHEMAS["ws_variables"]), workspaces, out)
    assert time.monotonic() - start < 15
    assert {tuple(r) for r in spark.read.text(f"{out}/files").select("org", "workspace_id", "value").collect()} == {(r[1], r[2], f"export key='{r[6]}'") for r in rows}


def test_roles_that_stay_but_lose_policies(spark):
    def policy(arn, name, *roles):
        return (arn, "acc", name, "Local", None, None, [("role", r) for r in roles] + [("user", "u")], NOW)

    policies = spark.createDataFrame([policy("p1", "old-1", "listed", "Listed"), policy("p2", "old-2"), policy("p3", "kept", "both"), policy("p1", "old-1", "listed", "Listed")],
                                     SCHEMAS["iam_policies"])
    roles = spark.createDataFrame([("r1", "acc", "both", ["p2", "p1", "p3"], ["i", "i", None], NOW), ("r2", "acc", "both", None, ["j"], NOW), ("r3", "acc", "gone", ["p1"], None, NOW),
                                   ("r4", "acc", "other", ["p3"], None, NOW)], SCHEMAS["iam_roles"])
    got = {tuple(map(str, r)) for r in bystander_roles(match_policies(policies, "old-"), policies, roles, "gone").collect()}
    assert got == {("acc", "both", "['p1', 'p2']", "1", "2", "False"), ("acc", "listed", "['p1']", "0", "0", "True"), ("acc", "Listed", "['p1']", "0", "0", "True")}
    with pytest.raises(ValueError):
        bystander_roles(policies, policies, roles, "")
