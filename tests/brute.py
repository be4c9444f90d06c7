"""Plain-Python statements of some query rules, used to check the Spark versions."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

SECRET_WORDS = ["password", "secret", "key", "token", "credential"]
PRECEDENCE = ["default", "tfvars", "env", "var_file", "cli"]


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def leaves(body: str) -> list[tuple]:
    """(path, value, redacted) of every scalar leaf; one null row for invalid JSON."""
    try:
        doc = json.loads(body)
    except ValueError:
        return [(None, None, True)]
    out = []

    def walk(node, path, red):
        if isinstance(node, dict):
            for k, v in node.items():
                walk(v, k if path is None else f"{path}.{k}", red or any(w in k.lower() for w in SECRET_WORDS))
        elif isinstance(node, list):
            for i, v in enumerate(node):
                walk(v, str(i) if path is None else f"{path}.{i}", red)
        else:
            out.append((path, "***" if red else json.dumps(node, ensure_ascii=False, separators=(",", ":")), red))

    walk(doc, None, False)
    return out


def declarations(files: list[dict]) -> dict[str, set]:
    seen = {}
    for f in {(r["module_id"], r["path"]): r for r in files}.values():
        if "/" in f["path"] or not f["path"].endswith(".tf"):
            continue
        names = seen.setdefault(f["module_id"], set())
        for line in f["content"].split("\n"):
            m = re.match(r'variable +"([^"\n]+)"', line.rstrip("\r"))
            if m:
                names.add(m.group(1))
    return seen


def resolve(files: list[dict], bindings: list[dict]) -> dict[tuple, dict]:
    decl = declarations(files)
    best = {}
    for b in {(r["module_id"], r["seq"]): r for r in bindings}.values():
        name = b["name"]
        if b["source"] == "env":
            name = re.sub(r"^(TF_VAR_|OPENTOFU_VAR_)", "", name)
        if b["source"] not in PRECEDENCE or name not in decl.get(b["module_id"], set()):
            continue
        rank = (PRECEDENCE.index(b["source"]), b["seq"])
        key = (b["module_id"], name)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, b)
    return {k: v[1] for k, v in best.items()}


def module_documents(files: list[dict], bindings: list[dict]) -> dict[str, tuple]:
    decl = declarations(files)
    res = resolve(files, bindings)
    modules = {r["module_id"] for r in files} | {r["module_id"] for r in bindings}
    out = {}
    for m in modules:
        names = sorted(decl.get(m, set()))
        if m not in decl:
            out[m] = ({}, "no_tf_files")
            continue
        if not names:
            out[m] = ({}, "no_declarations")
            continue
        missing = [n for n in names if (m, n) not in res]
        if missing:
            out[m] = ({}, f"unresolved: {missing[0]}")
            continue
        values, bad = {}, []
        for n in names:
            try:
                values[n] = json.loads(res[(m, n)]["value_json"])
            except ValueError:
                bad.append(n)
        out[m] = ({}, f"invalid_value: {bad[0]}") if bad else (values, None)
    return out
