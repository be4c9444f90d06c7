"""Command line: run one named query over a folder of snapshot tables.

    python -m infra_analytics list
    python -m infra_analytics run target_workspaces /data/snapshots --show 20
    python -m infra_analytics run cleanup_plan_job /data/snapshots --out /shared/plan --set rule_prefix=old-
"""

from __future__ import annotations

import argparse
import inspect
import sys

from infra_analytics.plans import reports


def _queries() -> dict:
    return {n: f for n, f in inspect.getmembers(reports, inspect.isfunction)
            if f.__module__ == reports.__name__ and not n.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="infra_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None)
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options",
                     help="a parameter of the query, such as rule_prefix=old- (repeatable)")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see 'list'", file=sys.stderr)
        return 2
    options = dict(o.partition("=")[::2] for o in args.options)
    known = list(inspect.signature(queries[args.query]).parameters)[2:]
    if unknown := sorted(set(options) - set(known)):
        print(f"{args.query} takes {known or 'no parameters'}, not {unknown}", file=sys.stderr)
        return 2
    from infra_analytics.session import build_session
    spark = build_session(args.master)
    df = queries[args.query](spark, args.tables_dir, **options)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
