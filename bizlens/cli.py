"""Run a bizlens job from the command line.

    python -m bizlens.cli list
    python -m bizlens.cli run pizza_ingredient_list /data/tables --show 20
    python -m bizlens.cli run subs_payments /data/tables --out /data/reports/payments

A job is any function of the suites that takes ``(spark, tables_dir)``. ``--out`` writes
the result as Parquet to a new folder (an existing folder is an error, never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bizlens.plans import (allocation, churn_risk, delivery, dispatch, loyalty, node_load, offers, operations,
                           retention, subscriptions)
from bizlens.streaming import jobs

MODULES = (loyalty, offers, delivery, dispatch, subscriptions, retention, churn_risk, allocation, node_load,
           operations, jobs)


def available_jobs() -> dict[str, object]:
    """Job name -> function, for every public function taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bizlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--master", default=None, help="Spark master for a local session")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from bizlens.session import configure

    builder = SparkSession.builder.appName(f"bizlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(builder.getOrCreate())
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
