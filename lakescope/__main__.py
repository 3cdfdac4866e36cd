"""Run one report over a metadata export from the command line.

    spark-submit -m lakescope partition_skew /path/to/export --out /path/to/result
    python -m lakescope stale_tables /path/to/export --as-of 2026-12-01
    python -m lakescope --list

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet (or CSV) by Spark, never collected.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lakescope.plans import approx, bookkeeping, history, inventory, logs, maintenance, profiles, storage, streams, tables

MODULES = (storage, tables, logs, bookkeeping, profiles, inventory, approx, streams, maintenance, history)


def jobs() -> dict[str, object]:
    """Every public function of the plan modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "folder"] and name != "files":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakescope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="report to run")
    parser.add_argument("folder", nargs="?", help="metadata export folder")
    parser.add_argument("--out", help="write the full result here instead of printing")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--as-of", help="when the listing was taken (ISO date or time, UTC), for reports that depend on age")
    parser.add_argument("--list", action="store_true", help="list the available reports")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown report {args.job!r} or missing folder; see --list")
    options = {}
    if args.as_of:
        if "as_of_ms" not in inspect.signature(available[args.job]).parameters:
            parser.error(f"{args.job} does not depend on the time")
        moment = datetime.fromisoformat(args.as_of)
        options["as_of_ms"] = int((moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)).timestamp() * 1000)
    spark = SparkSession.builder.appName(f"lakescope {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
