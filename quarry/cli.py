"""Run a job from the command line.

    spark-submit --py-files quarry.zip quarry/cli.py list
    spark-submit --py-files quarry.zip quarry/cli.py run top_words /data/tables --out /out/top_words
    python -m quarry.cli run lottery_multiplier_histogram /data/tables --show 20

Every job reads the folder of ``<table>.parquet`` files given as ``root``. Results are written with
``--out`` (Parquet unless ``--format`` says otherwise) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import calls, lottery, staff, streams, traffic, warehouse, words
from quarry.session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules: public functions taking ``(spark, root)``."""
    found = {}
    for module in (calls, lottery, staff, streams, traffic, warehouse, words):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding one <table>.parquet per input table")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", help="output format for --out (parquet, orc, json, csv)")
    run.add_argument("--mode", default="errorifexists", help="save mode for --out")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; run 'list' to see the jobs")
    spark = build_session(f"quarry-{args.job}", master=args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
