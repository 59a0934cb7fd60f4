"""Run one job or report from the command line.

    python -m dailyseries <query> <tables_dir> [--out PATH] [--show N] [--master local[8]]

``<query>`` is the name of a function of ``dailyseries.plans`` or
``dailyseries.streaming.intake`` that takes a SparkSession and a tables folder.
With ``--out`` the result is written as Parquet under that path (a new
committed run); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from dailyseries.session import build_session
from dailyseries.sources.outputs import write_run

MODULES = (
    "dailyseries.plans.cleaning",
    "dailyseries.plans.prepare",
    "dailyseries.plans.ingest",
    "dailyseries.plans.archive",
    "dailyseries.plans.backtest",
    "dailyseries.plans.training",
    "dailyseries.plans.selection",
    "dailyseries.streaming.intake",
)


def find_query(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dailyseries", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as a new run under this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_query(args.query)(spark, args.tables_dir)
    if args.out:
        print(write_run(spark, result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
