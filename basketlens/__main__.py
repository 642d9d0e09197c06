"""Command line: run one query or job of basketlens on a data folder.

    python -m basketlens --list
    python -m basketlens country_churn_rate s3a://bucket/retail --show 30
    python -m basketlens rfm_profile /data/retail --out /data/reports/rfm --format parquet

The query names are the public ``(spark, data_dir)`` functions of the
``basketlens.plans`` modules and of ``basketlens.streaming.rfm_stream``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import cleaning, ingest, jobs, profiles, risk, segmentation
from .streaming import rfm_stream

MODULES = (jobs, ingest, cleaning, profiles, risk, segmentation, rfm_stream)


def available_queries() -> dict:
    """Public functions whose parameters are exactly ``(spark, data_dir)`` (extra ones defaulted)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m basketlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query or job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the query names")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="also save the result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format for --out")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list or not args.query:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data folder; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"basketlens {args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        if args.format == "csv":
            from .sources.sinks import write_csv

            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
