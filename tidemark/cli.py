"""Command-line runner: run one job over an estate folder and write its result.

    spark-submit --py-files tidemark.zip tidemark/cli.py dq_run s3a://bucket/estate s3a://bucket/out/dq_run
    python -m tidemark.cli --list

Jobs that need keys (encryption, blind indexes, the end-to-end migration) take a KeyRing from the caller's
key store and are run from Python, not from here.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import audit_jobs, discovery, load_jobs, mapping_jobs, profile_jobs, protection_jobs
from tidemark.plans import quality_reports, reconcile_jobs
from tidemark.streaming import jobs as streaming_jobs

MODULES = [audit_jobs, discovery, load_jobs, mapping_jobs, profile_jobs, protection_jobs, quality_reports,
           reconcile_jobs, streaming_jobs]


def jobs() -> dict:
    """Public (spark, estate_folder) jobs of the plan and streaming modules, by name."""
    import inspect

    out = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns_frame = "DataFrame" in str(inspect.signature(fn).return_annotation)
            if [p.name for p in required] == ["spark", "root"] and returns_frame:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("estate", nargs="?", help="folder holding one Parquet dataset per estate table")
    ap.add_argument("output", nargs="?", help="where to write the result as Parquet (omit to print it)")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.estate:
        ap.error(f"unknown job {args.job!r} or missing estate folder; see --list")
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    result = table[args.job](spark, args.estate)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
