"""Run a ready-made job from the command line.

    python -m shipment_analytics monthly_2007 /data/tables --show 20
    python -m shipment_analytics build_marts /data/tables --output /data/out/marts
    python -m shipment_analytics --list

A job is any public function of the ``plans`` modules that takes a session
and a data folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ("searches", "dashboard", "marts", "loads", "quality", "analysis", "mart_files", "exports")


def available_jobs() -> dict:
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"shipment_analytics.plans.{name}")
        for attr, value in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(value) or value.__module__ != module.__name__:
                continue
            params = list(inspect.signature(value).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[attr] = value
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shipment_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    from .session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
