"""Run one job over a source folder and print its result.

    python -m starkit --list
    python -m starkit avg_spend_by_discount /data/retail [--master local[8]] [--rows 50]

Jobs are the public functions of ``starkit.plans`` modules that take
``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starkit.plans import (attach_jobs, kpi_queries, quality_jobs, report_jobs, research_jobs,
                           warehouse_jobs)

JOB_MODULES = (attach_jobs, kpi_queries, quality_jobs, report_jobs, research_jobs,
               warehouse_jobs)


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(sorted(jobs))}")
    from starkit.session import build_session
    spark = build_session(master=args.master)
    jobs[args.job](spark, args.folder).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
