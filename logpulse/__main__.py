"""Run one report over a folder of tables and write the result.

    python -m logpulse REPORT FOLDER [--out PATH] [--format parquet]
    python -m logpulse --list

Without ``--out`` the first rows are printed; an existing ``--out`` path is
never replaced.
"""

from __future__ import annotations

import argparse
import sys

from logpulse.plans import collector, delivery, logs, metrics, pipelines, store
from logpulse.session import build_session

MODULES = (delivery, logs, collector, store, metrics, pipelines)


def reports() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            job = getattr(module, name)
            if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
                found[name] = job
    found.pop("outcomes", None)
    for helper in ("search_messages", "preview", "delivery_bundle"):
        found.pop(helper, None)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logpulse", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = reports()
    if args.list or not args.report:
        for name in sorted(jobs):
            print(f"{name:28s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in jobs or not args.folder:
        parser.error("give a report name (see --list) and the folder holding the tables")
    spark = build_session(f"logpulse-{args.report}")
    result = jobs[args.report](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
