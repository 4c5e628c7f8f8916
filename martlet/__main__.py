"""Command line: ``python -m martlet list`` or ``python -m martlet run JOB FOLDER [--out PATH]``.

``run`` executes a job over a folder of raw tables and either shows the
first rows or writes the whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from martlet.plans.registry import JOBS
from martlet.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding one <table>.parquet per raw table")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    run.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = get_session(args.master)
    df = JOBS[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
