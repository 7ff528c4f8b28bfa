"""Run one job from the command line.

    python -m tripcast trip_metrics /data/tables
    python -m tripcast daily_zone_trips /data/tables --out /data/marts/daily_zone_trips

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet, replacing what is there.
"""

from __future__ import annotations

import argparse
import sys

from tripcast.plans import jobs
from tripcast.session import build_session
from tripcast.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name -> function of (spark, tables_dir), for every batch and streaming job."""
    found = {}
    for module in (jobs, stream_jobs):
        for attr in dir(module):
            if attr.startswith("run_") and attr != "run_until_drained":
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="tripcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = table[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
