"""Run one job over a data folder: ``python -m shopfloor JOB DATA_DIR [--out FOLDER] [--show N]``.

``python -m shopfloor --list`` names every job. The result is written as
Parquet to ``--out`` (a new folder) or its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopfloor", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    from shopfloor.plans.catalog import jobs

    catalog = jobs()
    if args.list:
        for name, fn in catalog.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.job or not args.data_dir or args.job not in catalog:
        parser.error("give a job name from --list and a data folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shopfloor-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
