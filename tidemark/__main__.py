"""Run one job over a folder of Parquet tables and write its result.

    spark-submit -m tidemark JOB DATA_DIR OUT_DIR      (or python -m tidemark ...)

The result is written as Parquet to OUT_DIR, which must not exist yet.
``python -m tidemark --list`` prints the job names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans.catalog import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not (args.data_dir and args.out_dir):
        parser.error("JOB needs DATA_DIR and OUT_DIR")
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
