"""Run one batch job on a folder of tables and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        -m stationlake station_report /lake/wx /lake/wx/reports/station_report

``--list`` prints the job names. The result is written through ``sinks.replace_table``,
so readers of the output see the previous result until the new one is complete.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stationlake.plans import batch_jobs
from stationlake.sinks.parquet import replace_table


def main(argv=None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="stationlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"stationlake {args.job}").getOrCreate()
    report = replace_table(jobs[args.job](spark, args.folder), args.output)
    print(f"{args.job}: {report.rows_written} rows written to {report.path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
