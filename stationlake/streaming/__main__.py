"""Run a streaming job over a landing folder of archives.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        -m stationlake.streaming ingest /landing/daily /lake/wx/obs_stream \\
        --quarantine /lake/wx/quarantine/stream --checkpoint /chk/ingest

Jobs: ``ingest`` (append parsed rows), ``statistics`` (per-station statistics),
``deliveries`` (counts per delivery day), ``late`` (late and timely lines per
archive), ``records`` (broken station records; ``--history`` names the stored observations). Without ``--once`` the query runs until stopped, one batch every 30 s;
with it, the query processes what has landed and stops. Restarting with the same
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stationlake.sources.tables import read_observations
from stationlake.streaming import archives as S

JOBS = {
    "ingest": S.ingest_archive_stream,
    "statistics": S.station_statistics_stream,
    "deliveries": S.delivery_counts_stream,
    "late": S.late_observations_stream,
    "records": S.new_records_stream,
}


def main(argv=None) -> int:
    """Parse the command line and start the streaming job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="stationlake.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("landing", help="folder where archives land")
    parser.add_argument("table", help="output table")
    parser.add_argument("--checkpoint", required=True, help="stream checkpoint folder (shared)")
    parser.add_argument("--quarantine", help="table for bad lines and archives (ingest)")
    parser.add_argument("--history", help="stored observation table that holds the standing records (records)")
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stationlake stream {args.job}").getOrCreate()
    stream = S.archive_stream(spark, args.landing, args.files_per_batch, relative_to=args.landing)
    paths = S.StreamPaths(args.checkpoint, args.table, args.quarantine)
    stored = {"history": read_observations(spark, args.history)} if args.job == "records" and args.history else {}
    query = JOBS[args.job](stream, paths, run_once=args.once, **stored)
    if not args.once:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
