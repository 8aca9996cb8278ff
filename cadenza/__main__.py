"""Command line: run one of the jobs on a folder of catalog tables.

    spark-submit --py-files cadenza.zip --conf spark.checkpoint.dir=hdfs:///shared/cadenza \\
        cadenza/__main__.py charts hdfs:///data/catalog --store hdfs:///warehouse/cadenza

Jobs: ingest, charts, similarity, patterns, forward-logs. Results are stored under
``--store`` (default: a new folder below ``spark.checkpoint.dir``); the job's report is
printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cadenza.plans import jobs, logs
from cadenza.sources import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["ingest", "charts", "similarity", "patterns", "forward-logs"])
    parser.add_argument("root", help="folder holding one Parquet table per name")
    parser.add_argument("--store", help="folder for stored results")
    parser.add_argument("--run", help="forward-logs: folder for the output and the stream's progress")
    parser.add_argument("--format", default="parquet", help="store format (a Spark DataSource)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cadenza-{args.job}").getOrCreate()
    store = TableStore(spark, args.store, args.format) if args.store else None
    if args.job == "ingest":
        report = jobs.ingest_catalog(spark, args.root, store)
    elif args.job == "charts":
        report = jobs.popularity_charts(spark, args.root, store)
    elif args.job == "similarity":
        report = jobs.track_similarity_job(spark, args.root, store).groupBy().count()
    elif args.job == "patterns":
        report = jobs.playlist_patterns_job(spark, args.root, store)
    else:
        report = logs.user_log_forwarder(spark, args.root, args.run).groupBy().count()
    report.show(50, truncate=False)


if __name__ == "__main__":
    main()
