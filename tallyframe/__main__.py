"""Command line: run the batch jobs on a folder of input tables.

    python -m tallyframe publish  TABLES_DIR OUT_DIR   # clean once, write the six reports
    python -m tallyframe folders  TABLES_DIR OUT_DIR   # four reports, one CSV file each
    python -m tallyframe charts   REPORTS_DIR OUT_DIR  # chart datasets from written reports
    python -m tallyframe show     TABLES_DIR QUERY     # print one query's result
    python -m tallyframe publish-csv FACT_CSV LOOKUP_CSV OUT_DIR
                                   # the six reports from raw CSV files: the
                                   # entry file may hold quoted line breaks,
                                   # the lookup may end records in a bare CR

The session comes from the environment (spark-submit or defaults); its
settings are used as they are.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tallyframe import queries
from tallyframe.plans import jobs
from tallyframe.sources.csv_files import read_csv
from tallyframe.sources.tables import read_committees, read_entries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["publish", "folders", "charts", "show", "publish-csv"])
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("extra", nargs="?")
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"tallyframe-{args.command}").getOrCreate()
    if args.command == "publish":
        out = jobs.publish_reports(spark, read_entries(spark, args.source), read_committees(spark, args.source), args.target)
    elif args.command == "folders":
        out = jobs.publish_report_folders(
            spark, read_entries(spark, args.source), read_committees(spark, args.source), args.target
        )
    elif args.command == "publish-csv":
        if not args.extra:
            parser.error("publish-csv needs FACT_CSV LOOKUP_CSV OUT_DIR")
        fact = read_csv(spark, args.source, multiline=True)
        out = jobs.publish_reports(spark, fact, read_csv(spark, args.target), args.extra)
    elif args.command == "charts":
        out = jobs.build_chart_datasets(spark, args.source, args.target)
    else:
        out = getattr(queries, args.target)(spark, args.source)
    out.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
