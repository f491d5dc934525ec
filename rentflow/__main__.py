"""Start the nightly jobs from the command line.

    python -m rentflow fleet --input s3a://bucket/landing --output s3a://bucket/kpi_output
    spark-submit --py-files rentflow.zip rentflow/__main__.py nightly --input ... --output ... --archive ... --run-id 2025-06-01

``--input`` holds one folder of CSV files per feed, or with ``--format parquet``
one table ``<feed>.parquet`` each. Prints the rows of every table written. A
feed that breaks its contract ends the command with its findings before anything is written.
"""

from __future__ import annotations

import argparse
import sys

from rentflow.plans import deliveries, jobs
from rentflow.session import build_session
from rentflow.sources.feeds import FeedSource


def parsed(arguments: list[str] | None = None) -> argparse.Namespace:
    """Command-line options; ends the process with a message when some are missing."""
    parser = argparse.ArgumentParser(prog="rentflow", description="Nightly jobs of a vehicle-rental business")
    parser.add_argument("job", choices=("fleet", "customers", "nightly", "delivery"))
    parser.add_argument("--input", required=True, help="folder holding the four feeds")
    parser.add_argument("--output", required=True, help="folder of the published tables")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--archive", help="folder of archived runs (nightly)")
    parser.add_argument("--run-id", help="name of the run or delivery (nightly, delivery)")
    parser.add_argument("--resume", action="store_true", help="finish a nightly run that was stopped")
    options = parser.parse_args(arguments)
    if options.job == "nightly" and not options.archive or options.job in ("nightly", "delivery") and not options.run_id:
        parser.error("nightly needs --archive and --run-id, delivery needs --run-id")
    return options


def main(arguments: list[str] | None = None) -> int:
    """Run one job; returns the exit code."""
    options = parsed(arguments)
    spark = build_session(f"rentflow {options.job}")
    source = FeedSource(options.input, fmt=options.format, suffix="" if options.format == "csv" else ".parquet")
    try:
        jobs.check_feed_headers(spark, source)
        if options.job == "fleet":
            written = jobs.refresh_fleet(spark, source, options.output)
        elif options.job == "customers":
            written = jobs.refresh_customers(spark, source, options.output)
        elif options.job == "delivery":
            written = deliveries.apply_delivery(spark, source, options.output, options.run_id)
        else:
            written = jobs.nightly_refresh(spark, source, options.output, options.archive, options.run_id, options.resume)
    except jobs.HeaderAuditError as findings:
        print(findings, file=sys.stderr)
        return 2
    for row in written.collect():
        print(row["table_name"], row["row_count"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
