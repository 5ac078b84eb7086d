"""Command line: run the warehouse refresh or one job.

    spark-submit -m strata refresh --extracts /data/extracts --warehouse /shared/warehouse
    spark-submit -m strata job customer_report --source /data/raw --out /data/out/customer_report

``refresh`` loads the delivered CSV extracts through bronze and silver,
publishes the gold views and stores the check suites.  ``job`` runs one
job over a folder of raw Parquet tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from strata import jobs
from strata.plans import warehouse
from strata.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load extracts, publish views, run checks")
    refresh.add_argument("--extracts", help="folder holding the extracts, as <table>.csv")
    refresh.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    refresh.add_argument("--prefix", default="", help="prefix for the layer database names")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, help="birthdates after this day are removed (default: today)")
    refresh.add_argument("--loaded-at", type=dt.datetime.fromisoformat, help="time stamped on the rows (default: now)")
    refresh.add_argument("--layer", choices=["bronze", "silver", "gold"], help="load only this layer")
    refresh.add_argument("--source-folders", action="store_true",
                         help="extracts lie in source_crm/ and source_erp/ under the source systems' own names")
    refresh.add_argument("--reset", action="store_true", help="first drop the definitions of all layers and declare them anew")
    refresh.add_argument("--most-malformed", type=float,
                         help="load extracts of which up to this share of lines has a wrong number of fields, and set those lines aside")
    job = sub.add_parser("job", help="run one job over raw Parquet tables")
    job.add_argument("name", help="job name, e.g. customer_report")
    job.add_argument("--source", required=True, help="folder holding <table>.parquet raw tables")
    job.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    if args.command == "refresh" and args.layer in (None, "bronze") and not args.extracts:
        parser.error("--extracts is required to load the raw tables")

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "refresh":
        wh = Warehouse(spark, args.warehouse, args.prefix)
        files = warehouse.SOURCE_FILES if args.source_folders else None
        if args.reset:
            warehouse.reset_layers(wh)
        if args.layer == "bronze":
            result = warehouse.load_bronze(spark, args.extracts, wh, files=files, most_malformed=args.most_malformed).frame(spark)
        elif args.layer == "silver":
            result = warehouse.load_silver(spark, wh, args.as_of, args.loaded_at, validate=True).frame(spark)
        elif args.layer == "gold":
            result = warehouse.publish_gold_views(spark, wh)
        else:
            result = warehouse.refresh_warehouse(spark, args.extracts, wh, args.as_of, args.loaded_at, files=files, most_malformed=args.most_malformed)
        result.show(truncate=False)
        return 0
    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_"):
        parser.error(f"unknown job {args.name!r}")
    fn(spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
