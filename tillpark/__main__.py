"""Command line: run a job, a report or a stream.

    python -m tillpark refresh --sales DIR --cashflow DIR --root DIR
    python -m tillpark extract --sales DIR --cashflow DIR --root DIR
    python -m tillpark transform --root DIR
    python -m tillpark report revenue_by_month --exports DIR [--output DIR]
    python -m tillpark saved-report revenue_by_month --root DIR
    python -m tillpark stream stream_daily_revenue --exports DIR --output DIR --checkpoint DIR [--every "1 minute"]

Reports print their result unless ``--output`` is given, in which case it is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillpark.plans import export_queries, jobs, saved_tables
from tillpark.streaming import ingest

STREAMS = ("stream_ticket_ingest", "stream_item_ingest", "stream_daily_revenue", "stream_product_summary")


def _reports() -> list[str]:
    """Functions of export_queries that need only a session and a folder of exports."""

    def takes_folder_only(fn) -> bool:
        required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
        return len(required) == 2

    return sorted(
        name
        for name, fn in vars(export_queries).items()
        if inspect.isfunction(fn)
        and fn.__module__ == export_queries.__name__
        and not name.startswith("_")
        and takes_folder_only(fn)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillpark", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--sales", required=True, help="folder of sales workbooks")
        p.add_argument("--cashflow", required=True, help="folder of cash-flow workbooks")
        p.add_argument("--root", required=True, help="root of the raw, staging and processed layers")
    sub.add_parser("transform").add_argument("--root", required=True)
    report = sub.add_parser("report")
    report.add_argument("name", choices=_reports())
    report.add_argument("--exports", required=True, help="folder of Parquet exports")
    report.add_argument("--output", help="write the result here as Parquet instead of printing it")
    saved = sub.add_parser("saved-report", help="a report over the processed tables under --root; reads no exports")
    saved.add_argument("name", choices=sorted(saved_tables.SAVED_REPORTS))
    saved.add_argument("--root", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--exports", required=True, help="landing folder of Parquet export files")
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", help="keep running, one micro-batch per interval (e.g. '1 minute')")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillpark-{args.command}").getOrCreate()
    if args.command == "extract":
        result = jobs.extract_job(spark, args.sales, args.cashflow, args.root)
    elif args.command == "refresh":
        result = jobs.refresh_all_layers(spark, args.sales, args.cashflow, args.root)
    elif args.command == "transform":
        result = jobs.transform_job(spark, args.root)
    elif args.command == "saved-report":
        saved_tables.open_tables(spark, args.root)
        result = saved_tables.saved_report(spark, args.name)
    elif args.command == "report":
        result = getattr(export_queries, args.name)(spark, args.exports)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
            return
    else:
        result = getattr(ingest, args.name)(
            spark, args.exports, args.output, args.checkpoint, every=args.every
        )
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
