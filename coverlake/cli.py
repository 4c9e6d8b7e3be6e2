"""Command-line interface to refresh and query a lakehouse, and run reports and streaming jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from coverlake import reports, streaming
from coverlake.jobs.lakehouse import Lakehouse
from coverlake.jobs.reporting import GOLD_REPORTS, control_totals, publish_reports
from coverlake.jobs.results import run_sql
from coverlake.plans.entities import Conventions
from coverlake.plans.gold import GOLD_TABLES
from coverlake.plans.portfolio import DEFAULT_AS_OF, RawPortfolio
from coverlake.session import build_session
from coverlake.sources.csv_files import write_csv
from coverlake.sources.storage import join_path, scratch_scope

Command = Callable[[Lakehouse, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result or show the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverlake").setLevel(logging.INFO)
    namespaces = {
        layer: getattr(options, layer) for layer in ("bronze", "silver", "gold")
    }
    lakehouse = Lakehouse(
        build_session(),
        options.root,
        table_format=options.table_format,
        conventions=Conventions(
            options.collapse_spaces, options.merge_copies, options.unknown_age
        ),
        **namespaces,
    )
    with scratch_scope():
        result_df = options.command(lakehouse, options)
        if options.output is None:
            result_df.show(options.show, truncate=40)
        elif options.format == "csv":
            write_csv(result_df, options.output)
        else:
            result_df.write.parquet(options.output)


def _run_refresh(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Refresh bronze, silver and gold from CSV extracts, and list the tables."""
    return lakehouse.refresh(
        options.input, options.as_of, single_line=options.single_line
    )


def _run_bronze(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Ingest CSV extracts into the bronze tables and report column or line statistics."""
    if options.single_line:
        return lakehouse.ingest_lines(options.input)
    lakehouse.ingest_csv(options.input)
    return lakehouse.bronze_profile()


def _run_silver(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Rebuild the silver tables from CSV extracts."""
    _run_bronze(lakehouse, options)
    return lakehouse.refresh_silver()


def _run_gold(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Rebuild the gold tables from the stored silver tables."""
    return lakehouse.attach().refresh_gold(options.as_of)


def _tables(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """List the stored tables."""
    return lakehouse.attach().listing()


def _run_sql(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against the stored gold tables."""
    return run_sql(
        lakehouse.spark, lakehouse.attach().gold.tables(GOLD_TABLES), options.statement
    )


def _run_report(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Run a report on gold tables if supported, otherwise silver; with --input, on CSV extracts."""
    if options.input:
        _run_bronze(lakehouse, options)
        extracts = lakehouse.bronze.tables()
        conventions = lakehouse.conventions
        portfolio = RawPortfolio(
            lakehouse.spark, extracts, options.as_of, conventions=conventions
        )
    elif options.name in GOLD_REPORTS:
        portfolio = lakehouse.attach().gold_portfolio(options.as_of)
    else:
        portfolio = lakehouse.attach().portfolio(options.as_of)
    return getattr(reports, options.name)(lakehouse.spark, portfolio)


def _publish(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Publish the standard reports from the gold tables and show their control totals."""
    results = publish_reports(lakehouse.attach(), options.results, options.as_of)
    return control_totals(results.tables())


def _run_stream(lakehouse: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Stream claim files from a directory to update a table under <root>/streams."""
    spark = lakehouse.spark
    stream_dir = join_path(lakehouse.root, "streams", options.name)
    table_path = join_path(stream_dir, "table")
    checkpoint = join_path(stream_dir, "checkpoint")
    feed = streaming.ClaimFeed(
        spark,
        options.inbox,
        file_format=options.inbox_format,
        line_end="\r\n" if options.crlf else "\n",
        single_line=options.single_line,
        poll_every=options.every,
        conventions=lakehouse.conventions,
    )
    if options.name == "silver_claims":
        streaming.start_silver_claims(feed, table_path, checkpoint).awaitTermination()
        return spark.read.parquet(table_path)
    open_table, start = _KEYED_STREAMS[options.name]
    table = open_table(spark, table_path)
    start(
        feed, lakehouse.attach().portfolio(options.as_of), table, checkpoint
    ).awaitTermination()
    return table.read()


_KEYED_STREAMS = {
    "monthly_claims": (streaming.monthly_claims_table, streaming.start_monthly_claims),
    "loss_ratio_alerts": (streaming.alert_table, streaming.start_loss_ratio_alerts),
}

_FLAGS = {
    "--single-line": "CSV input has one record per line, so that large files can be split",
    "--collapse-spaces": "ignore doubled spaces inside labels",
    "--merge-copies": "also drop rows that only cleaning makes equal",
}


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--root", required=True, help="folder or URI that holds the lakehouse"
    )
    shared.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="default: %(default)s",
    )
    for layer in ("bronze", "silver", "gold"):
        shared.add_argument(f"--{layer}", metavar="NAMESPACE", help=f"default: {layer}")
    shared.add_argument(
        "--table-format", help="a format of the catalog, such as iceberg"
    )
    for flag, help_text in _FLAGS.items():
        shared.add_argument(flag, action="store_true", help=help_text)
    shared.add_argument(
        "--unknown-age", metavar="BAND", help="for members without a birth date"
    )
    shared.add_argument("--output", help="new folder for the whole result")
    shared.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    shared.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="coverlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[shared], help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    input_help = "folder with one CSV folder per entity"
    for name, command in (
        ("refresh", _run_refresh),
        ("bronze", _run_bronze),
        ("silver", _run_silver),
    ):
        add_command(name, command).add_argument(
            "--input", required=True, help=input_help
        )
    add_command("gold", _run_gold)
    add_command("tables", _tables)
    add_command("sql", _run_sql).add_argument("statement")
    add_command("publish", _publish).add_argument(
        "--results", help="default: <root>/reports"
    )

    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "name", choices=reports.__all__, metavar="NAME", help="%(choices)s"
    )
    report_parser.add_argument("--input", help=input_help)

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=["silver_claims", *_KEYED_STREAMS])
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which claim files arrive"
    )
    stream_parser.add_argument(
        "--inbox-format", choices=["csv", "parquet"], default="csv"
    )
    stream_parser.add_argument(
        "--crlf", action="store_true", help="CSV lines end in CRLF"
    )
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    return parser
